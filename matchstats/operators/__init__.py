"""Reusable DataFrame operators: match filters and sides, ordered runs, dimension lookups, joins and graph iterations."""
