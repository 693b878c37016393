"""Inputs and outputs: the raw tables, CSV and text files, the results correction feed and typed ingest."""
