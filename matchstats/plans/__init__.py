"""The queries as functions of DataFrames, each module with its DuckDB statements beside it."""
