"""matchstats: international football results and goal events as Spark jobs.

Layers: ``functions`` (column expressions that parse the raw text),
``sources`` (tables, CSV and text files, the correction feed, typed ingest),
``operators`` (reusable DataFrame operators: filters, sides, runs, dimensions,
graphs), ``plans`` (the queries as functions of DataFrames, with their DuckDB
statements), ``streaming`` (incremental versions with durable progress) and
``jobs`` (each query as a function of a session and a data folder).
"""
