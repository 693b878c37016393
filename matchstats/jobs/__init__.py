"""Each query as a function of a Spark session and a data folder holding one Parquet file per table."""
