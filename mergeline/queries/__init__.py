"""Built-in queries. Each takes a SparkSession and a Parquet data directory and returns a DataFrame.

Queries that write use a new directory under ``spark.checkpoint.dir`` and return the written
data. Each ``*_SQL`` constant is a simple DuckDB reference implementation of the query above it,
independent of the Spark code. The tests compare the two results.
"""
