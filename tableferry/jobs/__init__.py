"""Built-in jobs that run on extracts from a school platform.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that load data write to their own
sandbox warehouse and read the result back from it. Most jobs have an equivalent DuckDB reference
query that the tests compare their output against.
"""
