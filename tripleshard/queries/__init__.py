"""Predefined queries over a directory of standard tables. Each takes ``(spark, data_dir)``.

Queries that persist data write to a new directory under ``spark.checkpoint.dir`` and return the data
read back from it. The ``*_SQL`` constants are DuckDB reference queries that the tests compare results against.
"""
