"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, data_dir)``.

Report queries read the directory and return their result. Job queries run a job in a scratch warehouse, often
twice or with an interruption and a resume, and return the stored output. They can be used to dry-run a job on a
copy of production data without touching a production warehouse.

Where a query can be expressed in plain SQL, its reference statement is defined next to it as ``<NAME>_SQL``. It is
written for DuckDB over views named after the tables, and the tests compare the query's result against it.
"""
