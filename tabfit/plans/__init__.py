"""Per-dataset jobs composed from the operators.

Jobs take DataFrames and directory paths. Queries, defined alongside them, take
``(spark, data_dir)``, read that directory's Parquet tables and return one DataFrame. If a query is
expressible in SQL, the package's ``sql`` module provides a DuckDB reference query for the tests.
"""
