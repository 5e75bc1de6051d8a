"""Named jobs over the project tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the Parquet tables
under ``base_dir`` and returns its result lazily.  Where SQL can state the result, a
module-level ``*_SQL`` constant beside the job holds an equivalent query over views
named after the tables; the tests run it in DuckDB and compare.
"""
