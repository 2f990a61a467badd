"""Entry points for running each job on a folder of Parquet tables: ``query(spark, folder) -> DataFrame``.

The queries use the example network's configuration in ``example``. Any output is written to a new folder
under ``spark.checkpoint.dir``, never to the input folder. Each module has a matching ``_sql`` module with
equivalent DuckDB queries, which the tests use as reference implementations.
"""
