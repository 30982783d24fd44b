"""Named queries that run operators and jobs on a directory of input tables.

Every query is a function of ``(spark, tables)``, where ``tables`` is a directory with one
``<table>.parquet`` per input table. Queries that write data also take an ``output`` directory,
which defaults to a new directory under ``spark.checkpoint.dir``.

The ``.sql`` files next to the queries are reference implementations in plain, single-node DuckDB
SQL. They define the exact expected results, and the tests compare the queries against them.
"""
