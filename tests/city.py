"""Helpers for running queries end to end against a folder of input tables."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import Executor, Future
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from cellwake.plans import catalog
from cellwake.sources import schemas
from tests.compare import plain


def covers_queries(*queries: str):
    """Parametrize a test over the queries it covers."""
    return pytest.mark.parametrize("query", queries)


class CityDataset:
    """A set of input tables that can be queried from both Spark and DuckDB."""

    def __init__(
        self, spark: SparkSession, folder: str, scratch_dir: Path, pool: Executor
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._scratch = scratch_dir
        self._pool = pool
        self._results: dict[str, Future] = {}
        self._duckdb = duckdb.connect()
        self._duckdb.sql("SET TimeZone = 'UTC'")
        for name in schemas.TABLE_SCHEMAS:
            self._duckdb.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")

    def output(self, query: str) -> Path:
        """Return the query's output directory."""
        return self._scratch / query

    def start(self, query: str) -> Future:
        """Submit a query in the background on first use and return its cached future."""
        if query not in self._results:
            query_fn = catalog.discover_queries()[query]
            writes_output = "output" in inspect.signature(query_fn).parameters
            kwargs = {"output": str(self.output(query))} if writes_output else {}
            self._results[query] = self._pool.submit(
                lambda: plain(query_fn(self.spark, self.folder, **kwargs))
            )
        return self._results[query]

    def table(self, query: str) -> pa.Table:
        """Return the query's Spark result as an Arrow table."""
        return self.start(query).result()

    def defined(self, name: str) -> pa.Table:
        """Run the named SQL definition in DuckDB and return its result."""
        return self._duckdb.sql(catalog.build_sql_definition(name)).to_arrow_table()

    def sql(self, statement: str) -> pd.DataFrame:
        """Run a DuckDB statement, materializing any SQL definitions it references as tables."""
        for name in catalog.discover_sql_files().keys() & set(
            re.findall(r"\w+", statement)
        ):
            self._duckdb.sql(
                f"CREATE TABLE IF NOT EXISTS {name} AS {catalog.build_sql_definition(name)}"
            )
        return self._duckdb.sql(statement).df()
