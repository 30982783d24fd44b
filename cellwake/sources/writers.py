"""Parquet writers. Each returns a DataFrame that reads back the written table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellwake.functions import clock
from cellwake.session import set_conf_defaults
from cellwake.sources import workspace

_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")

# Keeping one file open per output partition lets a task avoid sorting and spilling its rows.
CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def empty(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from any query plan."""
    return spark.createDataFrame([], schema).where("false")


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if not workspace.exists(spark, path):
        return empty(spark, schema)
    return spark.read.schema(schema).parquet(path)


def _validate_overwrite_target(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` holds anything but a Spark-written table, to guard against path typos."""
    entry_names = (
        entry.rsplit("/", 1)[1] for entry in workspace.glob_paths(spark, f"{path}/*")
    )
    if workspace.is_file(spark, path) or not all(
        map(_TABLE_ENTRY_PATTERN.match, entry_names)
    ):
        raise FileExistsError(
            f"{path} holds something other than a table; choose another path"
        )


def write_table(df: DataFrame, path: str, **options: int | str) -> DataFrame:
    """Overwrite the table at ``path``, passing ``options`` to the DataFrameWriter."""
    _validate_overwrite_target(df.sparkSession, path)
    df.write.options(**options).mode("overwrite").parquet(path)
    return read_parquet_or_empty(df.sparkSession, path, df.schema)


def write_partitions(
    df: DataFrame,
    path: str,
    *by: str,
    keep_others: bool = True,
    rebalance: bool = True,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the partitions present in ``df``, or the whole table if ``keep_others`` is false.

    Rebalancing lets Spark split large partitions and coalesce small ones, so a date is neither
    written by a single task nor spread over one small file per task. With ``sort_by``, the data is
    range-partitioned instead, so each file holds one sorted range.
    """
    if not keep_others:
        _validate_overwrite_target(df.sparkSession, path)
    set_conf_defaults(df.sparkSession, CONCURRENT_WRITERS_CONF)
    if sort_by:
        df = df.repartitionByRange(*by, *sort_by).sortWithinPartitions(*by, *sort_by)
    elif rebalance:
        df = df.hint("rebalance", *by)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        .partitionBy(*by)
        .parquet(path)
    )
    return read_parquet_or_empty(df.sparkSession, path, df.schema).select(*df.columns)


def write_by_day(
    df: DataFrame,
    path: str,
    ts_col: str = "ts",
    keep_others: bool = True,
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Write Parquet partitioned by ``day``, the UTC date of ``ts_col``.

    Rows with a null timestamp go to their own partition. Existing partitions with no rows in
    ``df`` are preserved unless ``keep_others`` is false.
    """
    with_day_df = df.withColumn("day", clock.day(ts_col))
    return write_partitions(
        with_day_df, path, "day", keep_others=keep_others, sort_by=sort_by
    )
