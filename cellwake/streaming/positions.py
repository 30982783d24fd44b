"""Maintain a table of each user's latest known position from the live feed.

The table is merge-on-read. Each batch writes only its own users' rows to one of a fixed set of
rotating change partitions, which are compacted into ``positions`` before they are reused. Reads
select each user's latest row across both, so replayed batches and stale changes are harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellwake.operators import cleaning
from cellwake.sources import readers, writers
from cellwake.sources.store import PartitionedStore, list_partition_values

# Neither value may change for the lifetime of a table.
BATCHES_PER_COMPACTION = 32
N_BUCKETS = 8

_POSITIONS_SCHEMA = (
    "user_id BIGINT, record_id BIGINT, ts TIMESTAMP, cell_id BIGINT, lon DOUBLE, lat DOUBLE, "
    "zone_id BIGINT, bucket INT"
)


def _get_positions_store(spark: SparkSession, output: str) -> PartitionedStore:
    return PartitionedStore(
        spark, f"{output}/positions", _POSITIONS_SCHEMA, by="bucket"
    )


def _read_changes(spark: SparkSession, output: str) -> DataFrame:
    return writers.read_parquet_or_empty(
        spark, f"{output}/changes", _POSITIONS_SCHEMA
    ).drop("turn")


def _get_latest_per_user(df: DataFrame) -> DataFrame:
    """Return the latest row for each user, breaking ties by the lowest ``record_id``."""
    latest_row = F.max_by(
        F.struct(*df.columns), F.struct("ts", F.bitwise_not("record_id"))
    )
    return df.groupBy("user_id").agg(latest_row.alias("row")).select("row.*")


def upsert_positions(points: DataFrame, batch_id: int, output: str) -> None:
    """Idempotently upsert one batch of points into the positions table."""
    rotation_idx = batch_id % BATCHES_PER_COMPACTION
    updates_df = _get_latest_per_user(points).withColumn(
        "bucket", F.pmod(F.hash("user_id"), F.lit(N_BUCKETS))
    )
    writers.write_table(updates_df, f"{output}/changes/turn={rotation_idx}")
    if rotation_idx == BATCHES_PER_COMPACTION - 1:
        compact(points.sparkSession, output)


def compact(spark: SparkSession, output: str) -> None:
    """Merge the change partitions into ``positions``, keeping only the latest row per user."""
    store = _get_positions_store(spark, output)
    changes_df = _read_changes(spark, output)
    store.recover()
    buckets = list_partition_values(changes_df, "bucket")
    store.replace(
        buckets, _get_latest_per_user(changes_df.unionByName(store.read(buckets)))
    )


def positions_job(
    spark: SparkSession,
    landing: str,
    cells: DataFrame,
    output: str,
    fmt: str = "parquet",
) -> DataStreamWriter:
    """Upsert each batch into the table, accepting all late records but no future-dated ones."""
    signals = readers.read_signals(spark, landing, fmt, stream=True)
    points = cleaning.sightings(signals.where("ts <= received_ts"), cells)
    return (
        points.drop("event_type", "received_ts")
        .writeStream.option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: upsert_positions(batch_df, batch_id, output)
        )
    )


def read_positions(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`positions_job`, with one row per user."""
    return _get_latest_per_user(
        _get_positions_store(spark, output)
        .read()
        .unionByName(_read_changes(spark, output))
    ).drop("bucket")
