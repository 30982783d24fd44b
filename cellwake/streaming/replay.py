"""Backfills: replay stored history through a streaming job in arrival order.

The history is split into ``received_ts`` ranges of about one micro-batch each, which are landed
sequentially and unmodified. After each range, the job starts from its checkpoint, processes the
range as one batch and stops, like a scheduled run. Ordering therefore does not depend on file names
or timestamps, and state size scales with the allowed delay rather than the length of the history.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cellwake.functions import clock
from cellwake.session import set_conf_defaults
from cellwake.sources import exports, readers, workspace, writers
from cellwake.streaming import feed

DEFAULT_REPLAY_ROUNDS = 2
ROWS_PER_PARTITION = 500_000
# Estimated size of one record in Parquet.
BYTES_PER_ROW = 16
# With time-sorted history, a range lands as only one or two files. Each row group is read by a
# single task, so small row groups preserve read parallelism.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 << 20}

STORED_LINE_SEP = "\x1e\n"
"""Line separator for restored exports, chosen so that embedded newlines do not split a record."""


def create_replay_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Create a session that reads all landed files in one batch, with shuffles sized for ``n_rows``.

    Streaming shuffle partitions are never coalesced, and each writes state files in every batch.
    """
    partitions_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, n_rows // ROWS_PER_PARTITION
    )
    overrides = {
        partitions_key: min(int(spark.conf.get(partitions_key)), n_partitions),
        readers.TRIGGER_BYTES_SETTING: 2**62,
    }
    for key, value in {**spark.conf.getAll, **overrides}.items():
        if session.conf.get(key, None) != str(value):
            session.conf.set(key, str(value))
    return session


def replay_signals(
    signals: DataFrame,
    landing: str,
    job_factory: Callable[[SparkSession], DataStreamWriter],
    n_waves: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay ``signals``, in ``n_waves`` or more ranges, through a job that reads ``landing``.

    ``job_factory`` builds the job in the given session. The feed is closed at the end. An
    interrupted backfill resumes after the last fully landed range.
    """
    spark = signals.sparkSession
    markers = workspace.glob_paths(spark, f"{landing}/*/_landed_through_*")
    landed_minutes = [int(marker.rpartition("_")[2]) for marker in markers]
    pending_df = signals.withColumn("minute", clock.slot_no("received_ts", 60))
    if landed_minutes:
        pending_df = pending_df.where(F.col("minute") > max(landed_minutes))
    pending_df = pending_df.where("minute IS NOT NULL")
    rows_per_minute = dict(pending_df.groupBy("minute").count().collect())
    n_ranges = max(n_waves, _estimate_batch_count(spark, rows_per_minute))
    job = job_factory(
        create_replay_session(spark, sum(rows_per_minute.values()) // n_ranges)
    )
    ranges = _split_balanced_ranges(rows_per_minute, n_ranges)
    # Write all ranges in one pass to a staging folder the stream ignores, then move each into place.
    staging_dir = workspace.ManagedFolder(spark, f"{landing}/_staged")
    try:
        if ranges:
            set_conf_defaults(spark, writers.CONCURRENT_WRITERS_CONF)
            bucketed_df = pending_df.select(
                *signals.columns, _range_index(ranges).alias("range_no")
            )
            bucketed_df.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
                staging_dir.path, partitionBy="range_no"
            )
        for range_no, (_, last_minute) in enumerate(ranges):
            folder_no, partition_dir = (
                len(landed_minutes) + range_no,
                f"range_no={range_no}",
            )
            if folder_no:
                feed.run_available(job)
            if not staging_dir.hand_over(partition_dir, f"{landing}/{folder_no}"):
                range_df = spark.read.parquet(f"{staging_dir.path}/{partition_dir}")
                writers.write_table(
                    range_df, f"{landing}/{folder_no}", **SMALL_ROW_GROUP_OPTIONS
                )
            workspace.touch(
                spark, f"{landing}/{folder_no}/_landed_through_{last_minute}"
            )
    finally:
        staging_dir.remove()
    feed.close_feed(spark, landing)
    feed.run_available(job)


def _estimate_batch_count(spark: SparkSession, rows_per_minute: dict[int, int]) -> int:
    """Estimate the number of micro-batches, capped at one per day unless the trigger size is set.

    Every batch reprocesses the open slots and active users. If the batch count also grew with the
    number of users, that work would be quadratic in the number of users.
    """
    n_batches = math.ceil(
        sum(rows_per_minute.values())
        * BYTES_PER_ROW
        / readers.get_max_bytes_per_trigger(spark)
    )
    if spark.conf.get(readers.TRIGGER_BYTES_SETTING, None) is not None:
        return n_batches
    return min(
        n_batches,
        len({minute * 60 // clock.SECONDS_PER_DAY for minute in rows_per_minute}),
    )


def _range_index(ranges: list[tuple[int, int]], offset: int = 0) -> Column:
    """Build a binary search expression for the index of the range containing a row's ``minute``."""
    mid = len(ranges) // 2
    if not mid:
        return F.lit(offset)
    left = _range_index(ranges[:mid], offset)
    right = _range_index(ranges[mid:], offset + mid)
    return F.when(F.col("minute") < ranges[mid][0], left).otherwise(right)


def _split_balanced_ranges(
    rows_per_minute: dict[int, int], n_ranges: int
) -> list[tuple[int, int]]:
    """Return the first and last minute of up to ``n_ranges`` ranges with similar row counts."""
    ranges = {}
    cumulative_rows = 0
    n_rows = sum(rows_per_minute.values())
    for minute, row_count in sorted(rows_per_minute.items()):
        ranges.setdefault(cumulative_rows * n_ranges // n_rows, []).append(minute)
        cumulative_rows += row_count
    return [(minutes[0], minutes[-1]) for minutes in ranges.values()]


def restore_exports(lines: DataFrame, folder: str) -> None:
    """Write stored export lines back to files, in the layout the export reader expects."""
    partition_value = exports.encode_folder_name(F.col("file_name"))
    name_prefix = F.when(
        partition_value != F.col("file_name"), F.url_encode("file_name")
    )
    line = F.concat_ws(" ", name_prefix, F.coalesce("raw_line", F.lit("")))
    (
        lines.select(
            exports.encode_folder_name(F.col("fmt")).alias("fmt"),
            partition_value.alias("file_name"),
            line,
        )
        .hint("rebalance", "file_name")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("fmt", "file_name")
        .text(folder, lineSep=STORED_LINE_SEP)
    )


def replay_exports(
    lines: DataFrame,
    landing: str,
    job: DataStreamWriter,
    n_waves: int = DEFAULT_REPLAY_ROUNDS,
) -> None:
    """Replay ``lines`` through the job that reads ``landing``, never splitting a file across rounds."""
    file_bucket = F.width_bucket(
        F.hash("file_name"), F.lit(-(2**31)), F.lit(2**31), n_waves
    )
    for round_no in range(1, n_waves + 1):
        if not workspace.exists(lines.sparkSession, f"{landing}/{round_no}/_landed"):
            restore_exports(
                lines.where(file_bucket == round_no), f"{landing}/{round_no}"
            )
            workspace.touch(lines.sparkSession, f"{landing}/{round_no}/_landed")
        feed.run_available(job)
