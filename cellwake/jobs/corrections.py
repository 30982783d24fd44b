"""Upsert re-exported, corrected and previously missing probe records into the feed store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import cleaning, shuffles
from cellwake.sources import exports, schemas, workspace, writers
from cellwake.sources.schemas import RECORD_COLUMNS
from cellwake.sources.store import (
    PartitionedStore,
    count_rows_by_partition,
    list_partition_values,
)

_CHANGES_SCHEMA = f"{schemas.RECORD_SCHEMA}, action STRING, day DATE, former_day DATE"


def get_feed_store(spark: SparkSession, path: str) -> PartitionedStore:
    """Return the feed store, which has one row per ``record_id`` and is partitioned by day."""
    return PartitionedStore(spark, path, f"{schemas.RECORD_SCHEMA}, day DATE")


def start_store(signals_df: DataFrame, path: str) -> None:
    """Initialize the store with the deduplicated records from ``signals_df``."""
    records_df = signals_df.select(*RECORD_COLUMNS, clock.day("ts").alias("day"))
    deduplicated_df = cleaning.deduplicate_by_day(records_df, *RECORD_COLUMNS)
    writers.write_partitions(deduplicated_df, path, "day", rebalance=False)


def _detect_changes(existing_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the latest version of each record if it is new or differs from the stored row."""
    record_struct = F.struct(*RECORD_COLUMNS)
    latest_df = workspace.materialize(
        accepted_df.groupBy("record_id").agg(
            F.max_by(record_struct, "line_id").alias("new")
        )
    )
    candidates_df = shuffles.candidates(existing_df, latest_df, ["record_id"]).select(
        "record_id", record_struct.alias("old"), "day"
    )
    is_update = F.isnotnull("old")
    new_day = clock.day("new.ts")
    return (
        latest_df.join(candidates_df, "record_id", "left")
        .where("NOT new <=> old")
        .select(
            "new.*",
            F.when(is_update, "updated").otherwise("inserted").alias("action"),
            new_day.alias("day"),
            F.when(is_update, F.col("day")).otherwise(new_day).alias("former_day"),
        )
    )


def _upsert_changes(
    existing_df: DataFrame, changes_df: DataFrame, is_resumed: bool
) -> DataFrame:
    """Return the existing rows with ``changes_df`` upserted by ``record_id``.

    Only updates replace an existing row, unless an interrupted merge already wrote its inserts.
    Bloom filtering scans the existing rows twice, so the IDs are broadcast directly when their
    count does not exceed the filter's size in words.
    """
    actions = ["updated", "inserted"] if is_resumed else ["updated"]
    action_counts = count_rows_by_partition(changes_df, "action")
    n_changes = sum(action_counts.values())
    n_stale = sum(action_counts.get(action, 0) for action in actions)
    stale_ids_df = changes_df.where(F.col("action").isin(actions)).select("record_id")
    to_rebalance_df = changes_df.select(*RECORD_COLUMNS, "day")
    if n_stale <= shuffles.bloom_filter_words(n_changes):
        passthrough_df = existing_df.join(
            F.broadcast(stale_ids_df), "record_id", "left_anti"
        )
    else:
        flagged_df = shuffles.flag_bloom_matches(
            existing_df, stale_ids_df, ["record_id"], n_stale
        )
        false_positives_df = flagged_df.where("may_match").join(
            stale_ids_df, "record_id", "left_anti"
        )
        to_rebalance_df = false_positives_df.drop("may_match").unionByName(
            to_rebalance_df
        )
        passthrough_df = flagged_df.where("NOT may_match").drop("may_match")
    return passthrough_df.unionByName(to_rebalance_df.hint("rebalance", "day"))


def get_next_report_path(spark: SparkSession, reports_root: str) -> str:
    """Return the numbered report directory of the unfinished merge, if any, or of a new one."""
    applied_markers = workspace.glob_paths(spark, f"{reports_root}/*/_applied")
    return f"{reports_root}/{max((int(path.split('/')[-2]) for path in applied_markers), default=0) + 1}"


def merge_corrections(
    lines_df: DataFrame, store_path: str, report_path: str
) -> DataFrame:
    """Merge export lines into the store and return the inserted and updated records.

    ``report_path`` must be unique to this merge and receives its ``changes`` and ``quarantine``
    tables. The changes are written before the store is modified, so retrying an interrupted merge
    with the same path applies and reports the same changes.
    """
    spark = lines_df.sparkSession
    store = get_feed_store(spark, store_path)
    store.recover()
    is_resumed = workspace.exists(spark, f"{report_path}/_planned")
    if not is_resumed:
        parsed_df = workspace.materialize(exports.parse_lines(lines_df))
        rejected_df = parsed_df.where("status = 'rejected'").select(
            *lines_df.columns, "reason"
        )
        writers.write_table(rejected_df, f"{report_path}/quarantine")
        changes_df = _detect_changes(
            store.read(), parsed_df.where("status = 'accepted'")
        )
        writers.write_table(changes_df, f"{report_path}/changes")
        workspace.touch(spark, f"{report_path}/_planned")

    changes_df = writers.read_parquet_or_empty(
        spark, f"{report_path}/changes", _CHANGES_SCHEMA
    )
    if not workspace.exists(spark, f"{report_path}/_applied"):
        # A corrected timestamp can move a record to a different day partition.
        affected_days = list_partition_values(
            changes_df.selectExpr("explode(array(day, former_day)) AS day")
        )
        store.replace(
            affected_days,
            _upsert_changes(store.read(affected_days), changes_df, is_resumed),
            rebalance=False,
        )
        workspace.touch(spark, f"{report_path}/_applied")
    return changes_df.select(*RECORD_COLUMNS, "action")
