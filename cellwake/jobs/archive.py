"""Daily statistics and user erasure for the day-partitioned archive of raw records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.sources import schemas, workspace, writers
from cellwake.sources.store import PartitionedStore, list_partition_values
from cellwake.sources.workspace import materialize


def compute_daily_stats(archive_df: DataFrame) -> DataFrame:
    """Compute each day's row count, distinct record and user counts, and timestamp range."""
    # Two distinct counts in one aggregation would shuffle three copies of every row.
    user_stats_df = archive_df.groupBy("day").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )
    record_counts_df = archive_df.groupBy(F.col("day").alias("same_day")).agg(
        F.count_distinct("record_id").alias("n_records")
    )
    joined_df = user_stats_df.join(record_counts_df, F.expr("day <=> same_day"))
    return joined_df.select(
        "day", "n_rows", "n_records", "n_users", "first_ts", "last_ts"
    )


def erase_users(archive_path: str, user_ids_df: DataFrame) -> DataFrame:
    """Delete the given users' rows from the archive and return a daily reconciliation report.

    Only affected partitions are rewritten. The archive is then recounted, and the job fails unless
    exactly those rows were deleted. The initial counts are checkpointed in ``_erasure`` until then,
    so retrying an interrupted erasure of the same users gives the same report as a clean run.
    """
    spark = user_ids_df.sparkSession
    store = PartitionedStore(spark, archive_path, f"{schemas.SIGNALS_SCHEMA}, day DATE")
    store.recover()
    target_users_df = materialize(
        user_ids_df.selectExpr("user_id", "user_id AS erased_user").distinct()
    )

    def count_by_day() -> DataFrame:
        flagged_df = store.read().join(target_users_df, "user_id", "left")
        return flagged_df.groupBy("day").agg(
            F.count("*"), F.count("erased_user"), F.count_distinct("erased_user")
        )

    before_df = count_by_day().toDF("day", "n_before", "n_erased", "n_users_erased")
    checkpoint_path = f"{archive_path}/_erasure/tally"
    start_marker = f"{checkpoint_path}/_opened_for_{target_users_df.selectExpr('bit_xor(xxhash64(user_id))').first()[0]}"
    if workspace.exists(spark, f"{checkpoint_path}/_closed") or not workspace.exists(
        spark, start_marker
    ):
        writers.write_table(before_df, checkpoint_path)
        workspace.touch(spark, start_marker)
    before_df = writers.read_parquet_or_empty(spark, checkpoint_path, before_df.schema)
    affected_days = list_partition_values(before_df.where("n_erased > 0"))
    existing_df = store.read(affected_days)
    store.replace(
        affected_days,
        existing_df.join(target_users_df, "user_id", "left_anti").select(
            *existing_df.columns
        ),
    )

    after_df = count_by_day().toDF("same_day", "n_after", "n_missed", "n_users_missed")
    report_df = materialize(
        before_df.join(after_df, F.expr("day <=> same_day"), "full").fillna(0)
    )
    workspace.touch(spark, f"{checkpoint_path}/_closed")
    mismatch = report_df.where("n_missed > 0 OR n_before != n_erased + n_after").first()
    if mismatch:
        raise RuntimeError(f"erasure did not add up: {mismatch}")
    if orphaned_paths := store.abandoned_writes():
        raise RuntimeError(
            f"killed writes may hold erased rows; remove {', '.join(orphaned_paths)}"
        )
    return report_df.select(*before_df.columns, "n_after")
