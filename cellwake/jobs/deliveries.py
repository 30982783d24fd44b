"""Merge daily deliveries, including late and duplicate records, into a deduplicated store.

A delivery is all records received on one UTC date. The output directory contains ``records``,
partitioned by event date, ``quarantine``, partitioned by delivery date, and a ``ledger``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import cleaning, shuffles, timeline
from cellwake.sources import schemas, writers
from cellwake.sources.store import (
    DeliveryLedger,
    PartitionedStore,
    count_rows_by_partition,
    list_partition_values,
)


@dataclass(frozen=True)
class MergeResult:
    """The day partitions written by a merge and their total record count after it."""

    days: Sequence[date] = ()
    n_records: int = 0


def list_delivery_days(signals_df: DataFrame) -> list[date]:
    """Return the distinct delivery dates in ascending order."""
    return sorted(
        list_partition_values(signals_df.select(clock.day("received_ts").alias("day")))
    )


def split_into_batches(days: Sequence[date], n_batches: int) -> list[Sequence[date]]:
    """Split days into at most ``n_batches`` consecutive batches of nearly equal size."""
    bounds = [len(days) * i // n_batches for i in range(n_batches + 1)]
    return [days[start:end] for start, end in zip(bounds, bounds[1:]) if start < end]


def filter_by_delivery_days(signals_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows received on ``days``. The range filter enables predicate pushdown."""
    received_ts = F.col("received_ts")
    end_ts = clock.add_seconds(clock.start_of_day(max(days)), clock.SECONDS_PER_DAY)
    in_range = (received_ts >= clock.start_of_day(min(days))) & (received_ts < end_ts)
    return signals_df.where(in_range & clock.day(received_ts).isin(list(days)))


def get_record_store(spark: SparkSession, output: str) -> PartitionedStore:
    """Return the record store, which has one row per user and timestamp."""
    return PartitionedStore(
        spark, f"{output}/records", f"{schemas.SIGNALS_SCHEMA}, day DATE"
    )


def _merge_records(
    existing_df: DataFrame, incoming_df: DataFrame, incoming_counts: Mapping[date, int]
) -> DataFrame:
    """Deduplicate by user and timestamp, without shuffling existing rows that cannot conflict.

    The Bloom filter and the tasks are sized from daily row counts, because every action on the
    duplicate candidates would rebuild the filter and rescan both inputs.
    """
    existing_counts = count_rows_by_partition(existing_df)
    late_df = incoming_df.where(F.col("day").isin(list(existing_counts)))
    n_late = sum(incoming_counts[day] for day in existing_counts)
    existing_df = shuffles.flag_bloom_matches(
        existing_df, late_df, ["user_id", "ts"], n_late
    )
    candidates_df = (
        existing_df.where("may_match").drop("may_match").unionByName(incoming_df)
    )
    passthrough_df = existing_df.where("NOT may_match").drop("may_match")

    n_incoming = sum(incoming_counts.values())
    n_existing = sum(existing_counts.values())
    # Existing records are unique, so only incoming records can cause skew at a single timestamp.
    split_points = timeline.plan_cuts(incoming_df, n_incoming)
    # Each incoming record matches at most one existing row, but the Bloom filter adds false positives.
    estimated_counts = dict(incoming_counts)
    false_positive_rate = shuffles.estimate_false_positive_rate(n_late)
    for day, n_rows in existing_counts.items():
        estimated_counts[day] += min(
            n_rows, incoming_counts[day] + int(false_positive_rate * n_rows)
        )
    deduplicated_df = cleaning.deduplicate_by_day(
        candidates_df,
        "user_id",
        "ts",
        n_rows=n_incoming + n_existing,
        cuts=split_points,
        sizes=estimated_counts,
    )
    return passthrough_df.unionByName(deduplicated_df)


def merge_deliveries(
    signals_df: DataFrame, days: Iterable[date], output: str
) -> MergeResult:
    """Merge the complete deliveries for ``days``, skipping those already merged.

    Deduplication keeps the lowest ``record_id`` regardless of merge order, so a run interrupted
    before updating the ledger is safe to retry.
    """
    spark = signals_df.sparkSession
    store = get_record_store(spark, output)
    ledger = DeliveryLedger(spark, f"{output}/ledger")
    store.recover()
    new_days = sorted(set(days) - ledger.applied())
    if not new_days:
        return MergeResult()
    incoming_df = filter_by_delivery_days(signals_df, new_days)
    invalid_df = incoming_df.where(~cleaning.is_valid()).withColumn(
        "delivery_day", clock.day("received_ts")
    )
    writers.write_partitions(invalid_df, f"{output}/quarantine", "delivery_day")

    valid_df = cleaning.drop_invalid(incoming_df).withColumn("day", clock.day("ts"))
    daily_counts = count_rows_by_partition(valid_df)
    affected_days = list(daily_counts)
    observation = Observation()
    merged_df = _merge_records(
        store.read(affected_days), valid_df, daily_counts
    ).observe(observation, F.count("*").alias("n"))
    store.replace(affected_days, merged_df, rebalance=False)
    ledger.record(new_days)
    return (
        MergeResult(affected_days, observation.get["n"])
        if affected_days
        else MergeResult()
    )
