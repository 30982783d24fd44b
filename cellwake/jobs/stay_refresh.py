"""Incrementally update the stays table from new deliveries, including late-arriving records.

In addition to the deduplicated records, the job stores ``pieces``: for each user-day, the stays
within that day plus its first and last visits, which may continue across midnight. A new record can
only affect pieces within the dependency window of the cleaning rules, so only those user-days are
reprocessed. Their pieces are merged with those of the days their visits extend into, and only the
``stays`` partitions that changed are overwritten. No other partition is read. The cell register and
the thresholds must not change between runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.jobs import deliveries
from cellwake.operators import cleaning, segmentation, shuffles, timeline
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds
from cellwake.sources.store import (
    DeliveryLedger,
    PartitionedStore,
    list_partition_values,
)
from cellwake.sources.workspace import ScratchSpace, materialize

_USER_DAY_KEYS = ["user_id", "day"]


def get_stay_store(spark: SparkSession, output: str) -> PartitionedStore:
    """Return the stays store, partitioned by start day."""
    return PartitionedStore(
        spark, f"{output}/stays", f"{segmentation.STAY_SCHEMA}, day DATE"
    )


def _compute_dependency_window_s(cells: DataFrame, thresholds: Thresholds) -> int:
    """Return the maximum time, in seconds, over which one record can affect the cleaning of another.

    The ping-pong rule inspects points up to ``max_span_s`` away, which the drift rule may have
    removed. The drift rule only depends on neighbours within the time it takes to cross the network
    at ``max_kmh``.
    """
    extents = (F.max(axis) - F.min(axis) for axis in geo.to_ecef_m("lon", "lat"))
    bbox = cleaning.filter_usable_cells(cells).select(*extents).first()
    max_distance_m = math.hypot(*(side or 0.0 for side in bbox)) * math.pi / 2
    return thresholds.max_span_s + math.ceil(max_distance_m * 3.6 / thresholds.max_kmh)


def _explode_days(start: Column, end: Column) -> Column:
    return F.explode(F.sequence(clock.day(start), clock.day(end)))


def _recompute_pieces(
    record_store: PartitionedStore,
    merge_result: deliveries.MergeResult,
    stale_keys: DataFrame,
    cells: DataFrame,
    window_s: int,
    thresholds: Thresholds,
) -> DataFrame:
    """Recompute the pieces of the stale user-days from the records in their dependency window."""
    midnight = clock.start_of_day("day")
    bounds = clock.add_seconds(midnight, -window_s), clock.add_seconds(
        midnight, clock.SECONDS_PER_DAY + window_s
    )
    days = list_partition_values(stale_keys.select(_explode_days(*bounds).alias("day")))
    records = record_store.read(days)
    # The merge already counted the partitions it wrote, which are a subset of these days.
    uncounted = record_store.read([day for day in days if day not in merge_result.days])
    cuts = timeline.plan_cuts(records, merge_result.n_records + uncounted.count())
    # Records outside the window do not affect the result, so an approximate filter is safe and is
    # cheaper than an exact join.
    second_of_day = clock.seconds_between(midnight, "ts")
    near_midnight = (
        F.least(second_of_day, clock.SECONDS_PER_DAY - second_of_day) <= window_s
    )
    candidates = shuffles.flag_bloom_matches(records, stale_keys, _USER_DAY_KEYS).where(
        F.col("may_match") | near_midnight
    )
    points = timeline.apply_cuts(cleaning.locate(candidates, cells), cuts)
    # Also split at midnight. Both terms are non-decreasing in time, so their sum identifies a slice.
    daily_points = points.withColumn("slice_no", F.col("slice_no") + F.unix_date("day"))
    pieces = segmentation.build_open_ended_pieces(
        daily_points, thresholds, cleaning.build_noise_rules(thresholds)
    )
    dated_pieces = pieces.withColumn("day", clock.day("start_ts"))
    return dated_pieces.join(stale_keys, _USER_DAY_KEYS, "left_semi")


def _explode_adjacent_days(visits: DataFrame, thresholds: Thresholds) -> DataFrame:
    """Explode each visit into one row per ``day`` on which a record could extend or split it."""
    bounds = clock.add_seconds("start_ts", -thresholds.max_gap_s), clock.add_seconds(
        "end_ts", thresholds.max_gap_s
    )
    return visits.select(
        *segmentation.STAY_COLUMNS, _explode_days(*bounds).alias("day")
    )


def _find_affected_visits(
    visits: DataFrame, stale_keys: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the visits that depend on a stale user-day, with ``day`` set to their start day."""
    affected = _explode_adjacent_days(visits, thresholds).join(
        stale_keys, _USER_DAY_KEYS, "left_semi"
    )
    return affected.withColumn("day", clock.day("start_ts")).distinct()


def _expand_user_days(user_days: DataFrame, radius_days: int) -> DataFrame:
    day_range = F.sequence(
        F.date_sub("day", radius_days), F.date_add("day", radius_days)
    )
    return user_days.select("user_id", F.explode(day_range).alias("day"))


def _rebuild_affected_visits(
    piece_store: PartitionedStore,
    stale_keys: DataFrame,
    thresholds: Thresholds,
    scratch: ScratchSpace,
) -> tuple[DataFrame, list[date]]:
    """Rebuild the visits that depend on stale user-days and return them with the days read.

    The set of user-days to read expands in doubling steps, and only where a visit extends beyond it.
    Users are independent, so each later iteration only merges the pieces of the unresolved users.
    """
    step = math.ceil(thresholds.max_gap_s / clock.SECONDS_PER_DAY)
    scope = scratch.table(_expand_user_days(stale_keys, step).distinct())
    resolved_dfs, days_read = [], set()
    while True:
        days = list_partition_values(scope)
        days_read.update(days)
        pieces = piece_store.read(days).join(scope, _USER_DAY_KEYS, "left_semi")
        visits = scratch.table(
            _find_affected_visits(
                segmentation.join_pieces(pieces, thresholds), stale_keys, thresholds
            )
        )
        required_keys = _explode_adjacent_days(visits, thresholds).select(
            *_USER_DAY_KEYS
        )
        missing_keys = scratch.table(
            required_keys.join(scope, _USER_DAY_KEYS, "left_anti")
        )
        if missing_keys.isEmpty():
            return reduce(DataFrame.unionByName, resolved_dfs, visits), sorted(
                days_read
            )
        resolved_dfs.append(visits.join(missing_keys, "user_id", "left_anti"))
        unresolved_keys = scope.join(missing_keys, "user_id", "left_semi")
        scope = scratch.replace(
            scope,
            unresolved_keys.union(_expand_user_days(missing_keys, step)).distinct(),
        )
        step = 2 * step + 1


def _write_changed_stays(
    store: PartitionedStore, old_stays: DataFrame, new_stays: DataFrame
) -> None:
    """Replace ``old_stays`` with ``new_stays``, overwriting only the partitions where they differ."""
    combined = old_stays.unionByName(new_stays)
    changed_days = list_partition_values(
        combined.groupBy(*combined.columns).count().where("count = 1")
    )
    unaffected = store.read(changed_days).join(
        old_stays, ["user_id", "start_ts"], "left_anti"
    )
    store.replace(
        changed_days,
        new_stays.where(F.col("day").isin(changed_days)).unionByName(unaffected),
    )


def refresh_stays(
    signals: DataFrame,
    cells: DataFrame,
    days: Iterable[date],
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Apply the complete deliveries for ``days``, skipping any that were already applied.

    Each step recomputes its table from the previous one, so an interrupted run is safe to retry.
    """
    spark = signals.sparkSession
    piece_store = PartitionedStore(
        spark, f"{output}/pieces", f"{segmentation.PIECE_SCHEMA}, day DATE"
    )
    stay_store = get_stay_store(spark, output)
    ledger = DeliveryLedger(spark, f"{output}/stays_ledger")
    piece_store.recover()
    stay_store.recover()
    new_days = sorted(set(days) - ledger.applied())
    if not new_days:
        return
    merge_result = deliveries.merge_deliveries(signals, new_days, output)

    window_s = _compute_dependency_window_s(cells, thresholds)
    affected_day = _explode_days(
        clock.add_seconds("ts", -window_s), clock.add_seconds("ts", window_s)
    )
    new_records = cleaning.drop_invalid(
        deliveries.filter_by_delivery_days(signals, new_days)
    )
    stale_keys = materialize(
        new_records.select("user_id", affected_day.alias("day")).distinct()
    )
    stale_days = list_partition_values(stale_keys)
    record_store = deliveries.get_record_store(spark, output)
    new_pieces = _recompute_pieces(
        record_store, merge_result, stale_keys, cells, window_s, thresholds
    )
    unaffected_pieces = piece_store.read(stale_days).join(
        stale_keys, _USER_DAY_KEYS, "left_anti"
    )
    piece_store.replace(stale_days, new_pieces.unionByName(unaffected_pieces))

    with ScratchSpace() as scratch:
        visits, days_read = _rebuild_affected_visits(
            piece_store, stale_keys, thresholds, scratch
        )
        old_stays = scratch.table(
            _find_affected_visits(stay_store.read(days_read), stale_keys, thresholds)
        )
        _write_changed_stays(
            stay_store, old_stays, segmentation.stays(visits, thresholds.min_dwell_s)
        )
    ledger.record(new_days)
