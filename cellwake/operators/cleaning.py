"""Validation, deduplication, geolocation and radio noise filtering of raw signalling records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo
from cellwake.functions.columns import assign
from cellwake.operators import shuffles, timeline
from cellwake.operators.timeline import WindowStep
from cellwake.settings import DEFAULT_THRESHOLDS, Thresholds
from cellwake.sources.store import count_rows_by_partition
from cellwake.sources.workspace import materialize


def is_valid() -> Column:
    """Return whether a record has a non-null user, timestamp and cell."""
    return F.expr("user_id IS NOT NULL AND ts IS NOT NULL AND cell_id IS NOT NULL")


def drop_invalid(signals: DataFrame) -> DataFrame:
    """Drop records with a null user, timestamp or cell."""
    return signals.where(is_valid())


def _deduplicate_by_timestamp(records: DataFrame) -> DataFrame:
    value_columns = (name for name in records.columns if name not in ("user_id", "ts"))
    min_by_aggs = (
        F.expr(f"min_by({name}, record_id) AS {name}") for name in value_columns
    )
    deduplicated = records.groupBy("user_id", "ts").agg(
        *min_by_aggs, F.expr("count(*) > 1 AS has_rivals")
    )
    return deduplicated.selectExpr(*records.columns, "has_rivals")


def deduplicate(signals: DataFrame) -> DataFrame:
    """Keep the record with the lowest ``record_id`` for each user and timestamp."""
    return _deduplicate_by_timestamp(signals).drop("has_rivals")


def deduplicate_by_day(
    records: DataFrame,
    *keys: str,
    n_rows: int | None = None,
    cuts: timeline.Cuts | None = None,
    sizes: Mapping[date | None, int] | None = None,
) -> DataFrame:
    """Keep the lowest ``record_id`` per ``day`` and ``keys``, with few days in each task.

    One shuffle serves both the deduplication and a write partitioned by ``day``, the UTC date of
    ``ts``. Only heavy skew on a single timestamp adds a shuffle, with map-side aggregation
    collapsing the duplicates first. ``records`` is scanned several times, or only once if the
    caller provides an upper bound ``n_rows``, the ``cuts`` used to detect such skew and approximate
    row counts per day in ``sizes``.
    """
    if sizes is None:
        # A faulty clock can give years outside Python's date range; treat those days as null.
        valid_day = F.when(
            F.year("day").between(date.min.year, date.max.year), F.col("day")
        )
        sizes = count_rows_by_partition(records.select(valid_day.alias("day")))
    n_rows = sum(sizes.values()) if n_rows is None else n_rows
    cuts = timeline.plan_cuts(records, n_rows) if cuts is None else cuts
    n_tasks = shuffles.estimate_task_count(records, n_rows=n_rows)
    if timeline.has_skewed_timestamp(cuts):
        first_record = F.min_by(F.struct(*records.columns), "record_id")
        records = (
            records.groupBy("day", *keys).agg(first_record.alias("row")).select("row.*")
        )
    # The day can be derived from the timestamp, so drop it to save space in the sort.
    repartitioned = shuffles.repartition_by_day(records, keys, sizes, n_tasks).drop(
        "day"
    )
    day = clock.day("ts")
    dedup_window = Window.partitionBy(*keys, *([] if "ts" in keys else [day]), "part")
    ranked = repartitioned.withColumn(
        "place", F.row_number().over(dedup_window.orderBy("record_id"))
    )
    return ranked.where("place = 1").withColumn("day", day).select(*records.columns)


def deduplicate_in_slices(records: DataFrame, cuts: timeline.Cuts) -> DataFrame:
    """Slice and deduplicate valid records; ``has_rivals`` flags those that had duplicates.

    This reuses the shuffle and sort that the trajectory rules need anyway. Only heavy skew on a
    single timestamp adds a shuffle, with map-side aggregation collapsing the duplicates first.
    """
    if timeline.has_skewed_timestamp(cuts):
        return timeline.apply_cuts(_deduplicate_by_timestamp(records), cuts)
    window_sql = f"{timeline.SLICE_WINDOW}, record_id"
    flagged = assign(
        timeline.apply_cuts(records, cuts),
        is_repeat=f"ts <=> lag(ts) OVER ({window_sql})",
        has_rivals=f"ts <=> lead(ts) OVER ({window_sql})",
    )
    return flagged.where("NOT is_repeat").drop("is_repeat")


def filter_usable_cells(cells: DataFrame) -> DataFrame:
    """Return the cells that have a position and a zone."""
    return cells.selectExpr("cell_id", "lon", "lat", "zone_id").where(
        "lon IS NOT NULL AND lat IS NOT NULL AND zone_id IS NOT NULL"
    )


def locate(signals: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``lon``, ``lat`` and ``zone_id``; drop the records whose cell lacks any of them."""
    located = signals.join(filter_usable_cells(cells), "cell_id")
    return located.selectExpr(*signals.columns, "lon", "lat", "zone_id")


def sightings(signals: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the valid, located records without removing duplicates or radio noise."""
    return locate(drop_invalid(signals), cells)


def raw_points(signals: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the valid, deduplicated, located records in slices, without removing radio noise."""
    deduplicated = deduplicate_in_slices(
        drop_invalid(signals), timeline.plan_cuts(signals)
    )
    return locate(deduplicated.drop("has_rivals"), cells)


def drift(max_kmh: float = DEFAULT_THRESHOLDS.max_kmh) -> WindowStep:
    """Build the rule that drops points whose inbound and outbound speeds both exceed ``max_kmh``."""

    def exceeds_max_speed(neighbour: str) -> str:
        metres = geo.haversine_sql("lon", "lat", f"{neighbour}.lon", f"{neighbour}.lat")
        seconds = f"abs(unix_micros({neighbour}.ts) - unix_micros(ts)) / {clock.MICROS_PER_SECOND}"
        # Manhattan distance is an upper bound on haversine distance and needs no trigonometry.
        upper_bound = f"(abs({neighbour}.lon - lon) + abs({neighbour}.lat - lat)) * {geo.METRES_PER_DEGREE}D"
        max_metres = f"{seconds} * {max_kmh / 3.6}D"
        return f"{upper_bound} > {max_metres} AND {metres} > {max_metres}"

    is_drift = f"{exceeds_max_speed('before')} AND {exceeds_max_speed('after')}"
    return WindowStep("drift", "ts, lon, lat", is_drift, drops=True)


def ping_pong(max_span_s: int = DEFAULT_THRESHOLDS.max_span_s) -> WindowStep:
    """Build the rule that drops B from a cell sequence A, B, A spanning at most ``max_span_s``."""
    is_ping_pong = (
        "before.cell_id = after.cell_id AND before.cell_id != cell_id"
        f" AND unix_micros(after.ts) - unix_micros(before.ts) <= {max_span_s * clock.MICROS_PER_SECOND}"
    )
    return WindowStep("ping_pong", "ts, cell_id", is_ping_pong, drops=True)


def build_noise_rules(limits: Thresholds = DEFAULT_THRESHOLDS) -> list[WindowStep]:
    """Return the drift and ping-pong rules, in order, for operators to apply in their own shuffle."""
    return [drift(limits.max_kmh), ping_pong(limits.max_span_s)]


def drop_drift(
    points: DataFrame, max_kmh: float = DEFAULT_THRESHOLDS.max_kmh
) -> DataFrame:
    """Drop jumps to distant cells in one pass, always keeping a user's first and last points."""
    return timeline.apply_steps(points, [drift(max_kmh)])


def drop_ping_pong(
    points: DataFrame, max_span_s: int = DEFAULT_THRESHOLDS.max_span_s
) -> DataFrame:
    """Drop ping-pong handovers in one pass, always keeping a user's first and last points."""
    return timeline.apply_steps(points, [ping_pong(max_span_s)])


def clean(
    signals: DataFrame, cells: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Drop invalid, duplicate, unlocated, drift and ping-pong records, in this order."""
    points = timeline.apply_steps(raw_points(signals, cells), build_noise_rules(limits))
    return points.drop(*timeline.SLICE_COLUMNS)


def outcomes(
    signals: DataFrame, cells: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Label every raw row with the first cleaning rule that drops it, or as ``kept``.

    Returns the columns of ``signals`` plus ``outcome`` and ``n_rows``. ``n_rows`` is 1, except for
    identical duplicates, which are counted in a single row.
    """
    drift_rule, ping_pong_rule = build_noise_rules(limits)
    valid = drop_invalid(signals)
    deduplicated = deduplicate_in_slices(valid, timeline.plan_cuts(signals))
    duplicate_keys = deduplicated.where("has_rivals").selectExpr(
        "user_id", "ts", "record_id AS winner"
    )
    duplicate_keys = materialize(duplicate_keys)
    duplicates = (
        shuffles.candidates(valid, duplicate_keys, ["user_id", "ts"])
        .join(duplicate_keys, ["user_id", "ts"])
        .groupBy(*signals.columns, "winner")
        .agg(F.expr("count(*) - if(record_id = winner, 1, 0) AS n_rows"))
        .where("n_rows > 0")
    )
    # The branches below read the same columns, so they share one shuffle of the records.
    deduplicated = deduplicated.join(filter_usable_cells(cells), "cell_id", "left")
    located = deduplicated.where("zone_id IS NOT NULL")
    drift_points = timeline.apply_steps(
        located, [replace(drift_rule, drops=False)]
    ).where("drift")
    non_drift_points = timeline.apply_steps(
        located, [drift_rule, replace(ping_pong_rule, drops=False)]
    )

    def with_outcome(df: DataFrame, outcome: str, n_rows: str = "1L") -> DataFrame:
        return df.selectExpr(
            *signals.columns, f"{outcome} AS outcome", f"{n_rows} AS n_rows"
        )

    return (
        with_outcome(signals.where(~is_valid()), "'invalid'")
        .union(with_outcome(duplicates, "'duplicate'", "n_rows"))
        .union(with_outcome(deduplicated.where("zone_id IS NULL"), "'unlocated'"))
        .union(with_outcome(drift_points, "'drift'"))
        .union(with_outcome(non_drift_points, "if(ping_pong, 'ping_pong', 'kept')"))
    )
