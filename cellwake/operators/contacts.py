"""Co-presence contacts: two users whose stays in the same cell overlap for a minimum duration.

A group of n people has O(n^2) contacts, so contacts are counted and traced without enumerating
pairs. After subtracting the minimum overlap from the end of every stay, two stays are in contact
if and only if the trimmed intervals intersect. The contact begins at the later of the two starts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.operators import ranking
from cellwake.sources.workspace import ScratchSpace, materialize

MIN_OVERLAP_S = 900
# Running totals are partitioned into time blocks of this length, so a hot cell (e.g. a stadium
# filling up) is spread over many tasks.
BLOCK_S = 300


def _compute_contact_spans(stays: DataFrame, min_overlap_s: int) -> DataFrame:
    """Return the interval, ``start_ts`` to ``last_ts``, in which each stay can begin a contact."""
    last_ts = clock.add_seconds("end_ts", -min_overlap_s).alias("last_ts")
    return stays.select("user_id", "cell_id", "start_ts", last_ts).where(
        "last_ts >= start_ts"
    )


def build_contact_matrix(
    stays: DataFrame, subscribers: DataFrame, min_overlap_s: int = MIN_OVERLAP_S
) -> DataFrame:
    """Count contacts per day and pair of age bands, once in each direction.

    A running total per cell and age band gives the number of people present at each arrival.
    """
    events = materialize(
        _compute_contact_spans(stays, min_overlap_s)
        .join(subscribers.select("user_id", "age_band"), "user_id", "left")
        .selectExpr(
            "cell_id",
            "coalesce(age_band, 'unknown') AS band",
            "stack(2, start_ts, true, last_ts + INTERVAL 1 MICROSECOND, false) AS (ts, arrives)",
        )
        .groupBy("cell_id", "band", "ts", "arrives")
        .agg(F.count("*").alias("n"))
    )
    deltas = events.selectExpr(
        "cell_id",
        "band AS other_band",
        "ts",
        "if(arrives, band, NULL) AS band",
        "if(arrives, n, -n) AS change",
        "0L AS n",
    )
    lookups = (
        events.where("arrives")
        .join(deltas.select("cell_id", "other_band").distinct(), "cell_id")
        .selectExpr("cell_id", "other_band", "ts", "band", "0L AS change", "n")
    )
    # At equal timestamps, departures sort first (null band), then each band's lookup precedes its
    # arrival. When two bands arrive simultaneously, only the second one counts the contact.
    occupancy = ranking.running_total(
        deltas.union(lookups),
        keys=["cell_id", "other_band"],
        block=clock.slot_no("ts", BLOCK_S),
        order=["ts", "band", "change"],
        amount="change",
    )
    return (
        occupancy.where("n > 0")
        .groupBy(clock.day("ts").alias("day"), "band", "other_band")
        .agg(
            F.expr(
                "sum(n * running_total + if(band = other_band, n * (n - 1) div 2, 0)) AS n"
            )
        )
        .selectExpr(
            "day",
            "n",
            "stack(2, band, other_band, other_band, band) AS (age_band, other_band)",
        )
        .groupBy("day", "age_band", "other_band")
        .agg(F.sum("n").alias("n_contacts"))
        .where("n_contacts > 0")
    )


def _merge_exposure_periods(spans: DataFrame, min_span_s: int) -> DataFrame:
    """Merge exposed users' spans into disjoint periods per cell, generation and ``is_new``."""
    keys = ["cell_id", "generation", "is_new"]
    window = Window.partitionBy(*keys).orderBy("start_ts")
    prev_max_end = F.max("last_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # Spans that start within the minimum span length of each other always overlap, so they can be
    # pre-aggregated to one row per slot of that length before any shuffle.
    slot = clock.slot_no("start_ts", min_span_s) if min_span_s else F.col("start_ts")
    return (
        spans.groupBy(*keys, slot.alias("slot"))
        .agg(F.min("start_ts").alias("start_ts"), F.max("last_ts").alias("last_ts"))
        .withColumn("opens", F.col("start_ts") > prev_max_end)
        .withColumn("period", F.count_if("opens").over(window))
        .groupBy(*keys, "period")
        .agg(F.min("start_ts").alias("from_ts"), F.max("last_ts").alias("until_ts"))
    )


def trace_exposure(
    stays: DataFrame,
    seeds: DataFrame,
    seed_day: date,
    min_overlap_s: int = MIN_OVERLAP_S,
) -> DataFrame:
    """Trace contact chains from the users in ``seeds``, who are exposed on ``seed_day``.

    Returns ``exposed_on`` and ``generation`` for every exposed user. Users can expose others from
    the day after their own exposure, so days are processed in order, each reading only its stays.
    """
    day_index = F.explode(
        clock.slot_indices_between("start_ts", "last_ts", clock.SECONDS_PER_DAY)
    )
    spans = materialize(
        _compute_contact_spans(stays, min_overlap_s)
        .withColumn("day", day_index)
        .withColumn("day", F.date_from_unix_date(F.col("day").cast("int")))
        .where(F.col("day") > F.lit(seed_day))
        .withColumn("is_new", clock.day("start_ts") == F.col("day"))
        .hint("rebalance", "day"),
        partition_by="day",
    )
    min_span = F.floor(F.min(clock.seconds_between("start_ts", "last_ts")))

    def explode_time_buckets(start: str, end: str, day: date) -> Column:
        midnight = clock.start_of_day(day)
        bounds = F.greatest(start, midnight), F.least(
            end, clock.add_seconds(midnight, clock.SECONDS_PER_DAY)
        )
        return F.explode(
            clock.slot_indices_between(*bounds, 3 * clock.SECONDS_PER_HOUR)
        )

    scratch = ScratchSpace()
    exposed = scratch.table(
        seeds.select("user_id")
        .distinct()
        .withColumns({"exposed_on": F.lit(seed_day), "generation": F.lit(0)})
    )
    for day, min_span_s in sorted(spans.groupBy("day").agg(min_span).collect()):
        day_spans = spans.where(F.col("day") == F.lit(day)).join(
            exposed, "user_id", "left"
        )
        periods = _merge_exposure_periods(
            day_spans.where("generation IS NOT NULL"), min_span_s
        )
        # A contact belongs to this day only if at least one of the two stays started on it.
        newly_exposed = (
            day_spans.where("generation IS NULL")
            .selectExpr(
                "user_id", "cell_id", "start_ts", "last_ts", "is_new AS arrived_today"
            )
            .withColumn("tile", explode_time_buckets("start_ts", "last_ts", day))
            .join(
                periods.withColumn(
                    "tile", explode_time_buckets("from_ts", "until_ts", day)
                ),
                ["cell_id", "tile"],
            )
            .where(
                "start_ts <= until_ts AND from_ts <= last_ts AND (arrived_today OR is_new)"
            )
            .groupBy("user_id")
            .agg(
                F.lit(day).alias("exposed_on"),
                (F.min("generation") + 1).alias("generation"),
            )
        )
        exposed = scratch.replace(exposed, exposed.union(newly_exposed))
    return exposed
