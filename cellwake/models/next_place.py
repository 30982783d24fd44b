"""Predict a user's destination zone with an interpolated Markov model.

The model is a table of destination scores per context. Contexts range from specific (user, origin
zone and time of day) to global. The table grows with the number of users and is applied with a
join, so it never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock
from cellwake.sources.workspace import materialize

HOURS_PER_DAY_PART = 4

# The trip fields that each context conditions on, mapped to its mixture weight.
CONTEXT_WEIGHTS = {
    ("user_id", "origin_zone", "day_part"): 4.0,
    ("user_id", "origin_cell"): 3.0,
    ("user_id", "origin_zone"): 2.0,
    ("user_id", "day_part"): 2.0,
    ("user_id",): 1.0,
    ("origin_cell",): 1.0,
    ("origin_zone",): 0.5,
    (): 0.01,
}
_CONTEXT_FIELDS = ("user_id", "origin_zone", "origin_cell", "day_part")
_CONTEXT_KEY = ["context_no", *(f"given_{field}" for field in _CONTEXT_FIELDS)]


def _is_shared_context() -> Column:
    shared_indices = [
        index for index, fields in enumerate(CONTEXT_WEIGHTS) if "user_id" not in fields
    ]
    return F.col("context_no").isin(shared_indices)


def _explode_contexts(trips: DataFrame) -> DataFrame:
    hour_bucket = F.floor(clock.hour("depart_ts") / HOURS_PER_DAY_PART)
    day_part = hour_bucket * 2 + clock.is_weekday("depart_ts").cast("long")
    keys = (
        F.struct(
            F.lit(index).alias("context_no"),
            *(
                F.expr(name if name in fields else "0L").alias(f"given_{name}")
                for name in _CONTEXT_FIELDS
            ),
        )
        for index, fields in enumerate(CONTEXT_WEIGHTS)
    )
    return trips.withColumn("day_part", day_part).select(
        *trips.columns, F.inline(F.array(*keys))
    )


def fit(trips: DataFrame) -> DataFrame:
    """Compute the ``evidence`` score per context and ``zone``, down-weighting rare contexts."""
    weight = F.get(F.lit(list(CONTEXT_WEIGHTS.values())), F.col("context_no"))
    context_window = Window.partitionBy(*_CONTEXT_KEY)
    return (
        _explode_contexts(trips)
        .groupBy(*_CONTEXT_KEY, F.col("dest_zone").alias("zone"))
        .count()
        .withColumn(
            "evidence",
            weight * F.col("count") / (F.sum("count").over(context_window) + 1),
        )
        .drop("count")
    )


def _select_most_likely(scores: DataFrame, group_cols: list[str]) -> DataFrame:
    # Round the scores so that tie-breaking does not depend on floating-point summation order.
    argmax_expr = "max_by(zone, if(zone IS NULL, NULL, (round(evidence, 9), zone))) AS predicted_zone"
    return scores.groupBy(*group_cols).agg(F.expr(argmax_expr))


def predict(model: DataFrame, trips: DataFrame) -> DataFrame:
    """Return each trip's endpoints and ``predicted_zone``, which is null only for an empty model.

    Scores from contexts shared by all users are aggregated once per origin. The best zone for a trip
    is then either its origin's top zone or one of the user's own destinations, which avoids a cross
    join of trips and zones.
    """
    origin_cols = ["origin_cell", "origin_zone"]
    trip_cols = ["user_id", "depart_ts", *origin_cols, "dest_zone"]
    trip_contexts = _explode_contexts(trips)
    total_score = F.sum("evidence").alias("evidence")
    origins = (
        trip_contexts.where(_is_shared_context())
        .select(*origin_cols, *_CONTEXT_KEY)
        .distinct()
    )
    shared_scores = materialize(
        origins.join(model, _CONTEXT_KEY).groupBy(*origin_cols, "zone").agg(total_score)
    )
    top_shared_zones = trips.join(
        materialize(_select_most_likely(shared_scores, origin_cols)),
        origin_cols,
        "left",
    )
    user_scores = (
        trip_contexts.where(~_is_shared_context())
        .join(model, _CONTEXT_KEY)
        .select(*trip_cols, "zone", "evidence")
    )
    candidates = user_scores.union(
        top_shared_zones.selectExpr(*trip_cols, "predicted_zone", "0D")
    )
    combined_scores = (
        candidates.groupBy(*trip_cols, "zone")
        .agg(F.sum("evidence").alias("own"))
        .join(shared_scores, [*origin_cols, "zone"], "left")
        .withColumn("evidence", F.expr("own + coalesce(evidence, 0)"))
    )
    return _select_most_likely(combined_scores, trip_cols).drop("origin_cell")
