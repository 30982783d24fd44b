"""Classify journeys as walk, bike, bus, car or rail from the surrounding network records."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock, geo, text
from cellwake.models.forest import Classifier
from cellwake.operators import calibration, shuffles
from cellwake.sources.schemas import EVENT_TYPES
from cellwake.sources.workspace import materialize

MODES = ("walk", "bike", "bus", "car", "rail")
SLOT_S = 300
CONTEXT_S = 2 * clock.SECONDS_PER_HOUR

_JOURNEY_COLUMNS = ("entry_id", "start_ts", "end_ts")
_SUM_EXPRS = tuple(
    f"sum({name}) AS {name}" for name in ("lon", "lat", "n", "n_handovers")
)

MODE_CLASSIFIER = Classifier(
    features=(
        "duration_s",
        "start_hour",
        "is_weekday",
        "displacement_m",
        "speed_kmh",
        "path_m",
        "path_kmh",
        "top_kmh",
        "n_points",
        "handovers_per_hour",
        *(f"habit_{mode}" for mode in MODES),
    ),
    label="travel_mode",
    classes=MODES,
)


def _preaggregate_points(points: DataFrame) -> DataFrame:
    """Partially aggregate ``_SUM_EXPRS`` per user and five-minute slot to limit data skew."""
    is_handover = text.normalize_enum("event_type", EVENT_TYPES) == "handover"
    slotted = points.select(
        "user_id",
        clock.slot_start("ts", SLOT_S).alias("ts"),
        "lon",
        "lat",
        F.lit(1).alias("n"),
        F.when(is_handover, 1).otherwise(0).alias("n_handovers"),
        F.expr("is_split" if "is_split" in points.columns else "true").alias(
            "may_flood"
        ),
    )
    aggregated = (
        slotted.where("may_flood")
        .groupBy("user_id", "ts")
        .agg(*map(F.expr, _SUM_EXPRS))
    )
    return slotted.where("NOT may_flood").drop("may_flood").unionByName(aggregated)


def _join_context_slots(journeys: DataFrame, points: DataFrame) -> DataFrame:
    """Join each journey to its user's five-minute mean positions and the leg leading to each one.

    Journeys and points share a single shuffle by user and are then matched within time buckets.
    """
    context_bounds = clock.add_seconds("start_ts", -CONTEXT_S), clock.add_seconds(
        "end_ts", CONTEXT_S
    )
    time_window = Window.partitionBy("user_id", "entry_id").orderBy("ts")
    is_slot = F.isnull("entry_id")
    time_buckets = F.when(is_slot, F.array(clock.slot_no("ts", CONTEXT_S)))
    slot_struct = F.struct("ts", "lon", "lat", "n", "n_handovers", "leg_m", "leg_kmh")
    return (
        _preaggregate_points(points)
        .unionByName(
            journeys.select("user_id", *_JOURNEY_COLUMNS), allowMissingColumns=True
        )
        .repartition(shuffles.estimate_task_count(points, 3), "user_id")
        .groupBy("user_id", "ts", *_JOURNEY_COLUMNS)
        .agg(*map(F.expr, _SUM_EXPRS))
        .withColumns({name: F.col(name) / F.col("n") for name in ("lon", "lat")})
        .withColumn("prior", F.lag(F.struct("ts", "lon", "lat")).over(time_window))
        .withColumn("leg_m", geo.distance_m("prior.lon", "prior.lat", "lon", "lat"))
        .withColumn(
            "leg_kmh", F.col("leg_m") / clock.seconds_between("prior.ts", "ts") * 3.6
        )
        .withColumn(
            "tile",
            F.explode(
                time_buckets.otherwise(
                    clock.slot_indices_between(*context_bounds, CONTEXT_S)
                )
            ),
        )
        .groupBy("user_id", "tile")
        .agg(
            F.collect_list(F.when(is_slot, slot_struct)).alias("slots"),
            F.collect_list(F.when(~is_slot, F.struct(*_JOURNEY_COLUMNS))).alias(
                "journeys"
            ),
        )
        .select("user_id", "slots", F.inline("journeys"))
        .select("user_id", *_JOURNEY_COLUMNS, F.inline("slots"))
    )


def _compute_movement_features(journeys: DataFrame, points: DataFrame) -> DataFrame:
    """Compute movement features from the records shortly before, during and after each journey."""
    ts_before = F.when(F.col("ts") < F.col("start_ts"), F.col("ts"))
    ts_after = F.when(F.col("ts") >= F.col("end_ts"), F.col("ts"))
    start_coords = (
        F.coalesce(F.max_by(x, ts_before), F.min_by(x, "ts")).alias(x)
        for x in ("lon", "lat")
    )
    end_coords = (
        F.coalesce(F.min_by(x, ts_after), F.max_by(x, "ts")).alias(x)
        for x in ("lon", "lat")
    )

    def mask_outside_journey(name: str) -> Column:
        return F.when(
            F.col("ts").between(F.col("start_ts"), F.col("end_ts")), F.col(name)
        )

    return (
        _join_context_slots(journeys, points)
        .groupBy("user_id", "entry_id")
        .agg(
            F.struct(*start_coords).alias("a"),
            F.struct(*end_coords).alias("b"),
            F.sum(mask_outside_journey("leg_m")).alias("path_m"),
            F.max(mask_outside_journey("leg_kmh")).alias("top_kmh"),
            F.sum(mask_outside_journey("n")).alias("n_points"),
            F.sum(mask_outside_journey("n_handovers")).alias("n_handovers"),
        )
        .withColumn(
            "displacement_m", geo.distance_m("a.lon", "a.lat", "b.lon", "b.lat")
        )
        .drop("user_id", "a", "b")
    )


def add_journey_features(journeys: DataFrame, points: DataFrame) -> DataFrame:
    """Add the classifier features to ``journeys``, where ``is_training`` marks the training set.

    The ``habit`` features are leave-one-out mode shares over the user's training journeys.
    Both inputs are read several times and should be materialized.
    """
    has_training_label = {
        mode: F.col("is_training") & (F.col("travel_mode") == mode) for mode in MODES
    }
    mode_counts = journeys.groupBy("user_id").agg(
        F.count_if("is_training").alias("n_taught"),
        *(
            F.count_if(has_training_label[mode]).alias(f"habit_{mode}")
            for mode in MODES
        ),
    )
    n_others = F.col("n_taught") - F.col("is_training").cast("int")
    mode_shares = {
        f"habit_{mode}": F.try_divide(
            F.col(f"habit_{mode}") - has_training_label[mode].cast("int"), n_others
        )
        for mode in MODES
    }
    duration_s = clock.seconds_between("start_ts", "end_ts")
    return (
        journeys.join(_compute_movement_features(journeys, points), "entry_id", "left")
        .join(materialize(mode_counts), "user_id")
        .withColumns(
            {
                "duration_s": duration_s,
                "start_hour": clock.time_of_day_h("start_ts"),
                "is_weekday": clock.is_weekday("start_ts"),
                "speed_kmh": F.col("displacement_m") / duration_s * 3.6,
                "path_kmh": F.col("path_m") / duration_s * 3.6,
                "handovers_per_hour": F.col("n_handovers")
                / duration_s
                * clock.SECONDS_PER_HOUR,
                **mode_shares,
            }
        )
    )


def prepare_reported_journeys(diaries: DataFrame, holdout_from: date) -> DataFrame:
    """Materialize diary journeys with a known mode, setting ``is_training`` before the holdout."""
    return materialize(
        calibration.journeys(diaries)
        .where(F.col("travel_mode").isin(*MODES))
        .withColumn("is_training", F.col("start_ts") < clock.start_of_day(holdout_from))
    )


def convert_trips_to_journeys(trips: DataFrame, reported: DataFrame) -> DataFrame:
    """Convert detected trips to the journey schema, labelled from matching ``reported`` journeys.

    A match must overlap by at least half of both durations, and the lowest ``entry_id`` breaks ties.
    Training entries set ``travel_mode``; the rest set ``checked_mode``, which the model never sees.
    """
    trips = trips.selectExpr(
        "xxhash64(user_id, depart_ts) AS entry_id",
        "user_id",
        "depart_ts AS start_ts",
        "arrive_ts AS end_ts",
        "origin_zone",
        "dest_zone",
    )
    entries = reported.selectExpr(
        "user_id",
        "start_ts AS from_ts",
        "end_ts AS until_ts",
        "is_training",
        "(entry_id, travel_mode) AS entry",
    )
    # A matching trip always covers the entry's midpoint, so that day can be part of the join key.
    midpoint = F.timestamp_micros(
        F.expr("(unix_micros(from_ts) + unix_micros(until_ts)) DIV 2")
    )
    days = F.explode(
        clock.slot_indices_between("start_ts", "end_ts", clock.SECONDS_PER_DAY)
    )
    overlap = clock.micros_between(
        F.greatest("start_ts", "from_ts"), F.least("end_ts", "until_ts")
    )
    max_duration = F.greatest(
        clock.micros_between("start_ts", "end_ts"),
        clock.micros_between("from_ts", "until_ts"),
    )
    modes = (
        trips.withColumn("day_no", days)
        .join(
            entries.withColumn(
                "day_no", clock.slot_no(midpoint, clock.SECONDS_PER_DAY)
            ),
            ["user_id", "day_no"],
        )
        .where(2 * overlap >= max_duration)
        .groupBy("entry_id")
        .agg(
            F.expr("min(if(is_training, entry, NULL)).travel_mode AS travel_mode"),
            F.expr("min(if(is_training, NULL, entry)).travel_mode AS checked_mode"),
        )
    )
    return trips.join(modes, "entry_id", "left").withColumn(
        "is_training", F.isnotnull("travel_mode")
    )


def predict_trip_modes(
    trips: DataFrame, points: DataFrame, reported: DataFrame, path: str
) -> DataFrame:
    """Train the classifier, save it to ``path`` and return every trip with its ``predicted`` mode."""
    journeys = materialize(convert_trips_to_journeys(trips, reported))
    examples = materialize(add_journey_features(journeys, points))
    model = MODE_CLASSIFIER.fit(examples.where("is_training"), path)
    return MODE_CLASSIFIER.predict(model, examples)


def compute_modal_split(predictions: DataFrame) -> DataFrame:
    """Count predicted trips and their agreement with held-out labels per zone pair and mode."""
    od_cols = ["origin_zone", "dest_zone"]
    is_predicted = "predicted = travel_mode"
    count_conditions = {
        "pair_trips": "true",
        "n_trips": is_predicted,
        "n_reported": "checked_mode = travel_mode",
        "n_agreed": f"checked_mode = travel_mode AND {is_predicted}",
    }
    return (
        predictions.groupBy(*od_cols, "predicted", "checked_mode")
        .count()
        .withColumn("travel_mode", F.explode(F.lit(list(MODES))))
        .groupBy(*od_cols, "travel_mode")
        .agg(
            *(
                F.expr(f"sum(if({condition}, count, 0)) AS {name}")
                for name, condition in count_conditions.items()
            )
        )
        .withColumn("share", F.col("n_trips") / F.col("pair_trips"))
        .select(
            *od_cols,
            "travel_mode",
            "pair_trips",
            "n_trips",
            "share",
            "n_reported",
            "n_agreed",
        )
    )
