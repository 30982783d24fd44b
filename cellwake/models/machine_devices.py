"""Detect meters, trackers and other machine devices from their network usage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions import clock, geo, text
from cellwake.models.forest import Classifier
from cellwake.operators import cleaning
from cellwake.sources.schemas import EVENT_TYPES

DEVICE_CLASSES = ("handset", "machine")
SLEEPING_HOURS = (0, 6)

DEVICE_CLASSIFIER = Classifier(
    features=(
        "n_hours",
        "records_per_hour",
        "hourly_variation",
        "night_share",
        "moving_share",
        "spread_m",
        *(f"{event}_share" for event in EVENT_TYPES),
    ),
    label="device_class",
    classes=DEVICE_CLASSES,
    depth=6,
)


def build_device_features(signals: DataFrame, cells: DataFrame) -> DataFrame:
    """Build the classifier features for each user from hourly aggregates."""
    n_records = F.col("n")
    hourly_stats = (
        signals.where("user_id IS NOT NULL")
        .join(cleaning.filter_usable_cells(cells), "cell_id", "left")
        .withColumn("event_type", text.normalize_enum("event_type", EVENT_TYPES))
        .groupBy("user_id", clock.slot_start("ts").alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.avg("lon").alias("lon"),
            F.avg("lat").alias("lat"),
            (F.min("zone_id") != F.max("zone_id")).alias("moves"),
            *(
                F.count_if(F.col("event_type") == event).alias(event)
                for event in EVENT_TYPES
            ),
        )
    )
    spread_deg = F.expr(
        "sqrt(var_pop(lat) + var_pop(lon) * pow(cos(radians(avg(lat))), 2))"
    )
    is_night = clock.is_in_hour_range("hour", SLEEPING_HOURS).cast("int")
    return hourly_stats.groupBy("user_id").agg(
        F.count("hour").alias("n_hours"),
        F.avg(n_records).alias("records_per_hour"),
        (F.stddev_pop(n_records) / F.avg(n_records)).alias("hourly_variation"),
        (F.sum(n_records * is_night) / F.sum(n_records)).alias("night_share"),
        F.avg(F.col("moves").cast("int")).alias("moving_share"),
        (spread_deg * geo.METRES_PER_DEGREE).alias("spread_m"),
        *(
            (F.sum(event) / F.sum(n_records)).alias(f"{event}_share")
            for event in EVENT_TYPES
        ),
    )


def label_devices(
    devices: DataFrame, subscribers: DataFrame, holdout_modulus: int = 5
) -> DataFrame:
    """Add the registered ``device_class`` (null if unknown) and a per-user ``held_out`` flag."""
    label = text.normalize_enum("device_class", DEVICE_CLASSES).alias("device_class")
    labelled = devices.join(subscribers.select("user_id", label), "user_id", "left")
    return labelled.withColumn("held_out", F.col("user_id") % holdout_modulus == 0)
