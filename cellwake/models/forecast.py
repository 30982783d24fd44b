"""Forecast hourly presence from each zone's daily and weekly seasonality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwake.functions import clock


def forecast_presence(series: DataFrame, first_day: date) -> DataFrame:
    """Return the rows of ``series`` from ``first_day`` onwards, with a forecast from earlier rows.

    The forecast averages the mean and the median for the same zone, hour and day type (weekday or
    weekend): the median is robust to outliers, and the mean is more stable for small counts.
    Without that history it falls back to the same hour on any day, then the zone mean, then 0.
    ``series`` has one row per zone and hour, so the date range bounds each window partition's size.
    """
    is_forecast_period = F.col("slot_start") >= clock.start_of_day(first_day)
    zone_window = Window.partitionBy("zone_id")
    hour_window = Window.partitionBy("zone_id", "hour")
    seasonal_window = Window.partitionBy("zone_id", "hour", "is_weekday")
    forecast = F.coalesce(
        (F.avg("known").over(seasonal_window) + F.median("known").over(seasonal_window))
        / 2,
        F.avg("known").over(hour_window),
        F.avg("known").over(zone_window),
        F.lit(0.0),
    )
    return (
        series.repartition("zone_id")
        .withColumns(
            {
                "hour": clock.hour("slot_start"),
                "is_weekday": clock.is_weekday("slot_start"),
                "known": F.when(~is_forecast_period, F.col("n_users")),
            }
        )
        .select(*series.columns, forecast.alias("forecast_users"))
        .where(is_forecast_period)
    )
