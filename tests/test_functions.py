"""Test column expressions against Python's datetime, trigonometry and HMAC implementations."""

import hmac
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from cellwake.functions import clock, geo, text
from cellwake.functions.columns import assign
from tests.build import table
from tests.compare import assert_same_table, haversine_m


def test_calendar_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        datetime(2025, 3, 9, 23, 59, 59, 999999),
        datetime(2025, 3, 10),
        datetime(2024, 2, 29, 6, 59, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(1950, 6, 4, 7),
    ]
    result = table(spark, "ts TIMESTAMP", zip(timestamps)).select(
        clock.day("ts").alias("day"),
        clock.hour("ts").alias("hour"),
        clock.slot_start("ts").alias("slot"),
        clock.week_start("ts").alias("week"),
        clock.is_weekday("ts").alias("weekday"),
        clock.is_in_hour_range("ts", (20, 7)).alias("night"),
    )
    expected = [
        (
            t.date(),
            t.hour,
            t.replace(minute=0, second=0, microsecond=0),
            t.date() - timedelta(t.weekday()),
            t.weekday() < 5,
            not 7 <= t.hour < 20,
        )
        for t in timestamps
    ]
    assert_same_table(result, expected)


def test_distance_handles_date_line_antipodes_and_nulls(spark):
    pairs = [
        (179.9, 0.0, -179.9, 0.0),
        (10.0, 33.3, -170.0, -33.3),
        (5.0, 5.0, 5.0, 5.0),
    ]
    df = table(
        spark, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE", [*pairs, (1.0, None, 2.0, 2.0)]
    )
    expected = [*((haversine_m(*pair),) for pair in pairs), (None,)]
    assert_same_table(
        df.select(geo.distance_m(*"abcd").alias("m")), expected, rtol=1e-7
    )


@pytest.mark.parametrize(
    "secret", ["made-up", "made-up and longer than one block " * 3]
)
def test_hmac_sha256_matches_standard_library(spark, secret):
    # The secrets are dummy test values.
    keys = map(F.lit, text.derive_hmac_keys(secret))
    digest = spark.range(1).select(text.hmac_sha256(F.lit("7/é"), *keys)).first()[0]
    assert digest == hmac.new(secret.encode(), "7/é".encode(), "sha256").hexdigest()


def test_assign_reads_original_values_of_overwritten_columns(spark):
    swapped = assign(
        table(spark, "a INT, b INT, c INT", [(1, 2, 3)]), a="b", b="a", d="a + c"
    )
    assert swapped.first().asDict() == {"a": 2, "b": 1, "c": 3, "d": 4}
