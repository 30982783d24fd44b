"""Fixtures that capture the query plans of a job's writes and intermediate actions."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.build import CELLS, parse_track, write_tables


@pytest.fixture
def plans(monkeypatch):
    """Capture the physical plan of each Parquet write in the test, with expression IDs removed."""
    captured_plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        captured_plans.append(re.sub(r"#\d+L?", "", plan))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return captured_plans


@pytest.fixture
def lookups(spark, monkeypatch):
    """Capture the optimized plan of each DataFrame that is counted or collected in the test."""
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def make_spy(action):
        def spy(df):
            captured_plans.append(df._jdf.queryExecution().optimizedPlan().toString())
            return action(df)

        return spy

    for name in ("count", "collect"):
        monkeypatch.setattr(dataframe_cls, name, make_spy(getattr(dataframe_cls, name)))
    return captured_plans


@pytest.fixture
def folder(spark, tmp_path):
    """Write input tables where two users make the same trip and one has every record duplicated."""
    trip = "A@0 A@30 B@35 C@40 C@70"
    return write_tables(
        tmp_path / "in",
        signals=parse_track(trip, 1) * 2 + parse_track(trip, 2),
        cells=CELLS,
    )
