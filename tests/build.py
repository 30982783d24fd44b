"""Helpers for building small input tables from Python rows. All timestamps are UTC."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.sources import schemas

MONDAY = datetime(2025, 3, 3)

# A and B are adjacent, C is a short trip away, and Z is too far to reach at any plausible speed.
CELL_IDS = {"A": 1, "B": 2, "C": 3, "Z": 26}
CELLS = [
    (1, 10.0, 50.0, 101),
    (2, 10.005, 50.0, 101),
    (3, 10.03, 50.0, 102),
    (26, 13.0, 52.0, 126),
]


def at(minutes: float, micros: int = 0) -> datetime:
    """Return the timestamp at the given offset from ``MONDAY``."""
    return MONDAY + timedelta(minutes=minutes, microseconds=micros)


def parse_track(spec: str, user_id: int = 1, first_id: int = 1) -> list[tuple]:
    """Parse a spec like ``A@0 B@5+130`` (cell, minute, delay in minutes) into ``signals`` rows."""
    matches = re.findall(r"(\w)@(-?[\d.]+)([+-][\d.]+)?", spec)
    return [
        (
            record_id,
            user_id,
            at(float(minute)),
            CELL_IDS[cell],
            "data",
            at(float(minute) + float(delay or 0)),
        )
        for record_id, (cell, minute, delay) in enumerate(
            matches, 1000 * user_id + first_id
        )
    ]


def ring(*vertices: tuple[float, float]) -> list[dict]:
    """Build a polygon ring from ``(lon, lat)`` pairs."""
    return [{"lon": float(lon), "lat": float(lat)} for lon, lat in vertices]


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows; ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(folder: Path, **rows_by_table: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` as Parquet; omitted tables are written empty."""
    folder.mkdir(parents=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)
