"""Comparing query results with tables computed some other way."""

from __future__ import annotations

from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def haversine_m(lon_a, lat_a, lon_b, lat_b):
    """The distance between positions given as numbers or arrays."""
    lon_a, lat_a, lon_b, lat_b = map(np.radians, (lon_a, lat_a, lon_b, lat_b))
    north = np.sin((lat_b - lat_a) / 2) ** 2
    east = np.sin((lon_b - lon_a) / 2) ** 2
    squared = np.minimum(north + np.cos(lat_a) * np.cos(lat_b) * east, 1)
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(squared))


def to_named_tuples(rows: pd.DataFrame) -> list[tuple]:
    """The rows of a pandas frame as named tuples."""
    return list(rows.itertuples(index=False))


def plain(result: DataFrame | pa.Table) -> pa.Table:
    """A result as an Arrow table whose times are UTC without a zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def to_pandas(result: DataFrame) -> pd.DataFrame:
    """A result as a pandas frame."""
    return plain(result).to_pandas(date_as_object=False)


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    exact_first = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    ordered = table.sort_by([(field.name, "ascending") for field in exact_first])
    return ordered.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get)


def assert_same_table(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table | Iterable[tuple],
    rtol: float = 1e-9,
) -> None:
    """The same columns, types and rows in any order; only doubles may differ, by ``rtol``."""
    actual = plain(actual)
    if not isinstance(expected, (DataFrame, pa.Table)):
        rows = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
        expected = pa.Table.from_pylist(rows, actual.schema)
    expected = plain(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    found = _to_sorted_pandas(actual)
    wanted = _to_sorted_pandas(expected)
    for field in actual.schema:
        exact = not pa.types.is_floating(field.type)
        limits = {"check_exact": True} if exact else {"rtol": rtol, "atol": 1e-9}
        pd.testing.assert_series_equal(found[field.name], wanted[field.name], **limits)


def list_data_files(folder: Path) -> dict[str, set[str]]:
    """The names of the Parquet files in each partition, which change when it is rewritten."""
    return {
        part.name: {f.name for f in part.rglob("*.parquet")}
        for part in folder.glob("*=*")
    }


def find_rewritten_partitions(before: dict[str, set[str]], folder: Path) -> set[str]:
    """The partitions whose files differ from an earlier :func:`data_files`."""
    return {
        part
        for part, files in list_data_files(folder).items()
        if files != before.get(part)
    }
