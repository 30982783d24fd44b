"""Helpers for adding columns from SQL expressions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def assign(df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL. Replaced columns move to the end.

    A long expression takes one JVM call as a SQL string, but several per operator as a ``Column``.
    """
    replaced_cols = ", ".join(name for name in expressions if name in df.columns)
    star_expr = f"* EXCEPT ({replaced_cols})" if replaced_cols else "*"
    return df.selectExpr(
        star_expr, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )
