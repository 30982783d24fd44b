"""Helpers for building small test corpora. All texts here are synthetic."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellwake.llm import queries

# Column names the operators use themselves, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    "document lines line runs outcome outcomes position rank symbol count key fingerprint copy "
    "host shard digest row score ids spans matches tags n_words kept lang_pred quality"
).split()

_SYLLABLES = "ba ko ri mu sel tan vi dor pe lum ga nis".split()


def generate_text(
    rng: random.Random, n_words: int, syllables: list[str] = _SYLLABLES
) -> str:
    """Generate ``n_words`` random words of one to three syllables each."""
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "x",
    "12 34 !!",
    "Ünïcödé İ ſ ẞ 漢字 🦖 \x00 a b c",
    "twice the same text, under two different ids",
    "twice the same text, under two different ids",
    "z" * 3000,
    generate_text(random.Random(0), 60_000),
]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a constant column to ``df`` for each name in ``CLASHING_COLUMNS``."""
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, F.lit("extra")))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create documents from (id, text) pairs, with null lang and source and clashing columns."""
    metadata_exprs = [
        "string(NULL) lang",
        "string(NULL) source",
        "bigint(length(text)) n_chars",
    ]
    return with_clashing_columns(
        table(spark, rows, "doc_id long, text string").selectExpr("*", *metadata_exprs)
    )


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Enumerate ``texts`` and ``EDGE_CASE_TEXTS``, then add a duplicate row and a null-id row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, "a document that has lost its id")]


def run_reference_sql(tables_dir: str, query_name: str) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for view in ("documents", "benchmark"):
            connection.read_parquet(
                os.path.join(tables_dir, f"{view}.parquet")
            ).create_view(view)
        return pa.table(connection.sql(queries.get_sql_definition(query_name)))
