"""Tests that text filters evaluate rows independently, in bounded chunks and without a shuffle."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest

from cellwake.llm import decontamination, frames, language
from tests.llm import corpus

BENCHMARK_ITEM_TEXT = "one two three four five six seven eight nine ten"


def by_language(spark, docs):
    return language.filter_by_language_score(
        docs, language.fit(docs.fillna({"lang": "xx"}), iterations=1)
    )


def by_benchmark(spark, docs):
    benchmark = corpus.table(
        spark, [(1, BENCHMARK_ITEM_TEXT)], "item_id long, text string"
    )
    return decontamination.decontaminate(docs, benchmark)


@pytest.mark.parametrize(
    ("keep", "bad"),
    [(by_language, "12 34"), (by_benchmark, f"so {BENCHMARK_ITEM_TEXT}")],
)
def test_filter_keeps_valid_rows_sharing_an_id_with_a_rejected_row(spark, keep, bad):
    rng = random.Random(21)
    valid_rows = [(doc_id, corpus.generate_text(rng, 20)) for doc_id in (1, None, 2)]
    docs = corpus.documents(spark, [(1, bad), (None, bad), *valid_rows, valid_rows[-1]])
    filtered_df = keep(spark, docs)
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert filtered_df.dtypes == docs.dtypes
    assert [row[:2] for row in filtered_df.collect()] == [*valid_rows, valid_rows[-1]]


def test_filter_leaves_rows_with_invalid_utf8_unchanged(spark):
    docs = spark.sql(
        "SELECT 1L doc_id, string(X'61FF62') text, parse_json('[1]') `odd.name`"
    )
    filtered_df = frames.filter_by_text(
        docs, lambda texts: np.array(texts.to_pylist()) == "a�b"
    )
    assert filtered_df.selectExpr("hex(text)", "to_json(`odd.name`)").collect() == [
        ("61FF62", "[1]")
    ]


def test_filter_processes_partition_in_bounded_chunks(spark):
    docs = spark.range(0, 40, 1, 1).selectExpr(
        "id AS doc_id", "repeat('x', 500000) AS text"
    )
    max_bytes = 2 * frames.CHUNK_BYTES

    def is_within_limit(texts):
        return np.full(len(texts), pc.sum(pc.binary_length(texts)).as_py() < max_bytes)

    assert frames.filter_by_text(docs, is_within_limit).count() == 40
