"""Tests for benchmark decontamination against a brute-force reference."""

import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from cellwake.llm import decontamination, queries
from tests.compare import assert_same_table
from tests.llm import corpus

ITEMS_SCHEMA = "item_id long, text string"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_overlaps(text, items, window):
    """Return (start, length, item id, item start) for each right-maximal match of a full window."""
    doc_words, matches = words(text), set()
    for item_id, item_text in items:
        item_words = words(item_text)
        for start in (i for i, word in enumerate(doc_words) if word in item_words):
            for item_start in range(len(item_words)):
                size = len(
                    commonprefix(
                        [
                            doc_words[start : start + len(item_words)],
                            item_words[item_start:],
                        ]
                    )
                )
                if size >= min(window, len(item_words)):
                    matches.add(
                        (
                            start,
                            size,
                            "" if item_id is None else str(item_id),
                            item_start,
                        )
                    )
    return matches


@pytest.mark.parametrize("block_bytes", [10**6, 400])
def test_matches_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    rng = random.Random(9)

    def random_text(n_words):
        return " ".join(rng.choices(["a", "A,", "b", "é", "7"], k=n_words))

    items = [(item_id, random_text(rng.randint(4, 25))) for item_id in range(20)]
    items += [
        (3, random_text(9)),
        items[0],
        (None, "Twice the"),
        (30, None),
        (31, "?!"),
        (32, "q " * 40),
    ]
    texts = [random_text(rng.randint(1, 50)) for _ in range(60)] + [
        "q " * 100,
        "q " * 7,
    ]
    texts += [
        f"{random_text(5)} {text[rng.randrange(9) :]} other {text}"
        for _, text in items[:20]
    ]
    rows = corpus.with_edge_case_rows(texts)
    benchmark = corpus.with_clashing_columns(corpus.table(spark, items, ITEMS_SCHEMA))
    actual = decontamination.find_contamination(
        corpus.documents(spark, rows), benchmark, 6
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        text = dict(rows)[row.doc_id]
        expected = brute_force_overlaps(text, items, 6)
        spans = {(start, start + size) for start, size, *_ in expected}
        maximal_spans = {
            s
            for s in spans
            if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans)
        }
        assert row.n_words == len(words(text))
        assert row.n_hit == len(
            {position for span in spans for position in range(*span)}
        )
        assert row.item_ids == sorted({match[2] for match in expected})
        assert row.longest_match == max((match[1] for match in expected), default=0)
        assert set(row.matches) <= expected
        actual_spans = {
            (match.start, match.start + match.n_words) for match in row.matches
        }
        assert actual_spans == maximal_spans and len(actual_spans) == len(row.matches)
        for match in row.matches:
            assert match.item_id == min(
                tied[2] for tied in expected if tied[:2] == match[:2]
            )
    clean_rows = decontamination.decontaminate(
        corpus.documents(spark, rows), benchmark, 6
    ).collect()
    assert 0 < len(clean_rows) < len(rows)
    assert Counter(row.doc_id for row in clean_rows) == Counter(
        r.doc_id for r in actual if not r.n_hit
    )


@pytest.mark.parametrize("operator", ["find_contamination", "decontaminate"])
def test_scans_corpus_once_regardless_of_block_count(spark, monkeypatch, operator):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 20)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = corpus.documents(spark, [(n, f"item {n}") for n in range(20)])
    benchmark = corpus.table(spark, [(n, f"item {n}") for n in range(10)], ITEMS_SCHEMA)
    getattr(decontamination, operator)(
        docs.mapInArrow(count_rows, docs.schema), benchmark
    ).collect()
    assert rows_read.value == 20


def test_removes_only_documents_matching_a_full_window(spark):
    item_words = corpus.generate_text(random.Random(10), 2000).split()
    doc_words = [
        item_words[5:14],
        item_words[5:15],
        item_words[:5],
        item_words[5:12],
        ["x"] * 50_000 + item_words,
    ]
    docs = corpus.documents(spark, [*enumerate(map(" ".join, doc_words)), (None, None)])
    clean_df = decontamination.decontaminate(
        docs, corpus.table(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert {row.doc_id for row in clean_df.collect()} == {0, 2, 3, None}


def test_repeated_word_in_document_and_benchmark_overlaps_fully(spark):
    docs = corpus.documents(spark, [(1, "la " * 200_000)])
    benchmark = corpus.table(spark, [(1, "la " * 2000)], ITEMS_SCHEMA)
    result_df = decontamination.find_contamination(docs, benchmark)
    assert result_df.select("n_hit", "longest_match").collect() == [(200_000, 2000)]


def test_empty_tables(spark):
    no_items = corpus.table(spark, [], ITEMS_SCHEMA)
    one_item = corpus.table(spark, [(1, "a")], ITEMS_SCHEMA)
    docs = corpus.documents(spark, [(1, "a b")])
    assert decontamination.find_contamination(docs, no_items).collect() == [
        (1, 2, 0, [], 0, [])
    ]
    assert decontamination.find_contamination(docs.limit(0), one_item).collect() == []


def test_sample_corpus_matches_reference_sql(spark, tables):
    expected = corpus.run_reference_sql(tables, "benchmark_overlap")
    assert any(expected["contaminated"].to_pylist())
    actual = queries.benchmark_overlap(spark, tables).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert (
        list(map(bool, actual["matches"].to_pylist()))
        == actual["contaminated"].to_pylist()
    )
