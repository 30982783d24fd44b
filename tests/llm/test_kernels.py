"""Tests for the array kernels against naive reference implementations."""

import re
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, strings
from cellwake.llm.kernels.suffix_array import SuffixArray
from tests.llm import corpus

deterministic_settings = settings(deadline=None, derandomize=True, database=None)
sequences = st.lists(
    st.lists(st.sampled_from([0, 1, 1, 1, 1, 2, 70_000]), max_size=40), max_size=5
)


def build_index_and_suffixes(rows, depth):
    symbols = np.array([symbol for row in rows for symbol in row], np.int32)
    suffixes = [row[start:] + [0] for row in rows for start in range(len(row))]
    index = SuffixArray(
        symbols, arrays.sizes_to_bounds(np.array(list(map(len, rows)), int)), depth
    )
    return index, [suffix[: suffix.index(0)][:depth] for suffix in suffixes]


@deterministic_settings
@given(sequences, st.integers(1, 45))
def test_suffixes_are_sorted_and_grouped(rows, depth):
    index, suffixes = build_index_and_suffixes(rows, depth)
    order = sorted(
        (pos for pos, suffix in enumerate(suffixes) if suffix), key=suffixes.__getitem__
    )
    assert index.order.tolist() == order
    full_depth_starts = [pos for pos in order if len(suffixes[pos]) == depth]
    starts, bounds = index.intervals()
    assert [starts[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        list(group) for _, group in groupby(full_depth_starts, suffixes.__getitem__)
    ]


@deterministic_settings
@given(sequences, st.lists(st.sampled_from([1, 1, 2, 3]), min_size=1, max_size=6))
def test_binary_search_finds_all_occurrences(rows, pattern):
    index, suffixes = build_index_and_suffixes(rows, len(pattern))
    low, high = index.whole(1)
    for offset, symbol in enumerate(pattern):
        low, high = index.narrow(low, high, offset, np.array([symbol]))
    actual = index.order[low[0] : high[0]].tolist()
    assert actual == [pos for pos, suffix in enumerate(suffixes) if suffix == pattern]


@deterministic_settings
@given(st.lists(st.none() | st.text("aé漢 \n\x0b\x00", max_size=12), max_size=6))
def test_words_do_not_cross_text_boundaries(texts):
    words = strings.words(pa.array(["before", *texts], pa.string())[1:])
    actual = [
        words.values[a:b].to_pylist() for a, b in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]


def test_argsort_is_stable_for_large_keys():
    assert arrays.stable_argsort(np.array([2**62, 5, 2**62, 0])).tolist() == [
        3,
        1,
        0,
        2,
    ]


def test_chunks_are_bounded_and_oversized_rows_are_not_split(spark, monkeypatch):
    monkeypatch.setattr(frames, "CHUNK_BYTES", 96)
    docs = corpus.documents(
        spark, enumerate(["x" * 40] * 9 + ["y" * 500, None])
    ).coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
    sizes_df = frames.map_chunks(
        docs,
        lambda chunk: {"n": [len(strings.to_byte_buffer(chunk["text"])[0])]},
        "n long",
    )
    assert [row.n for row in sizes_df.collect()] == [80, 80, 80, 80, 40, 500, 0]


def test_replaces_invalid_utf8_bytes(spark):
    malformed_df = spark.sql("SELECT 1 AS doc_id, string(x'61FF62') AS text")
    assert frames.select_texts(malformed_df).first().text == "a�b"
