"""Test spelling variants against brute-force edit enumeration. All misspellings are synthetic."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cellwake.llm import spelling
from cellwake.llm.kernels import pivots
from cellwake.sources.workspace import ScratchSpace
from tests.compare import assert_same_table
from tests.llm import corpus


def find_known_edits(word, vocabulary, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = (
        a + char + b[n_deleted:]
        for a, b in splits
        for char in ["", *alphabet]
        for n_deleted in (0, 1)
    )
    return {edit for edit in edits if edit in vocabulary} - {word}


def brute_force_corrections(texts):
    tokens = (
        token for text in texts for token in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    )
    counts = Counter(token.encode().lower().decode() for token in tokens)
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    alphabet = set("".join(counts))
    neighbours = {word: find_known_edits(word, counts, alphabet) for word in counts}
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        corrections[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return [
        (
            word,
            corrections[word],
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections[word]),
        )
        for word, n in counts.items()
    ]


def test_variant_groups_match_brute_force(spark):
    rng = random.Random(12)
    chain_texts = [
        f"{'chainword'[:step]}{'x' * (9 - step)} " * (3 << step) for step in range(7)
    ]
    tied_text = (
        "tiedb " * 6
        + "tieda " * 6
        + "tiedÀ " * 6
        + "tiedc " * 3
        + "TIEDd," * 4
        + "tiede " * 2
    )
    edge_case_text = (
        "a×b÷c abĀcde Éclair éclair éclair " * 3
        + ("z" * 500 + " " + "z" * 501 + " ") * 3
    )
    lengths = rng.choices(range(4, 9), k=9000)
    dense_text = " ".join(
        "".join(rng.choices("abÿ", [4, 2, 1], k=length)) for length in lengths
    )
    rows = corpus.with_edge_case_rows(
        [*chain_texts, tied_text, edge_case_text, dense_text]
    )
    docs = corpus.documents(spark, rows).selectExpr("*", "1 AS word", "2 AS n")
    expected = brute_force_corrections(text for _, text in rows)
    assert ("tiedc", "tieda", "tieda", 3, 4, 6) in expected
    assert_same_table(spelling.group_variants(docs), expected)


def test_splitting_oversized_buckets_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_BUCKET", 2)
    words = {
        "".join(w)
        for length in range(4, 9)
        for w in itertools.product("a漢", repeat=length)
    }
    with ScratchSpace() as scratch:
        actual = spelling.find_one_edit_pairs(
            corpus.table(spark, zip(words), "word string"), scratch
        )
        actual = sorted(map(sorted, actual.collect()))
    assert actual == sorted(
        [a, b] for a in words for b in find_known_edits(a, words, "a漢") if a < b
    )


def test_pivots_are_min_weight_disjoint_grams():
    rng = np.random.default_rng(0)
    positions = rng.permuted(np.tile(np.arange(7), (300, 1)), axis=1)[:, :5]
    weights = rng.integers(0, 50, positions.shape)
    for offsets, row_weights, selected in zip(
        positions, weights, pivots.select_min_weight_disjoint_grams(positions, weights)
    ):
        disjoint_pairs = [
            [a, b] for a in range(5) for b in range(5) if offsets[a] + 2 <= offsets[b]
        ]
        assert sorted(np.flatnonzero(selected), key=offsets.take) in disjoint_pairs
        assert row_weights[selected].sum() == min(
            row_weights[pair].sum() for pair in disjoint_pairs
        )


def test_prefix_contains_rarest_grams():
    words = pa.array(["thequizthe", "thethe", "equeth", "zth", "izth"])
    gram_order = pivots.GramOrder(
        *np.unique(pivots.compute_gram_slots(words)[0], return_counts=True)
    )
    word_idx, _, position, is_pivot = gram_order.prefixes(words)
    grams = {
        "thequizthe"[start : start + 2]: pivot
        for start, pivot in zip(position[word_idx == 0], is_pivot)
    }
    assert grams == {"eq": True, "ui": True, "iz": False}


def test_empty_input_returns_no_rows(spark):
    assert spelling.group_variants(corpus.documents(spark, [])).collect() == []


@pytest.mark.parametrize("limits", [{"min_ratio": 1}, {"min_length": 3}])
def test_unsupported_thresholds_raise(spark, limits):
    with pytest.raises(ValueError):
        spelling.group_variants(corpus.documents(spark, []), **limits)
