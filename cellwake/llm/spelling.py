"""Group spelling variants under their canonical form using a pivotal prefix filter.

All bigrams are ordered by rarity. A word's *prefix* is its three rarest bigrams, and its *pivots*
are the two disjoint prefix bigrams that are jointly rarest. A single edit leaves one pivot intact,
and of two words one edit apart, the one whose prefix ends first has that pivot in the other's
prefix (Deng, Li and Feng 2014). Candidates are therefore generated by matching pivots against
prefixes, and then verified.

Position filtering keeps the buckets small. The edit lies on one side of the pivot, so on the other
side both words have the same characters between the pivot and the word boundary. A bucket that is
still oversized is split, without losing matches, by which half of the remaining characters is
unchanged by the edit.
"""

from __future__ import annotations

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.functions.columns import assign
from cellwake.llm import frames
from cellwake.llm.kernels import pivots, strings
from cellwake.sources.workspace import ScratchSpace, materialize

MAX_BUCKET = 32

# UTF-8 encodes U+00C0 to U+00FF as this lead byte followed by one continuation byte.
_LATIN_LEAD_BYTE = 0xC3
_LETTER_START = strings.build_byte_mask(rb"[a-z\xC3]")
_PREFIX_SCHEMA = "word string, prefix_end long, position int, is_pivot boolean"


def group_variants(
    docs: DataFrame, min_length: int = 5, min_count: int = 3, min_ratio: float = 2
) -> DataFrame:
    """Map every word in the corpus to its canonical spelling, with one row per distinct word.

    Words are runs of A to Z (lowercased) and U+00C0 to U+00FF that have at least ``min_length``
    code points and occur at least ``min_count`` times. Two words are neighbours if their
    Levenshtein distance, in code points, is 1.

    Returns ``word``, ``form``, ``root``, the word count ``n``, the neighbour count ``n_near``, and
    ``form_n``. The form is the most frequent neighbour, with ties broken by code-point order, if it
    is at least ``min_ratio`` times as frequent as the word, and null otherwise. The root is the end
    of the chain of forms.

    Only ``text`` is read, without truncation. A null or empty text has no words, duplicate rows are
    counted each time, and empty input returns no rows.
    """
    if min_ratio <= 1:
        raise ValueError("min_ratio must exceed 1, or forms could lead in a circle")
    if min_length < pivots.MIN_LENGTH:
        raise ValueError(
            f"words need {pivots.MIN_LENGTH} letters to have two disjoint bigrams"
        )
    with ScratchSpace() as scratch:
        words = scratch.table(
            count_words(docs, min_length).where(F.col("n") >= min_count)
        )
        neighbours = find_one_edit_pairs(words, scratch).selectExpr(
            "stack(2, a, b, b, a) AS (word, form)"
        )
        best_forms = (
            neighbours.join(words.toDF("form", "form_n"), "form")
            .groupBy("word")
            .agg(
                F.count("*").alias("n_near"),
                F.expr("min(struct(-form_n AS rank, form)) AS best"),
            )
        )
        meets_min_ratio = -F.col("best.rank") >= min_ratio * F.col("n")
        word_forms = materialize(
            words.join(best_forms, "word", "left")
            .withColumn("best", F.when(meets_min_ratio, F.col("best")))
            .selectExpr(
                "word",
                "best.form",
                "n",
                "coalesce(n_near, 0) n_near",
                "-best.rank form_n",
            )
        )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) AS root", "n", "n_near", "form_n"
    )


def extract_words(texts: pa.Array) -> strings.Words:
    """Extract the maximal runs of A to Z (lowercased) and U+00C0 to U+00FF."""
    data, bounds = strings.to_byte_buffer(pc.ascii_lower(texts))
    is_letter = _LETTER_START[data] | np.roll(data == _LATIN_LEAD_BYTE, 1)
    return strings.words(
        strings.from_byte_buffer(np.where(is_letter, data, np.uint8(ord(" "))), bounds)
    )


def count_words(docs: DataFrame, min_length: int) -> DataFrame:
    """Return each ``word`` of at least ``min_length`` code points with its count ``n``."""

    def count_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        words, counts = pc.value_counts(extract_words(chunk["text"]).values).flatten()
        has_min_length = pc.greater_equal(pc.utf8_length(words), min_length)
        return {
            "word": words.filter(has_min_length),
            "n": counts.filter(has_min_length),
        }

    partial_counts = frames.map_chunks(
        docs.select(frames.sanitize_utf8()), count_chunk, "word string, n long"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def find_one_edit_pairs(words: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each pair ``a, b`` of distinct ``word`` values at edit distance 1 exactly once."""
    words = words.select("word")
    prefix_fn = partial(_extract_prefixes, order=_build_gram_order(words))
    entries = _entries(
        frames.map_chunks(words, prefix_fn, _PREFIX_SCHEMA, "word"), scratch
    )
    pair_dfs = []
    while True:
        keyed = assign(
            entries, key="xxhash64(anchor, size, left(word, head), right(word, tail))"
        )
        bucket_sizes = keyed.where("size - head - tail > 1").groupBy("key").count()
        oversized_keys = scratch.table(
            bucket_sizes.where(F.col("count") > MAX_BUCKET).select("key")
        )
        pair_dfs.append(
            scratch.table(
                _verify_candidates(keyed.join(oversized_keys, "key", "left_anti"))
            )
        )
        if oversized_keys.isEmpty():
            return reduce(DataFrame.union, pair_dfs).distinct()
        entries = scratch.replace(
            entries, _split_buckets(keyed.join(oversized_keys, "key", "left_semi"))
        )


def _build_gram_order(words: DataFrame) -> pivots.GramOrder:
    def count_grams(chunk: pa.RecordBatch) -> frames.Columns:
        counts = np.bincount(pivots.compute_gram_slots(chunk["word"])[0])
        return {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = frames.map_chunks(words, count_grams, "slot long, n long", "word")
    totals = partial_counts.groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    return pivots.GramOrder(totals["slot"].to_numpy(), totals["n"].to_numpy())


def _extract_prefixes(chunk: pa.RecordBatch, order: pivots.GramOrder) -> frames.Columns:
    word_indices, prefix_end, position, is_pivot = order.prefixes(chunk["word"])
    word = chunk["word"].take(word_indices)
    return {
        "word": word,
        "prefix_end": prefix_end,
        "position": position,
        "is_pivot": is_pivot,
    }


def _entries(prefixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Explode each prefix gram into one row per possible alignment with another word.

    ``size`` is the length of the shorter word. The words share their first ``head`` and last
    ``tail`` characters, which include the gram. ``anchor`` is the gram's position, negative if
    counted from the end.
    """
    anchor_exprs = f"position + {pivots.GRAM_SIZE}, position - length(word)"
    return (
        scratch.table(prefixes)
        .selectExpr("* EXCEPT (position)", f"explode(array({anchor_exprs})) AS anchor")
        .selectExpr("*", "explode(array(length(word), length(word) - 1)) AS size")
        .selectExpr("*", "greatest(anchor, 0) AS head", "greatest(-anchor, 0) AS tail")
        .where("head + tail <= size")
    )


def _split_buckets(entries: DataFrame) -> DataFrame:
    midpoint = "int((head + size - tail) DIV 2)"
    halves = f"stack(2, {midpoint}, tail, head, size - {midpoint}) AS (head, tail)"
    return entries.selectExpr("* EXCEPT (key, head, tail)", halves)


def _verify_candidates(entries: DataFrame) -> DataFrame:
    """Match pivots against prefix grams in each bucket and keep the pairs at edit distance 1.

    A bucket either has at most ``MAX_BUCKET`` entries or has only one unconstrained position, in
    which case the alphabet bounds its size.
    """
    entry_expr = "struct(prefix_end, word, is_pivot, length(word) = size AS is_short)"
    prefix_ends_first = (
        "a.prefix_end < b.prefix_end OR a.prefix_end = b.prefix_end AND a.word < b.word"
    )
    return (
        entries.selectExpr("key", f"{entry_expr} AS entry")
        .repartition("key")
        .groupBy("key")
        .agg(F.collect_list("entry").alias("entries"))
        .where("size(entries) > 1")
        .selectExpr("explode(entries) AS a", "entries")
        .where("a.is_pivot")
        .selectExpr("a", "explode(entries) AS b")
        .where(f"(a.is_short OR b.is_short) AND ({prefix_ends_first})")
        .where("levenshtein(a.word, b.word, 1) = 1")
        .selectExpr("a.word AS a", "b.word AS b")
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Resolve the ``root`` of every word that has a form, using pointer jumping.

    Counts grow geometrically along a chain of forms, so even the longest needs few iterations.
    """
    pointers = word_forms.where("form IS NOT NULL").selectExpr("word", "form AS root")
    scratch = ScratchSpace()
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        updated_pointers = pointers.join(next_hops, "root", "left").selectExpr(
            "word",
            "coalesce(further, root) AS root",
            "further IS NOT NULL AS has_moved",
        )
        pointers = scratch.replace(pointers, updated_pointers)
        if pointers.where("has_moved").isEmpty():
            return pointers.drop("has_moved")
