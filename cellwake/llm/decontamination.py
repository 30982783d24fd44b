"""Detect benchmark contamination in training text using per-shard suffix arrays.

Each task builds a word-level suffix array over its documents, one shard of a few megabytes at a
time. Every suffix of every benchmark item is binary-searched in it, word by word, until it stops
matching. This yields the longest verbatim matches and their positions. Words are compared exactly
rather than by hash, and no corpus text is shuffled.

The benchmark is encoded in blocks of about ``BLOCK_BYTES``. A single block is serialized with the
task closure; multiple blocks are streamed from shared storage. In both cases the corpus is read and
indexed only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, strings
from cellwake.llm.kernels.suffix_array import SuffixArray
from cellwake.llm.side_table import SideTable
from cellwake.sources.workspace import materialize

BLOCK_BYTES = 4 << 20

_WORD_BYTES = strings.build_byte_mask(rb"[0-9a-z\x80-\xFF]")
_MATCHES_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "n_words": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_HITS_SCHEMA = pa.schema({"document": pa.int64(), "item_id": pa.string()})
_BLOCKS_SCHEMA = "item_ids array<string>, vocabulary array<string>, words array<int>, bounds array<long>"
_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, item_ids array<string>, "
    "matches array<struct<start: long, n_words: long, item_id: string, item_start: long>>"
)
_WORDS_COVERED_SQL = """
    aggregate(matches, struct(0L AS total, 0L AS reach),
              (so_far, m) -> struct(
                  so_far.total + greatest(0, m.start + m.n_words - greatest(m.start, so_far.reach)),
                  greatest(so_far.reach, m.start + m.n_words))).total"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Report each document's overlap with ``benchmark(item_id, text)``, one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. A
    match covers at least ``window`` consecutive words of an item, or all words of a shorter item.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (all
    matching items, as sorted strings), ``longest_match`` (in words) and ``matches``: the ``start``,
    ``n_words``, ``item_id`` and ``item_start`` of each match not contained in a longer one.
    Positions are zero-based word offsets.

    Null text is treated as empty in both inputs. Items that share an id count as one item, and a
    null id is treated as the empty string. An empty benchmark produces no matches.

    Documents and items are never truncated. When several items match with the same length,
    ``matches`` reports the first by id. Duplicate rows get identical results. Other columns are
    ignored, and empty input produces no rows.
    """
    search = _Benchmark(benchmark, window).search
    return frames.map_chunks(
        frames.select_texts(docs), search, _FINDINGS_SCHEMA
    ).selectExpr(
        "doc_id",
        "n_words",
        f"{_WORDS_COVERED_SQL} AS n_hit",
        "sort_array(array_distinct(item_ids)) AS item_ids",
        "coalesce(array_max(matches.n_words), 0) AS longest_match",
        "matches",
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no match.

    All columns are preserved. Each row is filtered on its own text, regardless of its id, and
    ``docs`` is not shuffled.
    """
    return frames.filter_by_text(docs, _Benchmark(benchmark, window).is_clean)


class _Benchmark:
    """Benchmark items, sorted by id and text and encoded as blocks that tasks match against shards."""

    def __init__(self, benchmark: DataFrame, window: int) -> None:
        if window < 1:
            raise ValueError("window must be positive")
        items = benchmark.select(
            F.col("item_id").cast("string"), frames.sanitize_utf8()
        ).fillna("")
        sizes = items.selectExpr(
            "octet_length(item_id) + octet_length(text) + 1 AS size"
        )
        total_bytes, max_bytes = sizes.agg(F.sum("size"), F.max("size")).first()
        n_blocks = math.ceil((total_bytes or 1) / BLOCK_BYTES)
        partitioned = items.distinct().repartitionByRange(n_blocks, *items.columns)
        blocks = frames.map_chunks(
            partitioned.sortWithinPartitions(*items.columns),
            _encode_items,
            _BLOCKS_SCHEMA,
        )
        self._window = window
        self._most_words = max_bytes or 1
        self._stored = SideTable(materialize(blocks)) if n_blocks > 1 else None
        self._shipped = None if self._stored else blocks.toArrow().to_batches(1)

    def _blocks(self) -> Iterator[_BenchmarkBlock]:
        batches = self._stored.batches(1) if self._stored else self._shipped
        return (_BenchmarkBlock(batch, self._window) for batch in batches if len(batch))

    def _index(self, words: strings.Words) -> tuple[SuffixArray, pa.Array]:
        """Build a shard's suffix array and alphabet. Words not in the benchmark terminate a suffix."""
        vocabulary, word_ids = strings.distinct(words.values)
        in_benchmark = np.zeros(len(vocabulary), bool)
        for block in self._blocks():
            in_benchmark |= pc.is_in(vocabulary, block.vocabulary).to_numpy(
                zero_copy_only=False
            )
        symbols = (np.cumsum(in_benchmark, dtype=np.int32) * in_benchmark)[word_ids]
        return SuffixArray(symbols, words.bounds, self._most_words), vocabulary.filter(
            in_benchmark
        )

    def search(self, shard: pa.RecordBatch) -> frames.Columns:
        """Find the benchmark matches in one shard of documents."""
        words = _words(shard["text"])
        (index, alphabet), doc_indices = self._index(
            words
        ), arrays.bounds_to_row_indices(words.bounds)
        matches, hits = _MATCHES_SCHEMA.empty_table(), [_HITS_SCHEMA.empty_table()]
        for block in self._blocks():
            window_ranges, match_ranges = block.descend(index, alphabet)
            matches = _drop_nested_matches(
                pa.concat_tables([matches, block.matches(index, match_ranges)])
            )
            hits.append(block.hits(window_ranges, doc_indices[index.order]))
        hits = pa.concat_tables(hits).sort_by("document")
        starts = matches["start"].to_numpy()
        matches = matches.set_column(
            0, "start", [starts - words.bounds[doc_indices[starts]]]
        )
        fields = [column.combine_chunks() for column in matches.columns]
        return {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(words.bounds),
            "item_ids": arrays.group_into_lists(
                hits["item_id"].combine_chunks(),
                hits["document"].to_numpy(),
                len(shard),
            ),
            "matches": arrays.group_into_lists(
                pa.StructArray.from_arrays(fields, _MATCHES_SCHEMA.names),
                doc_indices[starts],
                len(shard),
            ),
        }

    def is_clean(self, texts: pa.Array) -> np.ndarray:
        """Return a mask of the texts in a shard that contain no benchmark window."""
        words = _words(texts)
        index, alphabet = self._index(words)
        is_hit = np.zeros(len(index.symbols), bool)
        for block in self._blocks():
            window_ranges, _ = block.descend(index, alphabet)
            is_hit[index.order] |= arrays.interval_mask(
                window_ranges[:, 0], window_ranges[:, 1], len(index.order)
            )
        return arrays.row_sums(is_hit, words.bounds) == 0


def _encode_items(items: pa.RecordBatch) -> frames.Columns:
    """Dictionary-encode the items into a single row holding their sequence of word ids."""
    words = _words(items["text"])
    vocabulary, word_ids = strings.distinct(words.values)
    fields = items["item_id"], vocabulary.cast(pa.string()), word_ids, words.bounds
    list_columns = (
        arrays.lists(values, np.array([0, len(values)])) for values in fields
    )
    return dict(zip(("item_ids", "vocabulary", "words", "bounds"), list_columns))


def _drop_nested_matches(matches: pa.Table) -> pa.Table:
    """Drop matches contained in another and sort by start. For identical spans, keep the first."""
    matches = matches.sort_by([("start", "ascending"), ("n_words", "descending")])
    ends = matches["start"].to_numpy() + matches["n_words"].to_numpy()
    return matches.filter(arrays.run_start_mask(np.maximum.accumulate(ends)))


class _BenchmarkBlock:
    """Benchmark items as one sequence of word ids; a query suffix is an offset into that sequence."""

    def __init__(self, batch: pa.RecordBatch, window: int) -> None:
        self.item_ids, vocabulary, words, bounds = (
            column.flatten() for column in batch.columns
        )
        self.vocabulary = vocabulary.cast(pa.large_string())
        self.words = words.to_numpy()
        self.bounds = bounds.to_numpy()
        self.item = arrays.bounds_to_row_indices(self.bounds)
        self.windows = np.minimum(np.diff(self.bounds), window)

    def matches(self, index: SuffixArray, match_ranges: np.ndarray) -> pa.Table:
        """Return the longest match starting at each shard position that has one."""
        lengths, suffix = _find_longest_match_by_position(index, match_ranges)
        starts = np.flatnonzero(lengths)
        item = self.item[suffix[starts]]
        item_starts = suffix[starts] - self.bounds[item]
        return pa.table(
            [starts, lengths[starts], self.item_ids.take(item), item_starts],
            _MATCHES_SCHEMA,
        )

    def descend(
        self, index: SuffixArray, alphabet: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Narrow the suffix array range of every query suffix, one word at a time.

        Returns (low, high, item) rows for the ranges that match a full window, and
        (low, high, length, query suffix) rows for the ranges where a match ends, by ascending length.
        """
        match_ranges = [np.zeros((0, 4), np.int64)]
        vocab_symbols = (
            pc.index_in(self.vocabulary, alphabet).fill_null(len(alphabet)).to_numpy()
            + 1
        )
        symbols = vocab_symbols[self.words]
        suffix = np.arange(len(self.words))
        suffix = suffix[suffix + self.windows[self.item] <= self.bounds[self.item + 1]]
        (low, high), depth, window_ranges = (
            index.whole(len(suffix)),
            0,
            [np.zeros((0, 3), np.int64)],
        )
        while len(suffix):
            item = self.item[suffix]
            window_ranges.append(
                np.column_stack([low, high, item])[self.windows[item] == depth]
            )
            next_symbols = symbols.take(suffix + depth, mode="clip")
            next_low, next_high = index.narrow(low, high, depth, next_symbols)
            n_next = (next_high - next_low) * (suffix + depth < self.bounds[item + 1])
            is_long_enough = self.windows[item] <= depth
            # Prune a suffix if the previous one precedes all its occurrences: its matches are nested.
            is_nested = (
                is_long_enough
                & (np.roll(suffix, 1) == suffix - 1)
                & (np.roll(item, 1) == item)
            )
            is_nested &= np.roll(n_next, 1) == high - low
            ends = np.flatnonzero(is_long_enough & ~is_nested & (n_next < high - low))
            ends = ends[np.unique(low[ends], return_index=True)[1]]
            match_ranges.append(
                np.column_stack([low, high, np.full_like(low, depth), suffix])[ends]
            )
            is_active = (n_next > 0) & ~is_nested
            suffix = suffix[is_active]
            low = next_low[is_active]
            high = next_high[is_active]
            depth += 1
        return np.unique(np.concatenate(window_ranges), axis=0), np.concatenate(
            match_ranges
        )

    def hits(self, window_ranges: np.ndarray, doc_by_rank: np.ndarray) -> pa.Table:
        """Return the distinct (document, item) pairs where the document contains an item's window."""
        low, high, item = window_ranges.T
        run_starts = np.flatnonzero(
            arrays.run_start_mask(low) | arrays.run_start_mask(high)
        )
        sizes = (high - low)[run_starts]
        n_items = np.diff(run_starts, append=len(item))
        documents = doc_by_rank[arrays.concat_ranges(low[run_starts], sizes)].astype(
            np.int64
        )
        hits = np.unique(
            documents * len(run_starts) + np.repeat(np.arange(len(run_starts)), sizes)
        )
        documents, interval = np.divmod(hits, len(run_starts))
        items = item[arrays.concat_ranges(run_starts[interval], n_items[interval])]
        pairs = np.repeat(documents, n_items[interval]) * len(self.item_ids) + items
        documents, items = np.divmod(np.unique(pairs), len(self.item_ids))
        return pa.table([documents, self.item_ids.take(items)], _HITS_SCHEMA)


def _find_longest_match_by_position(
    index: SuffixArray, match_ranges: np.ndarray
) -> np.ndarray:
    """Return the longest match length and its query suffix for each position in the shard.

    Ranges can be deeply nested, so matches are first assigned to the segments between range
    endpoints (coordinate compression).
    """
    endpoints = np.union1d(match_ranges[:, :2], [0, len(index.order)])
    by_segment = np.zeros((len(endpoints) - 1, 2), np.int64)
    for (start, end), match in zip(
        np.searchsorted(endpoints, match_ranges[:, :2]), match_ranges[:, 2:]
    ):
        by_segment[start:end] = match
    by_position = np.zeros((len(index.symbols), 2), np.int64)
    by_position[index.order] = np.repeat(by_segment, np.diff(endpoints), axis=0)
    return by_position.T


def _words(texts: pa.Array) -> strings.Words:
    return strings.words(pc.ascii_lower(texts), _WORD_BYTES)
