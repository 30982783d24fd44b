"""SentencePiece encoding and decoding by suffix-array matching.

Each task concatenates the distinct words of a chunk of documents and indexes them with a suffix
array. A binary search finds the range of occurrences of every vocabulary piece. The occurrences
form the edges of a lattice, which are sorted by position and relaxed:

* for a unigram model, a node keeps the edge with the best total score (Viterbi);
* for a BPE model, whose scores are merge priorities and are not additive, a node keeps the one edge
  whose piece may follow the piece kept at its source node (see :mod:`cellwake.llm.kernels.merges`).

Both produce the same ids as the SentencePiece library. There is no shuffle, and only the
vocabulary, whose size is fixed by the model, is serialized to the tasks.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, lattice, merges, strings, vocabulary

_SPACE = ord(" ")


class Codec:
    """Encodes and decodes Arrow columns with a SentencePiece model."""

    def __init__(self, pieces: vocabulary.Vocabulary) -> None:
        self.rules = merges.MergeRules(pieces) if pieces.is_bpe else None
        self.pieces = (
            replace(pieces, searchable=self.rules.reachable) if self.rules else pieces
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids of each text, or an empty list for a null or empty text."""
        words, word_bounds = self._words(texts)
        distinct_words, inverse_indices = strings.distinct(words)
        pair_cache = merges.PairCache(self.rules) if self.rules else None
        paths = [pa.array([], pa.list_(pa.int32()))]
        for _, graph in lattice.iter_lattices(distinct_words, self.pieces):
            if pair_cache:
                paths.append(graph.allowed_paths(pair_cache, self.rules.no_piece))
            else:
                paths.append(graph.best_paths(self.pieces.scores))
        ids_by_word = pa.concat_arrays(paths).take(inverse_indices)
        return arrays.lists(
            ids_by_word.values, ids_by_word.offsets.to_numpy()[word_bounds]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Return the text for each list of ids, or an empty string for a null list."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_in_vocab = (ids >= 0) & (ids < len(self.pieces))
        has_text = is_in_vocab & (self.pieces.sizes > 0).take(ids, mode="clip")
        id_bounds = arrays.sizes_to_bounds(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        piece_texts = strings.from_byte_buffer(self.pieces.data, self.pieces.bounds)
        id_bounds = arrays.sizes_to_bounds(arrays.row_sums(has_text, id_bounds))
        ids = ids[has_text]
        data, bounds = strings.to_byte_buffer(piece_texts.take(ids))
        starts = bounds[id_bounds[:-1]]
        ends = bounds[id_bounds[1:]]
        if self.pieces.adds_space:
            non_empty_rows = np.flatnonzero(starts < ends)
            is_normal_piece = np.isin(
                ids[id_bounds[non_empty_rows]], self.pieces.searchable
            )
            starts[non_empty_rows] += is_normal_piece & (
                data[starts[non_empty_rows]] == _SPACE
            )
        decoded = [
            data[a:b].tobytes().decode(errors="replace") for a, b in zip(starts, ends)
        ]
        return pa.array(decoded, pa.string())

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split the texts before each run of spaces, a boundary that no piece can span."""
        data, bounds = strings.to_byte_buffer(
            pc.replace_substring(texts, vocabulary.SPACE_MARK, " ")
        )
        if self.pieces.adds_space:
            is_non_empty = np.diff(bounds) > 0
            data = np.insert(data, bounds[:-1][is_non_empty], _SPACE)
            bounds = bounds + arrays.sizes_to_bounds(is_non_empty)
        is_space = data == _SPACE
        is_word_start = np.append(is_space & arrays.run_start_mask(is_space), True)
        is_word_start[bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        return strings.from_byte_buffer(data, word_offsets), np.searchsorted(
            word_offsets, bounds
        )


def encode(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode every text, returning ``doc_id, ids, n_tokens, round_trip`` for each input row.

    A null or empty text has no ids, and control piece names in a text are treated as plain text.
    ``round_trip`` indicates whether decoding the ids reproduces the text. It is false only for
    texts containing U+2581, which SentencePiece treats as a space.

    Texts are never truncated, ties between pieces are broken as in the library, and duplicate rows
    get identical ids. Other columns are ignored, and empty input returns no rows.
    """
    codec = Codec(vocabulary.load(model_path))

    def encode_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        ids = codec.encode(chunk["text"])
        return {
            "doc_id": chunk["doc_id"],
            "ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "round_trip": pc.equal(codec.decode(ids), chunk["text"].fill_null("")),
        }

    schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
    return frames.map_chunks(frames.select_texts(docs), encode_chunk, schema)


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row of ``doc_id, ids`` into ``doc_id, text``.

    A null or empty list decodes to an empty string. Control ids, null ids and out-of-vocabulary ids
    are skipped, and byte pieces that are not valid UTF-8 become replacement characters.
    """
    codec = Codec(vocabulary.load(model_path))

    def decode_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        return {"doc_id": chunk["doc_id"], "text": codec.decode(chunk["ids"])}

    ids_df = encoded.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<long>")
    )
    return frames.map_chunks(
        ids_df, decode_chunk, "doc_id long, text string", sized_by="ids"
    )
