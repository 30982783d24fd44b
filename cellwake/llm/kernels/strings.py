"""Vectorised tokenisation of Arrow strings without creating a Python object per word."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cellwake.llm.kernels import arrays


def build_byte_mask(pattern: bytes) -> np.ndarray:
    """Build a boolean lookup table of the bytes that match the character class ``pattern``."""
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


NON_SPACE_BYTES = build_byte_mask(rb"[^\x20\x09-\x0D]")


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and offsets of ``texts``, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def from_byte_buffer(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets; the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, buffers)


def distinct(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the distinct values and each input's index."""
    encoded = pc.dictionary_encode(values)
    return encoded.dictionary, encoded.indices.to_numpy()


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string."""
    byte_strings = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def contains(values: pa.Array, pattern: str) -> np.ndarray:
    """Return whether each string contains a match for the regex ``pattern``; false for nulls."""
    has_match = pc.match_substring_regex(values, pattern).fill_null(False)
    return has_match.to_numpy(zero_copy_only=False)


def iter_slices_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totalling at most ``max_size``, or a single oversized row."""
    bounds, start = arrays.sizes_to_bounds(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, end)
        start = end


@dataclass(frozen=True)
class Words:
    """The words of several texts, in order. ``starts`` index into :func:`to_byte_buffer` output."""

    values: pa.Array
    starts: np.ndarray
    bounds: np.ndarray


def words(texts: pa.Array, word_byte_mask: np.ndarray = NON_SPACE_BYTES) -> Words:
    """Split each text into words, defined as maximal runs of the bytes in ``word_byte_mask``."""
    data, bounds = to_byte_buffer(texts)
    in_word = word_byte_mask[data]
    is_word_start = in_word.copy()
    is_word_start[1:] &= ~in_word[:-1]
    text_starts = bounds[bounds < len(data)]
    is_word_start[text_starts] = in_word[text_starts]
    starts = np.flatnonzero(is_word_start)
    word_data = data[in_word]
    offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_data))
    return Words(
        from_byte_buffer(word_data, offsets), starts, np.searchsorted(starts, bounds)
    )
