"""Passage extraction from HTML. A passage is the text between two tags plus the preceding tag."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

_PASSAGE_RE = re.compile(rb"<[^<>]*+>\s*+([^<]++)")
# Approximate upper bound on bytes per word in writing systems that do not use spaces.
_WORD_BYTES = 12


def find(markup: bytes, host: str) -> Iterator[tuple[int, re.Match]]:
    """Yield each passage's key (an odd hash seeded by ``host``) and match (text in group 1)."""
    seed = xxh3_64_intdigest(host.encode())
    for match in _PASSAGE_RE.finditer(markup):
        yield (xxh3_64_intdigest(match[0], seed) | 1) - (1 << 63), match


def has_min_words(text: bytes, min_words: int) -> bool:
    """Return whether ``text`` has at least ``min_words`` words, by byte length or word count."""
    return (
        len(text.strip()) >= min_words * _WORD_BYTES or len(text.split()) >= min_words
    )


def compute_coverage(
    spans: np.ndarray, ranges: Sequence[tuple[int, int]]
) -> np.ndarray:
    """Return the fraction of each byte span covered by the sorted, disjoint ``ranges``."""
    if not ranges:
        return np.zeros(len(spans))
    offsets = np.ravel(ranges)
    increments = np.zeros(len(offsets))
    increments[1::2] = offsets[1::2] - offsets[::2]
    return compute_coverage_from_cumulative(spans, offsets, increments.cumsum())


def compute_coverage_from_cumulative(
    spans: np.ndarray, offsets: np.ndarray, n_covered: np.ndarray
) -> np.ndarray:
    """Return the covered fraction of each span, given cumulative covered bytes at ``offsets``."""
    cumulative = np.interp(spans, offsets, n_covered)
    return (cumulative[:, 1] - cumulative[:, 0]) / (spans[:, 1] - spans[:, 0])
