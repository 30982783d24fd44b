"""Text statistics used by the quality rules and classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellwake.llm.kernels import arrays, strings
from cellwake.llm.kernels.suffix_array import SuffixArray

REPEAT_WINDOW = 5

# Words are split on ASCII whitespace. Lines are split on \n and count only if they contain a word.
MEASURES = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_letter_words": "words with a letter",
    "n_shouted_words": "words with two capitals in a row and no small letter",
    "n_exclaimed_words": "words with two exclamation or question marks in a row",
    "n_doubled_words": "words equal to the word before",
    "n_stuttered_words": "words equal to both of the two words before",
    "n_repeat_words": "words in five-word windows that the text has twice or more",
    "n_lines": "lines",
    "n_dup_lines": "lines equal to an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
}


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all ``MEASURES`` for each text. Null and empty texts get zeros."""
    return {**_compute_word_measures(texts), **_compute_line_measures(texts)}


def _compute_word_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words = strings.words(texts)
    unique_words, word_ids = strings.distinct(words.values)
    doc_indices = arrays.bounds_to_row_indices(words.bounds)
    per_unique_word = {
        "word_chars": pc.utf8_length(unique_words).to_numpy(),
        "n_symbols": pc.count_substring_regex(unique_words, "[#*$%&|<>]").to_numpy(),
        "n_letter_words": strings.contains(unique_words, r"\pL"),
        "n_shouted_words": strings.contains(unique_words, r"^\P{Ll}*\p{Lu}{2}\P{Ll}*$"),
        "n_exclaimed_words": strings.contains(unique_words, "[!?]{2}"),
    }
    per_word = {name: values[word_ids] for name, values in per_unique_word.items()}
    equals_previous = ~arrays.run_start_mask(word_ids) & ~arrays.run_start_mask(
        doc_indices
    )
    per_word["n_doubled_words"] = equals_previous
    per_word["n_stuttered_words"] = equals_previous & np.roll(equals_previous, 1)
    per_word["n_repeat_words"] = _repeated_window_mask(
        word_ids, words.bounds, doc_indices
    )
    sums = {
        name: arrays.row_sums(values, words.bounds) for name, values in per_word.items()
    }
    return {"n_words": np.diff(words.bounds), **sums}


def _repeated_window_mask(
    word_ids: np.ndarray, bounds: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    starts, group_bounds = SuffixArray(word_ids + 1, bounds, REPEAT_WINDOW).intervals()
    is_repeat = ~arrays.run_start_mask(
        arrays.bounds_to_row_indices(group_bounds)
    ) & ~arrays.run_start_mask(doc_indices[starts])
    starts = starts[is_repeat | np.roll(is_repeat, -1)]
    return arrays.interval_mask(starts, starts + REPEAT_WINDOW, len(word_ids))


def _compute_line_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = pc.split_pattern(texts.fill_null(""), "\n")
    unique_lines, line_ids = strings.distinct(lines.flatten())
    trimmed = pc.ascii_trim_whitespace(unique_lines)
    has_word = pc.binary_length(trimmed).to_numpy()[line_ids] > 0
    line_ids = line_ids[has_word]
    doc_indices = pc.list_parent_indices(lines).to_numpy()[has_word]
    is_duplicate = np.ones(len(line_ids), bool)
    is_duplicate[
        np.unique(doc_indices * len(unique_lines) + line_ids, return_index=True)[1]
    ] = False
    masks = {
        "n_lines": slice(None),
        "n_dup_lines": is_duplicate,
        "n_bullet_lines": strings.contains(trimmed, r"^(?:[•‣◦▪●]|[-*]\s)")[line_ids],
        "n_ellipsis_lines": strings.contains(trimmed, r"(?:\.\.\.|…)$")[line_ids],
    }
    return {
        name: np.bincount(doc_indices[mask], minlength=len(texts))
        for name, mask in masks.items()
    }
