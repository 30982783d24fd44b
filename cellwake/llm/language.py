"""Language identification with unigram models marginalised over segmentations.

All languages share the fixed vocabulary of a public tokenizer, and each has its own probability
for every piece. A text's likelihood under a language is the sum over all its segmentations,
computed with the forward algorithm. The probabilities are fitted by expectation maximisation
(Kudo 2018), with the expected counts aggregated in Spark.

Texts are split into lowercase words; ASCII digits, punctuation and whitespace are only separators.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, lattice, strings, vocabulary
from cellwake.sources.workspace import ScratchSpace

UNDETERMINED = "und"
# Caps the model size: it holds one value per language and piece and is shipped to every task.
MAX_LANGUAGES = 500

_WORD_BYTES = strings.build_byte_mask(rb"[A-Za-z\x80-\xFF]")
_LANGUAGES_PER_PASS = 8
_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class LanguageModel:
    """The log-probability of each piece (columns) in each language (rows, sorted by name)."""

    pieces: vocabulary.Vocabulary
    languages: tuple[str, ...]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        unique_words, word_ids, bounds = _words(texts)
        word_scores = np.zeros((len(self.languages), len(unique_words)), np.float32)
        for word_slice, graph in lattice.iter_lattices(unique_words, self.pieces):
            for lang_slice in strings.iter_slices_by_size(
                np.ones(len(self.languages), int), _LANGUAGES_PER_PASS
            ):
                word_scores[lang_slice, word_slice] = graph.log_likelihoods(
                    self.log_probabilities[lang_slice].T.copy()
                ).T
        return np.column_stack(
            [arrays.row_sums(row[word_ids], bounds) for row in word_scores]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = strings.contains(texts, r"\pL")
            logits = self.log_likelihoods(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[logits.argmax(axis=1)]
            scores[has_letter] = 1 / np.exp(logits - logits.max(axis=1)[:, None]).sum(
                axis=1
            )
        return labels, scores


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct normalised words, the word id of each occurrence, and the text bounds."""
    words = strings.words(texts, _WORD_BYTES)
    raw_words, raw_ids = strings.distinct(words.values)
    normalized = pc.utf8_replace_slice(pc.utf8_lower(raw_words), 0, 0, " ")
    unique_words, word_ids = strings.distinct(normalized)
    return unique_words, word_ids[raw_ids], words.bounds


def fit(
    labelled_df: DataFrame,
    model_path: str | None = None,
    docs_per_language: int = 3000,
    iterations: int = 3,
    smoothing: float = 0.01,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows where either is null.

    ``docs_per_language`` limits the training set: a language with more rows is downsampled to that
    expected count by a hash of ``doc_id``. A ``smoothing`` fraction of each language's probability
    mass is spread uniformly over the vocabulary, so unseen pieces penalise all languages equally.
    """
    vocab = vocabulary.load(model_path)
    df = labelled_df.select(
        "doc_id", frames.sanitize_utf8(), F.col("lang").cast("string")
    )
    df = df.where(F.col("lang").isNotNull())
    doc_counts = dict(
        df.groupBy("lang").count().orderBy("lang").limit(MAX_LANGUAGES + 1).collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    uniform = np.full((len(doc_counts), len(vocab)), -np.log(len(vocab)), np.float32)
    model = LanguageModel(vocab, tuple(doc_counts), uniform)
    if not doc_counts:
        return model
    thresholds = [
        _HASH_RANGE * docs_per_language / n_docs for n_docs in doc_counts.values()
    ]
    threshold = F.map_from_arrays(F.lit(list(doc_counts)), F.lit(thresholds))[
        F.col("lang")
    ]
    sample_df = df.where(F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) < threshold)
    with ScratchSpace() as scratch:
        word_counts = scratch.table(_count_words(sample_df))
        for _ in range(iterations):
            model = _run_em_step(model, word_counts, smoothing)
    return model


def _count_words(sample_df: DataFrame) -> DataFrame:
    def count_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        unique_words, word_ids, bounds = _words(chunk["text"])
        languages, lang_ids = strings.distinct(chunk["lang"])
        pairs = (
            word_ids * np.int64(len(languages))
            + lang_ids[arrays.bounds_to_row_indices(bounds)]
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        pair_word_ids, lang_ids = np.divmod(pairs, len(languages))
        return {
            "lang": languages.take(lang_ids),
            "text": unique_words.take(pair_word_ids),
            "n": counts,
        }

    partial_counts = frames.map_chunks(
        sample_df, count_chunk, "lang string, text string, n long"
    )
    return partial_counts.groupBy("lang", "text").agg(F.sum("n").alias("n"))


def _run_em_step(
    model: LanguageModel, word_counts: DataFrame, smoothing: float
) -> LanguageModel:
    """Run one expectation maximisation step. Languages with no words are dropped."""

    def compute_expected_counts(chunk: pa.RecordBatch) -> frames.Columns:
        counts = np.zeros(model.log_probabilities.shape)
        for lang in pc.unique(chunk["lang"]).to_pylist():
            lang_rows = chunk.filter(pc.equal(chunk["lang"], lang))
            lang_id = model.languages.index(lang)
            weights = model.log_probabilities[lang_id]
            frequencies = lang_rows["n"].to_numpy()
            for word_slice, graph in lattice.iter_lattices(
                lang_rows["text"], model.pieces
            ):
                counts[lang_id] += graph.expected_counts(
                    weights, frequencies[word_slice]
                )
        flat_indices = np.flatnonzero(counts)
        return {"cell": flat_indices, "n": counts.ravel()[flat_indices]}

    partial_counts = frames.map_chunks(
        word_counts, compute_expected_counts, "cell long, n double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(model.log_probabilities.shape)
    counts.ravel()[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    is_observed = counts.any(axis=1)
    unsmoothed = counts[is_observed] / counts[is_observed].sum(axis=1, keepdims=True)
    probabilities = (1 - smoothing) * unsmoothed + smoothing / len(model.pieces)
    languages = tuple(
        lang for lang, has_words in zip(model.languages, is_observed) if has_words
    )
    return LanguageModel(
        model.pieces, languages, np.log(probabilities).astype(np.float32)
    )


def detect_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each ``text``, returning ``doc_id, lang_pred, score`` per input row.

    ``score`` is the posterior of the best language under uniform priors; ties are broken by
    language name. A text that is null or has no letters gets ``und`` with score 0, as do all texts
    if the model has no languages.

    Long texts and words are never truncated, and duplicate rows get identical results. Other
    columns are ignored, and empty input returns no rows.
    """

    def predict_chunk(chunk: pa.RecordBatch) -> frames.Columns:
        labels, scores = model.predict(chunk["text"])
        return {"doc_id": chunk["doc_id"], "lang_pred": labels, "score": scores}

    schema = "doc_id long, lang_pred string, score double"
    return frames.map_chunks(frames.select_texts(docs), predict_chunk, schema)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of ``docs`` whose language is identified with at least ``min_score``.

    All columns are preserved. Each row is scored on its own text, regardless of its id, in one pass
    without a shuffle. A model fitted without any labels rejects only texts with no letters.
    """

    def is_identified(texts: pa.Array) -> np.ndarray:
        if not model.languages:
            return strings.contains(texts, r"\pL")
        labels, scores = model.predict(texts)
        return (labels != UNDETERMINED) & (scores >= min_score)

    return frames.filter_by_text(docs, is_identified)
