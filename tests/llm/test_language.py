"""Tests for lattice sums against brute force and language predictions against held-out labels."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from cellwake.llm import language, queries
from cellwake.llm.kernels.lattice import Lattice
from tests.llm import corpus

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages; the last one uses out-of-vocabulary characters.
SYLLABLES = {
    "aa": "ta ne mo ri".split(),
    "bb": "sch ung ö keit".split(),
    "cc": list("ᚠᚢᚦᚨ"),
}


def enumerate_segmentations(word, piece_ids):
    if not word:
        yield []
    for end in range(1, len(word) + 1):
        if word[:end] in piece_ids:
            yield from (
                [piece_ids[word[:end]], *rest]
                for rest in enumerate_segmentations(word[end:], piece_ids)
            )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(2)
    rows = [
        (corpus.generate_text(rng, 50, syllables), lang)
        for lang, syllables in [*SYLLABLES.items()] * 20
    ]
    rows += [(None, "only null texts"), ("123", "no words"), ("ta ne mo", None)]
    labelled_df = corpus.table(
        spark, [(i, *row) for i, row in enumerate(rows)], LABELLED_SCHEMA
    )
    return language.fit(corpus.with_clashing_columns(labelled_df), docs_per_language=10)


def test_forward_backward_sums_over_all_segmentations(pieces):
    words = [" unbelievable", " größer", " a", " aaaaaaa"]
    frequencies = np.array([3, 1, 5, 2])
    piece_ids = {pieces.text(piece): piece for piece in pieces.searchable}
    log_probs = np.log(np.random.default_rng(0).uniform(0.01, 0.2, len(pieces)))
    log_likelihoods = []
    counts = np.zeros(len(pieces))
    for word, frequency in zip(words, frequencies):
        paths = list(enumerate_segmentations(word, piece_ids))
        path_probs = np.exp([log_probs[path].sum() for path in paths])
        log_likelihoods.append(np.log(path_probs.sum()))
        for path, prob in zip(paths, path_probs):
            np.add.at(counts, path, frequency * prob / path_probs.sum())
    lattice = Lattice(pa.array(words), pieces)
    np.testing.assert_allclose(lattice.log_likelihoods(log_probs), log_likelihoods)
    np.testing.assert_allclose(lattice.expected_counts(log_probs, frequencies), counts)


def test_predictions_match_brute_force(spark, model, pieces):
    piece_ids = {pieces.text(piece).encode(): piece for piece in pieces.searchable}
    texts = ["tane Ung", "ritz", "e", "moch, keine!", "x"]
    for row in language.detect_language(
        corpus.documents(spark, enumerate(texts)), model
    ).collect():
        probs = np.ones(len(model.languages))
        for word in re.findall("[a-z]+", texts[row.doc_id].lower()):
            paths = enumerate_segmentations(f" {word}".encode(), piece_ids)
            probs *= sum(
                np.exp(model.log_probabilities[:, path].sum(1, float)) for path in paths
            )
        probs /= probs.sum()
        predicted_prob = probs[model.languages.index(row.lang_pred)]
        assert [row.score, predicted_prob] == pytest.approx([probs.max()] * 2, rel=1e-4)


def test_fit_raises_if_tokenizer_dir_is_unset(spark, monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        language.fit(corpus.documents(spark, []))


def test_fit_ignores_labels_without_words(model):
    assert model.languages == ("aa", "bb", "cc")
    np.testing.assert_allclose(
        np.exp(model.log_probabilities).sum(axis=1), 1, rtol=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(3)
    texts = [
        corpus.generate_text(rng, 8, syllables).upper()
        for syllables in SYLLABLES.values()
    ]
    texts.append(
        corpus.generate_text(rng, 3000, SYLLABLES["aa"])
        + " "
        + corpus.generate_text(rng, 9000, SYLLABLES["bb"])
    )
    predictions = sorted(
        language.detect_language(
            corpus.documents(spark, enumerate(texts)), model
        ).collect()
    )
    assert [row.lang_pred for row in predictions] == ["aa", "bb", "cc", "bb"]


def test_edge_case_rows_are_undetermined_iff_they_have_no_letters(spark, model):
    rows = corpus.with_edge_case_rows(["tane mori"])
    docs = corpus.documents(spark, rows)
    has_letter = {doc_id: any(map(str.isalpha, text or "")) for doc_id, text in rows}
    predictions = language.detect_language(docs, model).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (
            (row.lang_pred != "und") == has_letter[row.doc_id] == (0 < row.score <= 1)
        )
    filtered_df = language.filter_by_language_score(docs, model, min_score=0)
    assert filtered_df.columns == docs.columns
    assert filtered_df.count() == sum(has_letter[doc_id] for doc_id, _ in rows)


def test_tie_picks_first_language_and_is_filtered_as_low_confidence(spark, pieces):
    uniform_model = language.LanguageModel(
        pieces, ("p", "q", "r", "s"), np.full((4, len(pieces)), -10.0)
    )
    docs = corpus.documents(spark, [(1, "word")])
    assert language.detect_language(docs, uniform_model).collect() == [(1, "p", 0.25)]
    assert language.filter_by_language_score(docs, uniform_model).isEmpty()


def test_model_without_training_data_predicts_undetermined(spark):
    empty_df = corpus.documents(spark, [])
    empty_model = language.fit(empty_df)
    assert language.detect_language(empty_df, empty_model).collect() == []
    assert language.detect_language(
        corpus.documents(spark, [(1, "a")]), empty_model
    ).collect() == [(1, "und", 0)]


def test_accuracy_on_held_out_documents(spark, tables):
    labels = dict(
        queries.read(spark, tables, "documents").select("doc_id", "lang").collect()
    )
    predictions = queries.document_languages(spark, tables).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.97
    )
