"""Test the co-trained quality classifier against held-out labels."""

import random

import numpy as np
import pyarrow as pa
import pytest

from cellwake.llm import quality_classifier, queries
from cellwake.llm.kernels import lexicon, logistic
from cellwake.llm.quality_classifier import CoTrainingConfig
from tests.llm import corpus

LABELS_SCHEMA = "doc_id long, quality int"


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 2))
    labels = (
        rng.random(20_000) < logistic.sigmoid(features @ [2.0, -1.0] + 0.5)
    ).astype(int)
    weights, intercept = logistic.fit_logistic_regression(features, labels, ridge=0.1)
    np.testing.assert_allclose([*weights, intercept], [2.0, -1.0, 0.5], atol=0.08)


def test_lexicon_features_pool_rare_tokens_regardless_of_row_length():
    rows = [[100 + i % 50, 200 + i % 49, 1] for i in range(150)] + [[1, 2]] * 850
    fitted_lexicon, _ = lexicon.fit_lexicon(
        lexicon.TokenCounts(pa.array(rows), np.arange(1000) < 150)
    )
    short, long, unknown, empty = fitted_lexicon.features(
        pa.array([[100, 230], [*range(1000, 90_000), 100, 230], [7], []])
    )
    assert (short > 0.3).sum() == 2
    assert long.tolist() == short.tolist()
    assert not unknown.any() and not empty.any()


def test_training_features_do_not_leak_labels(monkeypatch):
    monkeypatch.setattr(lexicon, "MAX_ENTRIES", 5000)
    rng = np.random.default_rng(1)
    rows = pa.array([rng.choice(20_000, 30, replace=False) for _ in range(2000)])
    labels = rng.integers(2, size=2000)
    fitted_lexicon, features = lexicon.fit_lexicon(lexicon.TokenCounts(rows, labels))
    assert 0 < len(fitted_lexicon.tokens) <= 5000
    assert abs(np.corrcoef(features.sum(axis=1), labels)[0, 1]) < 0.1
    assert np.corrcoef(fitted_lexicon.features(rows).sum(axis=1), labels)[0, 1] > 0.5


def test_co_training_learns_features_absent_from_labelled_data(spark):
    """Labelled rows cover one word and one source per class.

    Each class's second word and source can only be learned from unlabelled rows, where they
    co-occur with the first.
    """
    rng, rows = random.Random(14), []
    words = [("casino", "bonanza"), ("theory", "formula")]
    sources = [("s0", "s1"), ("s2", "s3")]
    for doc_id in range(2400):
        label = doc_id % 2
        word_idx, source_idx = (
            (0, 0) if doc_id < 1500 else rng.choice([(0, 1), (1, 0), (1, 1)])
        )
        text = f"{corpus.generate_text(rng, 20)} {words[label][word_idx]}"
        rows.append(
            (doc_id, text, sources[label][source_idx], word_idx == source_idx == 1)
        )
    docs = corpus.table(
        spark, rows, "doc_id long, text string, source string, is_new boolean"
    )
    views = quality_classifier.build_document_views(docs, ["source"])
    labels = corpus.table(spark, [(i, i % 2) for i in range(1500)], LABELS_SCHEMA)

    def accuracy_on_unseen_features(models):
        scores = quality_classifier.score(views, models).join(
            docs.where("is_new"), "doc_id"
        )
        return scores.selectExpr(
            "avg(int(int(quality_score > 0.5) = doc_id % 2))"
        ).first()[0]

    baseline = quality_classifier.co_train(
        views, labels, ["quality"], CoTrainingConfig(rounds=0)
    )
    co_trained = quality_classifier.co_train(
        views, labels, ["quality"], CoTrainingConfig(rounds=2)
    )
    assert list(map(len, co_trained["quality"].received.values())) == pytest.approx(
        [300] * 2, abs=30
    )
    assert accuracy_on_unseen_features(baseline) < 0.7
    assert accuracy_on_unseen_features(co_trained) > 0.97


def reference_co_training(views, labels, id_hashes, config):
    """Compute each view's pseudo-labels without Spark. ``views`` must be sorted by ``doc_id``."""
    labelled = sorted(labels, key=lambda doc_id: (labels[doc_id], id_hashes[doc_id]))
    held_out = labelled[::3]
    pseudo_labels = {"content": {}, "metadata": {}}
    for _ in range(config.rounds):
        probs = {}
        for view, view_labels in pseudo_labels.items():
            train_labels = {
                i: labels[i] for i in labelled if i not in held_out
            } | view_labels
            rows = views[view].combine_chunks()
            model = logistic.Classifier.fit(
                rows.take(list(train_labels)), np.array([*train_labels.values()])
            )
            logits = model.logits(rows)
            y_true = np.array([labels[i] for i in held_out])
            slope, intercept = logistic.fit_platt_scaling(logits[held_out], y_true)
            probs[view] = logistic.sigmoid(slope * logits + intercept)
        for teacher, student in (("content", "metadata"), ("metadata", "content")):
            new_labels = {}
            for label, confidence in enumerate([1 - probs[teacher], probs[teacher]]):
                confident_ids = set(np.flatnonzero(confidence >= config.confidence))
                candidate_ids = confident_ids - {*labels, *pseudo_labels[student]}
                ranked_ids = sorted(
                    candidate_ids,
                    key=lambda doc_id: (-round(confidence[doc_id], 12), doc_id),
                )
                new_labels |= dict.fromkeys(ranked_ids[: config.per_round // 2], label)
            pseudo_labels[student] |= sorted(new_labels.items())
    return pseudo_labels


def test_pseudo_labels_match_reference_including_ties(spark):
    rng = random.Random(16)
    words = ["casino bonanza jackpot".split(), "theory lemma proof".split()]
    rows = [
        (i, rng.choice(words[i % 2]), f"s{i % 2}{rng.randrange(3)}") for i in range(900)
    ]
    docs = corpus.table(
        spark, rng.sample(rows, 900), "doc_id long, text string, source string"
    )
    views = quality_classifier.build_document_views(docs, ["source"])
    labels = {i: i % 2 for i in range(300)}
    config = CoTrainingConfig(rounds=2, per_round=30)
    hashes_df = docs.selectExpr("doc_id", "xxhash64(doc_id)")
    labels_df = corpus.table(spark, [*labels.items(), (1, 0)], LABELS_SCHEMA)
    (model,) = quality_classifier.co_train(
        views, labels_df, ["quality"], config
    ).values()
    sorted_views = views.toArrow().sort_by("doc_id")
    assert model.received == reference_co_training(
        sorted_views, labels, dict(hashes_df.collect()), config
    )
    assert list(map(len, model.received.values())) == [60, 60]


def test_every_informative_token_gets_a_weight():
    labels = np.arange(15_000) % 2
    tokens = pa.array([[row % 1000] for row in range(15_000)])
    view = pa.StructArray.from_arrays(
        [pa.array([[0.0]] * 15_000), tokens], ["measures", "tokens"]
    )
    model = logistic.Classifier.fit(view, labels)
    assert len(model.tokens) == 1000 and ((model.logits(view) > 0) == labels).all()


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_dir):
    docs, labels = (
        queries.read(spark, f"{data_dir}/sf0.1", n) for n in ("documents", "labels")
    )
    targets = ("quality", "toxic")
    scores = quality_classifier.classify(docs, labels.where("doc_id % 4 > 0"), targets)
    held_out_pdf = scores.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    # Many toxic words are too rare to learn from 3,000 labels, which limits recall for that target.
    for target, min_recall, max_brier_score in [
        ("quality", 0.95, 0.01),
        ("toxic", 0.89, 0.015),
    ]:
        y_score = held_out_pdf[f"{target}_score"]
        y_true = held_out_pdf[target]
        assert (y_score[y_true == 1] > 0.5).mean() > min_recall
        assert (y_score[y_true == 0] < 0.5).mean() > 0.95
        assert ((y_score - y_true) ** 2).mean() < max_brier_score


def test_scores_all_rows_with_edge_case_documents_and_labels(spark):
    rng = random.Random(15)
    rows = corpus.with_edge_case_rows(
        corpus.generate_text(rng, 30) + " $$$" * 20 * (i % 2 == 0) for i in range(60)
    )
    labels = [(i, i % 2) for i in range(40)] + [
        (1, 1),
        (1, 0),
        (41, None),
        (None, 1),
        (9999, 0),
    ]
    actual = quality_classifier.classify(
        corpus.documents(spark, rows),
        corpus.table(spark, labels, LABELS_SCHEMA),
        schedule=CoTrainingConfig(30, 1),
    ).collect()
    assert len(actual) == len(rows)
    assert all(0 <= score <= 1 for row in actual for score in row[1:])
    assert all(
        (row.quality_score > 0.5) == row.doc_id % 2
        for row in actual
        if row.doc_id in range(60)
    )


@pytest.mark.parametrize(("labels", "expected"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_too_few_labels_fall_back_to_smoothed_class_prior(spark, labels, expected):
    docs = corpus.documents(spark, enumerate(["a", "b", None]))
    labels = corpus.table(spark, labels, LABELS_SCHEMA)
    actual = quality_classifier.classify(docs, labels).collect()
    assert [row.quality_score for row in actual] == pytest.approx([expected] * 3)


def test_empty_input_returns_no_rows(spark):
    labels = corpus.table(spark, [(1, 1)], LABELS_SCHEMA)
    assert (
        quality_classifier.classify(corpus.documents(spark, []), labels).collect() == []
    )
