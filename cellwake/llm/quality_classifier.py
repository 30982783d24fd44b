"""Semi-supervised document scoring from few labels using co-training (Blum and Mitchell 1998).

Two classifiers are trained on separate feature views of each document:

* **content**: text features only: words and word stems, symbol, uppercase and repetition ratios,
  line layout and compression ratio;
* **metadata**: non-text columns only, such as source, declared language and size.

In each round, both classifiers score all unlabelled documents, and each one's most confident
predictions become pseudo-labels for the other. Finally, both are calibrated on out-of-fold scores
and ensembled. Spark computes the views once and scans them for pseudo-labels; training uses only a
bounded sample.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cellwake.llm import frames
from cellwake.llm.kernels import arrays, logistic, strings, text_measures
from cellwake.sources.workspace import ScratchSpace, materialize

VIEWS = ("content", "metadata")
# A fixed-length prefix serves as a language-independent stem for a word's inflected forms.
STEM_LENGTH = 4
N_FOLDS = 3
METADATA_COLUMNS = ("source", "lang", "n_chars")

_VIEW_TYPE = "struct<measures: array<float>, tokens: array<int>>"
_WORD_BYTES = strings.build_byte_mask(rb"[A-Za-z\x80-\xFF]")


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters.

    Training uses at most ``max_labelled`` labelled documents, sampled by a hash of their id. In each
    of the ``rounds``, a view pseudo-labels at most ``per_round`` documents, stratified to match the
    class distribution of the labels. Each needs a calibrated probability of at least ``confidence``.
    """

    max_labelled: int = 9000
    rounds: int = 3
    per_round: int = 300
    confidence: float = 0.95


@dataclass(frozen=True)
class CoTrainedModel:
    """A calibrated classifier per view, and the weights that combine their log-odds.

    ``received`` holds the pseudo-labels that each view got from the other, keyed by ``doc_id``.
    """

    classifiers: dict[str, logistic.Classifier]
    weights: np.ndarray
    intercept: float
    received: dict[str, dict[int, int]]

    def logits(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return a logit matrix with one row per document and one column per view."""
        if not self.classifiers:
            return np.full((len(batch), len(VIEWS)), self.intercept)
        return np.column_stack(
            [self.classifiers[view].logits(batch[view]) for view in VIEWS]
        )


def classify(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality",),
    metadata_cols: Sequence[str] = METADATA_COLUMNS,
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Co-train on ``labels(doc_id, <target>...)`` and score every row of ``docs``.

    Returns ``doc_id`` and, for each target, the positive-class probability ``<target>_score`` along
    with the per-view probabilities ``<target>_content`` and ``<target>_metadata``.

    Null text is treated as empty, and a null in ``metadata_cols`` as its own category. Null labels
    and labels for unknown documents are ignored; duplicate labels are resolved by majority vote,
    with ties going to 1. If either class has fewer than three labels, every document gets the
    smoothed positive rate, which is 0.5 when there are no labels.

    Texts are never truncated, and duplicate rows get identical scores. When selecting pseudo-labels,
    confidence ties are broken by lowest id. Other columns are ignored, and empty input returns no
    rows.
    """
    views = build_document_views(docs, metadata_cols)
    return score(views, co_train(views, labels, targets, schedule))


def build_document_views(
    docs: DataFrame, metadata_cols: Sequence[str] = METADATA_COLUMNS
) -> DataFrame:
    """Materialize a table with the ``doc_id`` and both feature views of every document."""

    def featurize_batch(batch: pa.RecordBatch) -> frames.Columns:
        content = _build_content_view(batch["text"].fill_null(""))
        return {
            "doc_id": batch["doc_id"],
            "content": content,
            "metadata": batch["metadata"],
        }

    metadata_view = (
        _build_metadata_view(docs, metadata_cols).cast(_VIEW_TYPE).alias("metadata")
    )
    input_df = docs.select(
        F.col("doc_id").cast("long"), frames.sanitize_utf8(), metadata_view
    )
    schema = f"doc_id long, content {_VIEW_TYPE}, metadata {_VIEW_TYPE}"
    return materialize(frames.map_chunks(input_df, featurize_batch, schema))


def _build_metadata_view(docs: DataFrame, metadata_cols: Sequence[str]) -> Column:
    """Hash each metadata column into a token.

    Numeric columns are bucketed by magnitude before hashing, and also yield a log-scaled feature.
    """
    numeric_features, tokens = [], []
    for name in metadata_cols:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            numeric_features.append(
                F.coalesce(F.asinh(value.try_cast("long")), F.lit(0.0))
            )
            value = F.floor(F.asinh(value.try_cast("long")))
        tokens.append(F.hash(F.lit(name), value.cast("string")))
    return F.struct(F.array(*numeric_features), F.array(*tokens))


def _build_view(numeric_features: list[np.ndarray], tokens: pa.Array) -> pa.StructArray:
    matrix = np.column_stack(numeric_features).astype(np.float32)
    feature_lists = arrays.lists(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
    return pa.StructArray.from_arrays([feature_lists, tokens], ["measures", "tokens"])


def _build_content_view(texts: pa.Array) -> pa.StructArray:
    counts = text_measures.measure(texts)
    words = strings.words(texts, _WORD_BYTES)
    vocab, vocab_indices = strings.distinct(words.values)
    lowercased = pc.utf8_lower(vocab)
    forms = [lowercased, pc.utf8_slice_codeunits(lowercased, 0, STEM_LENGTH)]
    hashes = (
        np.stack([strings.hash_strings(form) for form in forms]) >> np.uint64(33)
    ).astype(np.int64)
    pairs = (
        arrays.bounds_to_row_indices(words.bounds).astype(np.int64) << 31
        | hashes[:, vocab_indices]
    ).ravel()
    pairs.sort()
    doc_indices, tokens = np.divmod(pairs[arrays.run_start_mask(pairs)], 1 << 31)
    ratio_features = [
        np.sqrt(
            values
            / np.maximum(counts["n_lines" if name.endswith("_lines") else "n_words"], 1)
        )
        for name, values in counts.items()
        if name not in ("n_words", "n_lines")
    ]
    tokens = arrays.group_into_lists(tokens.astype(np.int32), doc_indices, len(texts))
    return _build_view(
        [*ratio_features, *_compute_layout_features(texts, counts["n_lines"])], tokens
    )


def _compute_layout_features(texts: pa.Array, n_lines: np.ndarray) -> list[np.ndarray]:
    log_size = np.log1p(pc.binary_length(texts).to_numpy())
    log_zlib_ratio = (
        np.log1p([len(zlib.compress(text.as_buffer(), 1)) for text in texts]) - log_size
    )
    log_chars_per_byte = np.log1p(pc.utf8_length(texts).to_numpy()) - log_size
    return [
        log_size,
        log_size**2,
        np.log1p(n_lines),
        log_chars_per_byte,
        log_zlib_ratio,
        log_zlib_ratio * log_size,
    ]


def co_train(
    views: DataFrame,
    labels: DataFrame,
    targets: Sequence[str],
    schedule: CoTrainingConfig = CoTrainingConfig(),
) -> dict[str, CoTrainedModel]:
    """Train one model per target, sharing each scan of the :func:`build_document_views` table."""
    majority_votes = [
        (F.avg(F.col(t).cast("int")) >= 0.5).cast("int").alias(t) for t in targets
    ]
    with ScratchSpace() as scratch:
        doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
            *majority_votes
        )
        doc_labels = scratch.table(doc_labels.dropna("all", subset=list(targets)))
        matched_labels = doc_labels.join(views.select("doc_id"), "doc_id", "left_semi")
        sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            schedule.max_labelled
        )
        sample = _collect_with_views(
            views, sampled_labels.withColumn("draw", F.xxhash64("doc_id"))
        ).sort_by("draw")
        trainers = {target: _TargetTrainer(sample, target) for target in targets}
        for _ in range(schedule.rounds):
            models = {target: trainer.fit() for target, trainer in trainers.items()}
            logits = scratch.table(
                _predict_logits(views, models).join(doc_labels, "doc_id", "left")
            )
            pseudo_label_dfs = [
                trainer.most_confident(logits, schedule)
                for trainer in trainers.values()
            ]
            pseudo_labels = _collect_with_views(
                views, reduce(DataFrame.union, pseudo_label_dfs)
            )
            scratch.release(logits)
            if not len(pseudo_labels):
                break
            for target, trainer in trainers.items():
                trainer.receive(
                    pseudo_labels.filter(pc.equal(pseudo_labels["target"], target))
                )
    return {target: trainer.fit(is_final=True) for target, trainer in trainers.items()}


def _collect_with_views(views: DataFrame, labels: DataFrame) -> pa.Table:
    """Join ``labels`` to their views and collect to the driver. The config bounds the row count."""
    joined = views.join(F.broadcast(labels), "doc_id")
    return joined.dropDuplicates(labels.columns).toArrow().sort_by("doc_id")


class _TargetTrainer:
    """Holds the labelled and pseudo-labelled documents for one target and fits its model."""

    def __init__(self, sample: pa.Table, target: str) -> None:
        self.target = target
        rows = (
            sample.select([*VIEWS, target])
            .rename_columns([*VIEWS, "label"])
            .drop_null()
        )
        rows = rows.sort_by("label")
        self.class_sizes = np.bincount(rows["label"].to_numpy(), minlength=2)
        self.folds = [
            rows.filter(np.arange(len(rows)) % N_FOLDS == n) for n in range(N_FOLDS)
        ]
        self.taught = dict.fromkeys(VIEWS, rows.schema.empty_table())
        self.received: dict[str, dict[int, int]] = {view: {} for view in VIEWS}

    def fit(self, is_final: bool = False) -> CoTrainedModel:
        """Train each view on the labels and its pseudo-labels, then calibrate and combine them.

        Intermediate rounds hold out one fold for calibration. The final model is trained on all
        folds and calibrated on out-of-fold scores.
        """
        received = {view: dict(labels) for view, labels in self.received.items()}
        if self.class_sizes.min() < N_FOLDS:
            odds = (self.class_sizes[1] + 1) / (self.class_sizes[0] + 1)
            return CoTrainedModel(
                {}, np.zeros(len(VIEWS)), float(np.log(odds)), received
            )
        held_out = self.folds if is_final else self.folds[:1]
        y_true = np.concatenate([fold["label"].to_numpy() for fold in held_out])
        classifiers, calibrated = {}, []
        for view in VIEWS:
            scores = []
            for fold in held_out:
                classifier = self._fit_view(view, without=fold)
                scores.append(classifier.logits(fold[view].combine_chunks()))
            slope, bias = logistic.fit_platt_scaling(np.concatenate(scores), y_true)
            calibrated.append(slope * np.concatenate(scores) + bias)
            classifier = self._fit_view(view) if is_final else classifier
            classifiers[view] = classifier.rescaled(slope, bias)
        weights, intercept = logistic.fit_logistic_regression(
            np.column_stack(calibrated), y_true, ridge=1, prior=0.5
        )
        return CoTrainedModel(classifiers, weights, intercept, received)

    def _fit_view(
        self, view: str, without: pa.Table | None = None
    ) -> logistic.Classifier:
        rows = pa.concat_tables(
            [*(f for f in self.folds if f is not without), self.taught[view]]
        )
        classifier = logistic.Classifier.fit(
            rows[view].combine_chunks(), rows["label"].to_numpy()
        )
        pa.default_memory_pool().release_unused()
        return classifier

    def most_confident(
        self, logits: DataFrame, schedule: CoTrainingConfig
    ) -> DataFrame:
        """Select each view's most confident predictions as pseudo-labels for the other view.

        Returns ``doc_id, target, pupil, label``, where ``pupil`` names the receiving view.
        """
        unlabelled = logits.where(
            F.col(self.target).isNull() & F.col("doc_id").isNotNull()
        )
        min_margin = float(np.log(schedule.confidence / (1 - schedule.confidence)))
        # Cap the pseudo-labels so they do not dominate a small set of ground-truth labels.
        budget = min(schedule.per_round, self.class_sizes.sum() // 10)
        quotas = budget * self.class_sizes // max(self.class_sizes.sum(), 1)
        pseudo_label_dfs = []
        for teacher, student in zip(VIEWS, reversed(VIEWS)):
            candidates = unlabelled
            if self.received[student]:
                candidates = candidates.where(
                    f"doc_id NOT IN ({', '.join(map(str, self.received[student]))})"
                )
            for label, quota in enumerate(quotas.tolist()):
                margin = F.col(f"{self.target}_{teacher}") * (2 * label - 1)
                top_k = (
                    candidates.where(margin >= min_margin)
                    .orderBy(margin.desc(), "doc_id")
                    .limit(quota)
                )
                pseudo_label_dfs.append(
                    top_k.select("doc_id", *map(F.lit, (self.target, student, label)))
                )
        return reduce(DataFrame.union, pseudo_label_dfs).toDF(
            "doc_id", "target", "pupil", "label"
        )

    def receive(self, pseudo_labels: pa.Table) -> None:
        """Append pseudo-labelled documents to the training set of the view named in ``pupil``."""
        for view, rows in self.taught.items():
            new_rows = pseudo_labels.filter(pc.equal(pseudo_labels["pupil"], view))
            self.received[view] |= zip(
                new_rows["doc_id"].to_pylist(), new_rows["label"].to_pylist()
            )
            new_rows = new_rows.select(rows.column_names).cast(rows.schema)
            self.taught[view] = pa.concat_tables([rows, new_rows])


def _predict_logits(views: DataFrame, models: dict[str, CoTrainedModel]) -> DataFrame:
    def predict_batch(batch: pa.RecordBatch) -> frames.Columns:
        columns = {"doc_id": batch["doc_id"]}
        for target, model in models.items():
            logits = model.logits(batch)
            columns[f"{target}_score"] = logits @ model.weights + model.intercept
            columns.update(
                {f"{target}_{view}": logits[:, i] for i, view in enumerate(VIEWS)}
            )
        return columns

    fields = [
        f"{target}_{suffix} double" for target in models for suffix in ("score", *VIEWS)
    ]
    return frames.map_chunks(
        views, predict_batch, ", ".join(["doc_id long", *fields]), sized_by=None
    )


def score(views: DataFrame, models: dict[str, CoTrainedModel]) -> DataFrame:
    """Score any :func:`build_document_views` table. See :func:`classify` for the output columns."""
    logits = _predict_logits(views, models)
    return logits.withColumns(
        {name: 1 / (1 + F.exp(-F.col(name))) for name in logits.columns[1:]}
    )
