"""A document quality classifier trained with co-training (Blum and Mitchell, COLT 1998).

One classifier uses only text features and another only metadata features. In each round, both score
every unlabelled document, and each one's most confident predictions become pseudo-labels for the
other. Both are calibrated on held-out ground-truth labels, so a weak view is rarely confident and
yields few pseudo-labels. The final score combines their log-odds, assuming independent views.

Labels may cover several aspects, such as writing quality and tone. Each aspect has its own pair of
classifiers, and all of them share the same passes over the corpus.

Features and scores are computed on the executors. Only fitting runs on the driver, on a bounded
sample: `max_labels` rows, plus `pseudo_labels` rows per classifier per round.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.cue_words import learn_cue_words
from sensorlake.llm.logistic import LinearModel, calibrate, fit_logistic, sigmoid
from sensorlake.llm.quality_features import TextView, metadata_features, hash_metadata
from sensorlake.llm.steps import top_n_rows, stored
from sensorlake.primitives.relational import repartition_if_few_splits, union_all
from sensorlake.primitives.scratch import scratch_scope

VIEWS = ("text", "metadata")
OTHER_VIEW = dict(zip(VIEWS, reversed(VIEWS)))
# Hold out every Nth labelled row for calibration.
HOLD_OUT_EVERY = 4

# Maps (aspect, view) to a model of the log-odds that a document is good in that aspect.
Classifiers = dict[tuple[str, str], LinearModel]


@dataclass(frozen=True)
class CoTrainingSpec:
    """Co-training settings. `aspects` maps each label column to a good document's value, 0 or 1.

    `confidence` is the minimum calibrated probability for a prediction to become a pseudo-label,
    and `cue_words` caps the number of cue words learnt for the text view.
    """

    aspects: Mapping[str, int] = field(default_factory=lambda: {"quality": 1})
    metadata: Sequence[str] = ("lang", "source", "n_chars")
    max_labels: int = 10_000
    cue_words: int = 5_000
    rounds: int = 3
    pseudo_labels: int = 1_000
    confidence: float = 0.97
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated quality classifiers. `learnt` counts the pseudo-labels used to train each view."""

    spec: CoTrainingSpec
    text_view: TextView
    classifiers: Classifiers
    good_shares: dict[str, float]
    learnt: dict[str, int]

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add `<aspect>_score` for each aspect, `text_score`, `metadata_score` and `keep`.

        An aspect's score is the probability that its label is 1, using both views. A view's score
        is the probability that the document is good in all aspects, using that view alone. `keep`
        is true if the probability of being good is at least `threshold` in every aspect.

        Rows are scored independently, on their full text and without a shuffle. Null text is
        treated as empty and null metadata as a separate category. Existing columns with the same
        names as the output columns are overwritten.
        """
        probs = F.col("keep")
        scores = {f"{name}_score": probs[name] for name in (*self.spec.aspects, *VIEWS)}
        scored = documents.withColumn("keep", self._chances(documents))
        return scored.withColumns({**scores, "keep": probs["weakest"] >= threshold})

    def accepted(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that `score` would mark as `keep`, without changing any columns."""
        return documents.where(self._chances(documents)["weakest"] >= threshold)

    def _chances(self, documents: DataFrame) -> Column:
        aspects = self.spec.aspects
        field_names = [*aspects, *VIEWS, "weakest"]

        @F.arrow_udf(", ".join(f"`{name}` double" for name in field_names))
        def predict_proba(texts: pa.Array, buckets: pa.Array) -> pa.Array:
            features = self.text_view.features(texts), metadata_features(buckets)
            view_logits = np.array(
                [
                    [
                        self.classifiers[aspect, view].log_odds(matrix)
                        for aspect in aspects
                    ]
                    for view, matrix in zip(VIEWS, features)
                ]
            )
            prior_logits = np.array(
                [[_log_odds(self.good_shares[aspect])] for aspect in aspects]
            )
            good_probs = sigmoid(view_logits.sum(axis=0) - prior_logits)
            label_probs = [
                p if target else 1 - p
                for p, target in zip(good_probs, aspects.values())
            ]
            columns = [
                *label_probs,
                *sigmoid(view_logits).prod(axis=1),
                good_probs.min(axis=0),
            ]
            return pa.StructArray.from_arrays(columns, field_names)

        buckets = hash_metadata(documents, self.spec.metadata)
        return predict_proba.asNondeterministic()(F.make_valid_utf8("text"), buckets)


@scratch_scope()
def co_train(
    documents: DataFrame, labels: DataFrame, spec: CoTrainingSpec = CoTrainingSpec()
) -> QualityModel:
    """Train a model on `labels` (a 0 or 1 per aspect for some ids) and the unlabelled documents.

    Null labels are ignored, conflicting labels resolve to bad, and rows with a null id are excluded
    from training. An aspect with no labels scores every document 0.5, so it rejects none.
    """
    spark = documents.sparkSession
    binary_labels = stored(
        _binarise_labels(labels, spec).join(documents, "doc_id", "left_semi")
    )
    label_sample = _sample_labels(binary_labels, spec)
    good_shares = {
        aspect: _smoothed_positive_rate(label_sample[aspect]) for aspect in spec.aspects
    }
    seed_labels = F.broadcast(spark.createDataFrame(label_sample))

    documents = repartition_if_few_splits(documents.where(F.col("doc_id").isNotNull()))
    documents = documents.withColumn("text", F.make_valid_utf8("text"))
    train = (
        documents.select("doc_id", "text")
        .join(seed_labels, "doc_id")
        .where("NOT held_out")
    )
    text_view = TextView(learn_cue_words(train, good_shares, spec.cue_words))
    views = stored(_build_feature_views(documents, text_view, spec))
    sample = (
        views.join(seed_labels, "doc_id")
        .dropDuplicates(["doc_id"])
        .toArrow()
        .sort_by("doc_id")
    )
    learners = {
        key: _ViewLearner(*key, sample, text_view)
        for key in product(spec.aspects, VIEWS)
    }

    labelled = binary_labels.select("doc_id")
    for _ in range(spec.rounds):
        classifiers = {key: learner.classifier for key, learner in learners.items()}
        pseudo_labels = _select_pseudo_labels(
            views, labelled, classifiers, text_view, good_shares, spec
        )
        if not len(pseudo_labels):
            break
        for learner in learners.values():
            learner.learn(pseudo_labels)
        labelled = labelled.union(
            spark.createDataFrame(pseudo_labels.select(["doc_id"]))
        )

    classifiers = {key: learner.classifier for key, learner in learners.items()}
    counts = {
        view: sum(learners[aspect, view].learnt for aspect in spec.aspects)
        for view in VIEWS
    }
    return QualityModel(spec, text_view, classifiers, good_shares, counts)


class _ViewLearner:
    """The classifier for one aspect and view, with its training and calibration data."""

    def __init__(self, aspect: str, view: str, sample: pa.Table, text_view: TextView):
        self._aspect = aspect
        self._view = view
        self._text_view = text_view
        labelled = sample.filter(pc.field(aspect).is_valid())
        features = _to_feature_matrix(view, labelled[view], text_view)
        labels = labelled[aspect].to_numpy()
        is_held_out = labelled["held_out"].to_numpy()
        self._held_out = features[is_held_out], labels[is_held_out]
        self._features = features[~is_held_out]
        self._labels = labels[~is_held_out]
        self.learnt = 0
        self.classifier = self._fit()

    def learn(self, pseudo_labels: pa.Table) -> None:
        """Add the other view's pseudo-labels for this aspect to the training set and refit."""
        from_other_view = pc.field("teacher") == OTHER_VIEW[self._view]
        new_rows = pseudo_labels.filter(
            from_other_view & (pc.field("aspect") == self._aspect)
        )
        if len(new_rows):
            features = _to_feature_matrix(
                self._view, new_rows[self._view], self._text_view
            )
            self._features = np.vstack([self._features, features])
            self._labels = np.append(self._labels, new_rows["label"].to_numpy())
            self.learnt += len(new_rows)
            self.classifier = self._fit()

    def _fit(self) -> LinearModel:
        return calibrate(fit_logistic(self._features, self._labels), *self._held_out)


def _binarise_labels(labels: DataFrame, spec: CoTrainingSpec) -> DataFrame:
    """Return one row per labelled `doc_id`, with 1 (good), 0 (bad) or null for each aspect."""
    is_good = [
        F.min((F.col(aspect).cast("int") == target).cast("int")).alias(aspect)
        for aspect, target in spec.aspects.items()
    ]
    return (
        labels.groupBy("doc_id").agg(*is_good).dropna(how="all", subset=[*spec.aspects])
    )


def _sample_labels(binary_labels: DataFrame, spec: CoTrainingSpec) -> pa.Table:
    """Uniformly sample up to `max_labels` rows and add a `held_out` flag."""
    sample_key = F.pmod(F.xxhash64(F.lit(spec.seed), "doc_id"), F.lit(1 << 52)) / (
        1 << 52
    )
    candidates = binary_labels.where(
        sample_key * binary_labels.count() < 1.2 * spec.max_labels + 100
    )
    sample = candidates.orderBy(sample_key, "doc_id").limit(spec.max_labels).toArrow()
    is_held_out = np.arange(1, len(sample) + 1) % HOLD_OUT_EVERY == 0
    return sample.append_column("held_out", pa.array(is_held_out))


def _smoothed_positive_rate(binary_labels: pa.ChunkedArray) -> float:
    non_null = binary_labels.drop_null().to_numpy()
    return float(non_null.sum() + 1) / (len(non_null) + 2)


def _build_feature_views(
    documents: DataFrame, text_view: TextView, spec: CoTrainingSpec
) -> DataFrame:
    """Return each document's `doc_id` with its text and metadata features."""

    @F.arrow_udf("binary")
    def pack_text_features(texts: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in text_view.features(texts)], pa.binary()
        )

    return documents.select(
        "doc_id",
        pack_text_features.asNondeterministic()("text").alias("text"),
        hash_metadata(documents, spec.metadata).alias("metadata"),
    )


@scratch_scope()
def _select_pseudo_labels(
    views: DataFrame,
    labelled: DataFrame,
    classifiers: Classifiers,
    text_view: TextView,
    good_shares: dict[str, float],
    spec: CoTrainingSpec,
) -> pa.Table:
    """Select each classifier's most confident predictions for unlabelled ids, stratified by class.

    Only ids and scores are shuffled. The much wider features are joined back for the selected rows.
    """

    @F.arrow_udf("array<double>")
    def predict_logits(*features: pa.Array) -> pa.Array:
        matrices = {
            view: _to_feature_matrix(view, col, text_view)
            for view, col in zip(VIEWS, features)
        }
        logits = np.array(
            [clf.log_odds(matrices[view]) for (_, view), clf in classifiers.items()]
        )
        offsets = np.arange(0, logits.size + 1, len(classifiers), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, logits.T.ravel())

    # Mark the UDF nondeterministic so Spark cannot join before scoring and shuffle the features.
    scored = views.select(
        "doc_id", predict_logits.asNondeterministic()(*VIEWS).alias("odds")
    )
    scored = stored(scored.join(labelled, "doc_id", "left_anti"))

    def select_top(index: int, aspect: str, view: str, label: int) -> DataFrame:
        margin = F.col("odds")[index] * (1 if label else -1)
        prior = good_shares[aspect] if label else 1 - good_shares[aspect]
        confident = scored.where(margin >= _log_odds(spec.confidence))
        confident = top_n_rows(
            confident, math.ceil(spec.pseudo_labels * prior), margin.desc(), "doc_id"
        )
        literals = {"aspect": aspect, "teacher": view, "label": label}
        return confident.select(
            "doc_id", *(F.lit(value).alias(name) for name, value in literals.items())
        )

    selected = union_all(
        select_top(index, *key, label)
        for index, key in enumerate(classifiers)
        for label in (0, 1)
    )
    dedup_keys = ["doc_id", "aspect", "teacher"]
    pseudo_labels = views.join(F.broadcast(selected), "doc_id").dropDuplicates(
        dedup_keys
    )
    return pseudo_labels.toArrow().sort_by("doc_id")


def _to_feature_matrix(
    view: str, column: pa.Array | pa.ChunkedArray, text_view: TextView
) -> np.ndarray:
    if view == "metadata":
        return metadata_features(column)
    return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(
        -1, text_view.width
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
