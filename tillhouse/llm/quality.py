"""Document classifiers trained from few labels by co-training (Blum and Mitchell, 1998).

Each target has one classifier on the content view and one on the page view. In each pass, both
score the whole corpus, and a sample of each view's high-confidence predictions on unlabelled
documents becomes pseudo-labels for the other. Finally, both are calibrated on held-out labelled
documents and their log odds are combined.

Texts are read once for feature extraction and once for scoring, and are never shuffled. Only
bounded samples of labelled and pseudo-labelled features are collected to the driver for fitting.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    length,
    lit,
    pmod,
    posexplode_outer,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import arrays, logistic
from tillhouse.llm.frames import draw, scratch, sanitize_utf8
from tillhouse.llm.logistic import Sparse
from tillhouse.llm.quality_views import (
    FEATURE_SCHEMA,
    TAG_BUCKETS,
    ContentView,
    PageView,
    extract_features,
)
from tillhouse.operators.joins import look_up
from tillhouse.session import Store

_VIEWS = (ContentView, PageView)
_FEATURE_COLUMNS = ["tokens", "measures", "tags"]
_CALIBRATION_FRACTION = 0.2
_BATCH_BYTES = 2**19


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters and sample size limits.

    Attributes:
        labelled_rows: Maximum number of labelled documents sampled for fitting.
        exchanged_rows: Maximum number of pseudo-labelled documents per view, target and pass.
        tokens_per_row: Samples shrink if their documents average more distinct tokens than this.
        confidence: Minimum calibrated probability for a prediction to become a pseudo-label.
        metadata: Columns the page view uses as categorical features, if present.
    """

    passes: int = 2
    labelled_rows: int = 6000
    exchanged_rows: int = 400
    tokens_per_row: int = 400
    confidence: float = 0.97
    metadata: Sequence[str] = ("source", "lang")


@dataclass(frozen=True)
class Classifier:
    """One target's two views, their calibrations (slope, intercept) and their ensemble weights.

    If the labels contain only one class, no views are fitted and the model is intercept-only.
    """

    views: tuple[ContentView | PageView, ...]
    calibrations: tuple[np.ndarray, ...]
    combination: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: pa.RecordBatch,
        pseudo_labelled: Sequence[Sequence[pa.RecordBatch]],
    ) -> "Classifier":
        """Fit each view on the labelled rows plus the rows pseudo-labelled by the other view."""
        labels = labelled["label"].to_numpy()
        prior_log_odds = np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        is_holdout = labelled["aside"].to_numpy(zero_copy_only=False)
        if len(np.unique(labels[~is_holdout])) < 2:
            is_holdout = np.zeros(len(labels), bool)
        if len(np.unique(labels)) < 2:
            return cls((), (), np.array([prior_log_odds]))

        train = labelled.filter(~is_holdout)
        holdout = labelled.filter(is_holdout)
        views = []
        for view_cls, pseudo_batches in zip(_VIEWS, pseudo_labelled):
            batches = [
                batch.select([*_FEATURE_COLUMNS, "label"])
                for batch in (train, *pseudo_batches)
            ]
            combined = pa.concat_batches(
                [batch.cast(batches[0].schema) for batch in batches]
            )
            views.append(view_cls.fit(combined, combined["label"].to_numpy()))
        # The priors are the identity calibration and conditional independence of the two views.
        calibrations, combination = [np.array([1.0, 0.0])] * 2, np.array(
            [1, 1, -prior_log_odds]
        )
        if len(holdout):
            margins = [Sparse.of(view.margins(holdout)[:, None]) for view in views]
            calibrations = [
                logistic.fit(m, labels[is_holdout], 4.0, calibrations[0])
                for m in margins
            ]
            log_odds = np.column_stack(
                [m.times(coefs) for m, coefs in zip(margins, calibrations)]
            )
            combination = logistic.fit(
                Sparse.of(log_odds), labels[is_holdout], 4.0, combination
            )
        return cls(tuple(views), tuple(calibrations), combination)

    def view_odds(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the calibrated log odds as an array of shape (views, rows)."""
        calibrated_views = zip(self.views, self.calibrations)
        log_odds = [
            slope * view.margins(batch) + intercept
            for view, (slope, intercept) in calibrated_views
        ]
        return np.reshape(log_odds, (len(self.views), len(batch)))

    def probabilities(self, batch: pa.RecordBatch) -> np.ndarray:
        return logistic.sigmoid(
            self.combination[:-1] @ self.view_odds(batch) + self.combination[-1]
        )


@dataclass(frozen=True)
class QualityModel:
    """One classifier per target that had labelled documents, and the metadata columns they use."""

    targets: Sequence[str]
    classifiers: Mapping[str, Classifier]
    metadata: Sequence[str]

    def scores(self, text_column: str = "text") -> Column:
        """Return a struct of per-target probabilities, null for targets without a classifier.

        Null, empty or blank text scores 0 for every target. Null metadata is treated as a separate
        category.
        """

        def score_batches(texts: pa.Array, tags: pa.Array) -> Iterator[pa.Array]:
            for batch_slice in arrays.slice_by_size(
                arrays.byte_lengths(texts), 16 * _BATCH_BYTES
            ):
                batch = pa.RecordBatch.from_struct_array(
                    _extract_features_in_batches(texts[batch_slice])
                )
                batch = batch.append_column("tags", tags[batch_slice])
                has_text = arrays.byte_lengths(batch["tokens"]) > 0
                scores = [
                    (
                        pa.array(
                            self.classifiers[target].probabilities(batch) * has_text
                        )
                        if target in self.classifiers
                        else pa.array(np.zeros(len(batch)), mask=has_text)
                    )
                    for target in self.targets
                ]
                yield pa.StructArray.from_arrays(scores, self.targets)

        @arrow_udf(", ".join(f"`{target}` double" for target in self.targets))
        def score(texts: pa.Array, tags: pa.Array) -> pa.Array:
            return pa.concat_arrays(list(score_batches(texts, tags)))

        return score(sanitize_utf8(text_column), _hash_metadata_tags(self.metadata))


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[str] = ("quality", "toxic"),
    settings: CoTrainingConfig = CoTrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a classifier for each binary column of ``labels`` listed in ``targets``.

    ``labels`` need only cover a subset of the documents. Documents with null or conflicting labels
    are treated as unlabelled. Labels for unknown ids, null ids and blank texts are ignored, as are
    other columns. Documents are not deduplicated. Without documents or labels, the model has no
    classifiers.
    """
    metadata = [name for name in settings.metadata if name in docs.columns]
    features_df = docs.select(
        col(id_column).alias("doc_id"),
        _hash_metadata_tags(metadata).alias("tags"),
        arrow_udf(_extract_features_in_batches, FEATURE_SCHEMA)(
            sanitize_utf8(text_column)
        ).alias("description"),
    ).select("doc_id", "tags", "description.*")

    with scratch(docs.sparkSession, "co-training") as store:
        features_df = store(
            features_df.withColumn("size", length("tokens") / 4)
        ).filter("size > 0")
        resolved_labels_df = store(_resolve_labels(labels, targets, id_column))
        sample = _sample_labelled(features_df, resolved_labels_df, settings, store)
        classifiers, pseudo_labelled = _fit_classifiers(sample, [], len(targets)), []
        for pass_index in range(settings.passes if classifiers else 0):
            pseudo_labelled.append(
                _sample_pseudo_labelled(
                    features_df, resolved_labels_df, classifiers, settings, pass_index
                )
            )
            classifiers = _fit_classifiers(sample, pseudo_labelled, len(targets))
    classifiers_by_target = {
        targets[index]: classifier for index, classifier in classifiers.items()
    }
    return QualityModel(targets, classifiers_by_target, metadata)


def score_documents(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``<target>_score`` column per target, replacing any existing column of that name."""
    scores = model.scores(text_column)
    return docs.withColumns(
        {f"{target}_score": scores[target] for target in model.targets}
    )


def is_acceptable(quality: Column, toxicity: Column) -> Column:
    """Return true unless quality is below 0.5 or toxicity is above 0.5. Ties and nulls pass."""
    return ~coalesce((quality < 0.5) | (toxicity > 0.5), lit(False))


def _fit_classifiers(
    sample: pa.RecordBatch, pseudo_labelled: Sequence[pa.RecordBatch], target_count: int
) -> dict[int, Classifier]:
    """Fit a classifier for each target with labels in the sample, keyed by target index."""
    classifiers = {}
    for target in range(target_count):
        label = pc.list_element(sample["labels"], target)
        labelled = sample.append_column("label", label).filter(label.is_valid())
        target_batches = [
            batch.filter(pc.equal(batch["target"], target)) for batch in pseudo_labelled
        ]
        batches_by_view = [
            [
                batch.filter(pc.not_equal(batch["judge"], view))
                for batch in target_batches
            ]
            for view in range(len(_VIEWS))
        ]
        if len(labelled):
            classifiers[target] = Classifier.fit(labelled, batches_by_view)
    return classifiers


def _extract_features_in_batches(texts: pa.Array) -> pa.Array:
    slices = arrays.slice_by_size(arrays.byte_lengths(texts), _BATCH_BYTES)
    return pa.concat_arrays(
        [extract_features(texts[batch_slice]) for batch_slice in slices]
    )


def _hash_metadata_tags(metadata: Sequence[str]) -> Column:
    tags = [pmod(xxhash64(lit(name), col(name)), lit(TAG_BUCKETS)) for name in metadata]
    return array(*tags).cast("array<int>")


def _resolve_labels(
    labels: DataFrame, targets: Sequence[str], id_column: str
) -> DataFrame:
    """Return a ``labels`` array per ``doc_id``: one entry per target, null where labels conflict."""
    values = [(col(target).cast("double") >= 0.5).cast("int") for target in targets]
    resolved = [when(F.min(value) == F.max(value), F.min(value)) for value in values]
    grouped = labels.groupBy(col(id_column).alias("doc_id"))
    return grouped.agg(array(*resolved).alias("labels"))


def _compute_sample_fraction(
    n_rows: int, n_tokens: float, max_rows: int, settings: CoTrainingConfig
) -> float:
    """Return the sampling fraction that satisfies both the row limit and the token budget."""
    return max_rows / max(n_rows, n_tokens / settings.tokens_per_row, max_rows)


def _sample_labelled(
    features_df: DataFrame,
    labels_df: DataFrame,
    settings: CoTrainingConfig,
    store: Store,
) -> pa.RecordBatch:
    """Sample feature rows with their ``labels``; ``aside`` flags the calibration holdout."""
    max_rows = settings.labelled_rows
    sizes_df = store(features_df.select("doc_id", "size").join(labels_df, "doc_id"))
    n_rows, n_tokens = sizes_df.agg(count("*"), zeroifnull(F.sum("size"))).first()
    is_sampled = draw("doc_id") < _compute_sample_fraction(
        n_rows, n_tokens, max_rows, settings
    )
    selected_df = sizes_df.filter(is_sampled).select("doc_id", "labels").distinct()
    selected_df = broadcast(selected_df.orderBy(draw("doc_id")).limit(max_rows))
    sample_df = (
        features_df.filter(is_sampled)
        .join(selected_df, "doc_id")
        .orderBy(draw("doc_id"))
        .limit(max_rows)
    )
    is_holdout = draw("doc_id", lit("calibration")) < _CALIBRATION_FRACTION
    return _to_record_batch(sample_df.withColumn("aside", is_holdout).toArrow())


def _sample_pseudo_labelled(
    features_df: DataFrame,
    labels_df: DataFrame,
    classifiers: Mapping[int, Classifier],
    settings: CoTrainingConfig,
    pass_index: int,
) -> pa.RecordBatch:
    """Sample unlabelled rows with high-confidence predictions; ``judge`` is the predicting view.

    Sampling is stratified by predicted class in proportion to its frequency, but a rare class gets
    at least 10% of the quota.
    """
    threshold = np.log(settings.confidence / (1 - settings.confidence))
    predictors = [
        (target, view)
        for target, clf in classifiers.items()
        for view in range(len(clf.views))
    ]

    @arrow_udf("array<int>")
    def predict_labels(
        tokens: pa.Array, measures: pa.Array, tags: pa.Array
    ) -> pa.Array:
        batch = pa.record_batch([tokens, measures, tags], _FEATURE_COLUMNS)
        log_odds = np.vstack([clf.view_odds(batch) for clf in classifiers.values()]).T
        return arrays.pack_matrix(
            np.where(np.abs(log_odds) >= threshold, log_odds > 0, -1).astype(np.int32)
        )

    def assign_pseudo_labels(df: DataFrame) -> DataFrame:
        predictions_df = df.withColumn("verdicts", predict_labels(*_FEATURE_COLUMNS))
        exploded = posexplode_outer("verdicts").alias("seat", "label")
        return predictions_df.select("*", exploded).filter("label >= 0")

    counts = (
        assign_pseudo_labels(features_df)
        .groupBy("seat", "label")
        .agg(count("*"), F.sum("size"))
        .collect()
    )
    fractions = [0.0] * max(2 * len(predictors), 1)
    for predictor_index, label, n_rows, n_tokens in counts:
        class_fraction = n_rows / sum(
            row[2] for row in counts if row.seat == predictor_index
        )
        quota = round(settings.exchanged_rows * min(max(class_fraction, 0.1), 0.9))
        fractions[2 * predictor_index + label] = _compute_sample_fraction(
            n_rows, n_tokens, max(quota, 1), settings
        )

    sample_key, predictor_index = draw("doc_id", "size", lit(pass_index)), col("seat")
    sample_df = (
        assign_pseudo_labels(features_df.filter(sample_key < max(fractions)))
        .filter(sample_key < lit(fractions)[2 * predictor_index + col("label")])
        .withColumn(
            "target",
            lit([target for target, _ in predictors]).cast("array<int>")[
                predictor_index
            ],
        )
        .withColumn(
            "judge",
            lit([view for _, view in predictors]).cast("array<int>")[predictor_index],
        )
    )
    unlabelled_df = look_up(sample_df, labels_df, ["doc_id"]).filter(
        "labels[target] IS NULL"
    )
    limited_df = unlabelled_df.orderBy(sample_key, "seat").limit(
        settings.exchanged_rows * len(predictors)
    )
    return _to_record_batch(
        limited_df.select(*_FEATURE_COLUMNS, "label", "target", "judge").toArrow()
    )


def _to_record_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], schema=table.schema
    )
