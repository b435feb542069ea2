"""A quality classifier: Gaussian-kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the kernel with a linear model, so fitting only requires
the normal equations. They are accumulated per partition and then summed; their size is independent of the row count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.calibration import Isotonic, LabelHistogram
from tablewright.llm.corpus import deduplicate_labels
from tablewright.llm.text_statistics import compute_text_statistics
from tablewright.llm.texts import map_texts
from tablewright.operators.joins import Lookup
from tablewright.runtime import checkpoint

# Clip z-scores so that outliers are treated like the most extreme labeled examples.
_MAX_Z_SCORE = 6.0
# Each partition emits megabytes of partial sums, so it should aggregate many rows.
_EXAMPLES_PER_TASK = 100_000


@dataclass(frozen=True)
class KernelRidgeParams:
    """Kernel ridge regression hyperparameters.

    ``bandwidth`` is the kernel width in standard deviations per statistic. ``penalty`` is the L2 regularization
    strength, relative to the weight of one training row.
    """

    features: int = 512
    bandwidth: float = 1.0
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to vectors whose inner products approximate a Gaussian kernel."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, params: KernelRidgeParams
    ) -> "FourierFeatures":
        shape = (len(mean), params.features // 2)
        scale = 1 / (params.bandwidth * math.sqrt(len(mean)))
        return cls(
            mean, stddev, np.random.default_rng(params.seed).normal(0, scale, shape)
        )

    @property
    def width(self) -> int:
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = np.clip(
            (statistics - self.mean) / self.deviation, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        angles = z_scores @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * math.sqrt(2 / self.width)


@dataclass(frozen=True)
class QualityModel:
    """Predicts the probability that a document has label 1 from its text statistics."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: Isotonic

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` in [0, 1] for each row of ``compute_document_statistics`` output.

        Identical texts get identical scores.
        """
        score = _map_statistics(
            lambda statistics: self.calibration(
                self.features(statistics) @ self.weights
            )
        )
        # Round because a matrix product's floating-point error can depend on the other rows in the batch.
        return doc_stats.select("doc_id", F.round(score, 9).alias("score"))


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``statistics`` for each document, checkpointed for reuse in fitting and scoring.

    Texts are never truncated. Null and empty texts have all-zero statistics. Ids may be null or duplicated.
    Other columns are ignored. Empty input produces empty output.
    """
    statistics = map_texts(
        lambda texts: [list(compute_text_statistics(text).values()) for text in texts],
        "array<double>",
    )
    return checkpoint(
        docs.select(F.col("doc_id").cast("long"), statistics.alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    params: KernelRidgeParams = KernelRidgeParams(),
) -> QualityModel:
    """Fit a model on all documents that have a 0/1 ``label`` in ``labels``. Conflicting labels resolve to 1.

    Statistics are standardized over all documents. Calibration uses each example's exact leave-one-out score.
    With no training examples, every score is 0.5.
    """
    features = FourierFeatures.draw(*_compute_mean_and_stddev(doc_stats), params)
    examples = checkpoint(
        Lookup.of(deduplicate_labels(labels), ["doc_id"])
        .attach(doc_stats)
        .dropna(subset="label")
    )
    parallelism = doc_stats.sparkSession.sparkContext.defaultParallelism
    examples = examples.coalesce(
        max(math.ceil(examples.count() / _EXAMPLES_PER_TASK), parallelism)
    )

    gram, correlations = _compute_normal_equations(examples, features)
    # Avoid ``inv``: the threaded LU in some OpenBLAS builds deadlocks in a process that has forked, as this one has.
    inverse = np.linalg.pinv(
        gram + params.penalty * np.eye(features.width), hermitian=True
    )
    weights = inverse @ correlations

    def predict_leave_one_out(statistics: np.ndarray, label: np.ndarray) -> np.ndarray:
        feature_matrix = features(statistics)
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        return (feature_matrix @ weights - leverage * label) / (1 - leverage)

    scored = examples.select(
        _map_statistics(predict_leave_one_out, "label").alias("score"), "label"
    )
    return QualityModel(
        features, weights, Isotonic.fit(LabelHistogram.of(scored, -0.5, 1.5))
    )


def _compute_mean_and_stddev(doc_stats: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    columns = [
        F.col("statistics")[index] for index in range(len(compute_text_statistics(b"")))
    ]
    moments = (
        F.array(*(F.zeroifnull(moment(column)) for column in columns))
        for moment in (F.avg, F.stddev_pop)
    )
    mean, stddev = map(np.array, doc_stats.agg(*moments).first())
    return mean, np.where(stddev > 1e-9, stddev, 1.0)


def _compute_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y for features Z and labels y, aggregated row by row as one augmented matrix."""
    shape = (features.width, features.width + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            feature_matrix = features(_to_numpy_matrix(batch["statistics"]))
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy()]
            )
        yield pa.record_batch({"equation": np.arange(len(sums)), "terms": list(sums)})

    def merge_partial_sums(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        terms = sum(_to_numpy_matrix(batch["terms"]).sum(axis=0) for batch in batches)
        yield pa.record_batch({"equation": [key[0].as_py()], "terms": [terms]})

    schema = "equation long, terms array<double>"
    partial_sums = examples.select("statistics", "label").mapInArrow(
        sum_partition, schema
    )
    equations = np.zeros(shape)
    for row_index, terms in (
        partial_sums.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[row_index] = terms
    return equations[:, :-1], equations[:, -1]


def _map_statistics(func: Callable[..., np.ndarray], *extra_columns: str) -> Column:
    def apply_to_batch(statistics: pa.Array, *extra_arrays: pa.Array) -> pa.Array:
        return pa.array(
            func(
                _to_numpy_matrix(statistics),
                *(array.to_numpy() for array in extra_arrays),
            )
        )

    return F.arrow_udf(apply_to_batch, "double")("statistics", *extra_columns)


def _to_numpy_matrix(rows: pa.ListArray) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(len(rows), -1)
