"""Imputation, feature encoding and class-balanced gradient-boosted trees as one ``pyspark.ml`` estimator.

These are a single estimator rather than ``Pipeline`` stages because a pipeline would encode training rows the same
way as inference rows, leaking each row's label into its own features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.preparation import FEATURES_COL, Preparation
from tablewright.ml.sampling import (
    DEFAULT_SEED,
    balanced_class_weight,
    stratified_sample,
)
from tablewright.operators.ordering import RandomOrder
from tablewright.operators.reshape import create_literal_dataframe
from tablewright.runtime import checkpoint, run_concurrently, reserved_cache
from tablewright.schemas import DOUBLE, INT, build_schema
from tablewright.sources.versions import Versions

THRESHOLD = 0.5

# Step sizes up to the maximum cannot increase the log loss. A cumulative step size far above the total overfits.
_MAX_STEP_SIZE = 0.5
_TOTAL_STEP_SIZE = 5.0

# While boosting, MLlib caches objects for each row's label, weight and latest errors, and an int for each feature.
_CACHED_ROW_BYTES = 220
_CACHED_FEATURE_BYTES = 4


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for the gradient-boosted trees.

    Each feature has up to ``max_bins`` - 1 split candidates, which MLlib places at weighted quantiles. Every level of
    every tree is a pass over the data, so set ``max_tree_rows`` for large tables: the trees are then trained on a
    seeded, stratified sample of that size. Encodings are still fitted on all rows, and all rows can be scored.
    """

    rounds: int = 1000
    depth: int = 6
    seed: int = DEFAULT_SEED
    learning_rate: float | None = None
    min_leaf_rows: int = 20
    max_bins: int = 254
    max_tree_rows: int | None = None

    @property
    def step_size(self) -> float:
        """The learning rate. If not set explicitly, it decreases as the number of rounds increases."""
        return self.learning_rate or min(_MAX_STEP_SIZE, _TOTAL_STEP_SIZE / self.rounds)


class BoostedClassifier(Estimator):
    """Binary classifier that predicts a 0/1 ``label`` from ``text`` and ``numeric`` columns. ``key`` must be unique.

    All stages are fitted only on the rows passed to ``fit``. For a given seed the model is reproducible regardless of
    partitioning, except that the order in which executors' partial sums are merged can break a tie between two splits.
    """

    def __init__(
        self,
        text: Sequence[str],
        numeric: Sequence[str],
        label: str,
        key: str,
        boosting: Boosting = Boosting(),
        find_binary: bool = True,
    ):
        super().__init__()
        self.text = text
        self.numeric = numeric
        self.label = label
        self.key = key
        self.boosting = boosting
        self.find_binary = find_binary

    @property
    def input_columns(self) -> list[str]:
        return [self.key, self.label, *self.text, *self.numeric]

    def _fit(self, dataset: DataFrame) -> "BoostedModel":
        train_df = dataset.select(*self.input_columns)
        preparation = Preparation.fit(
            train_df, self.text, self.numeric, self.label, self.find_binary
        )
        examples, num_rows = self._examples(train_df, preparation)
        gbt = GBTClassifier(
            featuresCol=FEATURES_COL,
            labelCol=self.label,
            weightCol="_weight",
            predictionCol="",
            maxIter=self.boosting.rounds,
            maxDepth=self.boosting.depth,
            maxBins=self.boosting.max_bins,
            minWeightFractionPerNode=min(self.boosting.min_leaf_rows / num_rows, 0.25),
            stepSize=self.boosting.step_size,
            seed=self.boosting.seed,
        )
        gbt.setRawPredictionCol("").setProbabilityCol("_probability")
        row_bytes = _CACHED_ROW_BYTES + _CACHED_FEATURE_BYTES * len(
            preparation.encoding.columns
        )
        # Concurrent fits that evict each other's cached rows would reread them from disk for every tree level.
        with reserved_cache(dataset.sparkSession, num_rows * row_bytes):
            return BoostedModel(preparation, gbt.fit(examples), examples)

    def _examples(
        self, train_df: DataFrame, preparation: Preparation
    ) -> tuple[DataFrame, int]:
        """Return the weighted feature vectors used to train the trees, and their row count."""
        seed = self.boosting.seed
        max_rows = self.boosting.max_tree_rows
        num_rows = preparation.encoding.rows
        num_positives = preparation.encoding.positives
        prepared = preparation.prepare_training_rows(
            train_df, RandomOrder(self.key, seed, "encoding")
        )
        prepared = prepared.select(self.key, self.label, FEATURES_COL)
        if max_rows is not None and num_rows > max_rows:
            # Round in favour of the minority class so that it stays in the sample.
            num_rows, num_positives = max_rows, (
                math.ceil if 2 * num_positives < num_rows else math.floor
            )(num_positives * max_rows / num_rows)
            prepared = stratified_sample(
                checkpoint(prepared),
                self.label,
                self.key,
                num_rows,
                num_positives,
                seed,
            )
        # MLlib samples split candidates per partition, so partitioning and row order must depend only on the data.
        ordered = prepared.repartition(
            _choose_partition_count(num_rows), self.key
        ).sortWithinPartitions(self.key)
        weight = balanced_class_weight(self.label, num_rows, num_positives).alias(
            "_weight"
        )
        return (
            checkpoint(
                ordered.select(
                    self.label,
                    array_to_vector(F.col(FEATURES_COL)).alias(FEATURES_COL),
                    weight,
                )
            ),
            num_rows,
        )


def _choose_partition_count(num_rows: int) -> int:
    """Scale the partition count with the square root of the row count, up to a million rows per partition.

    This balances per-task overhead against per-task work.
    """
    return math.ceil(max(math.sqrt(num_rows / 1_000), num_rows / 1_000_000))


class BoostedModel(Model):
    """Adds ``score``, the probability of class 1, and the 0/1 ``prediction``. Feature columns are returned imputed.

    Rows with missing or unseen values are never dropped.
    """

    def __init__(
        self,
        preparation: Preparation,
        trees: GBTClassificationModel,
        examples: DataFrame | None = None,
    ):
        super().__init__()
        self.preparation, self.trees = preparation, trees
        self._examples = examples

    @property
    def training_rows(self) -> int:
        return self.preparation.encoding.rows

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features_df = self.preparation.prepare_new_rows(dataset).withColumn(
            FEATURES_COL, array_to_vector(F.col(FEATURES_COL))
        )
        score = vector_to_array(F.col("_probability"))[1]
        scored = (
            self.trees.transform(features_df)
            .withColumn("score", score)
            .drop(FEATURES_COL, "_probability")
        )
        return scored.withColumn("prediction", (F.col("score") > THRESHOLD).cast("int"))

    def training_curve(self) -> DataFrame:
        """Return the class-weighted ``log_loss`` on the training rows after each ``iteration``."""
        if self._examples is None:
            raise ValueError("a loaded model no longer has its training rows")
        # Spark reports the deviance, which is twice the log loss.
        deviances = enumerate(self.trees.evaluateEachIteration(self._examples), start=1)
        losses = [
            {"iteration": iteration, "log_loss": deviance / 2}
            for iteration, deviance in deviances
        ]
        return create_literal_dataframe(
            self._examples.sparkSession,
            build_schema(iteration=INT, log_loss=DOUBLE),
            losses,
        )

    def save(self, path: str) -> None:
        """Save the complete model as a new version under ``path``."""
        spark = SparkSession.active()
        with Versions(spark, path).writing() as version_dir:
            run_concurrently(
                spark,
                lambda: self.preparation.save(spark, f"{version_dir}/preparation"),
                lambda: self.trees.save(f"{version_dir}/trees"),
            )

    @classmethod
    def load(cls, path: str) -> "BoostedModel":
        """Load the latest model version saved under ``path``."""
        spark = SparkSession.active()
        version = Versions(spark, path).newest()
        if version is None:
            raise FileNotFoundError(f"no saved model in {path}")
        preparation = Preparation.load(spark, f"{version.path}/preparation")
        return cls(preparation, GBTClassificationModel.load(f"{version.path}/trees"))
