"""Holdout evaluation and cross-validation for classifiers."""

import logging
import time
from dataclasses import dataclass
from functools import partial
from statistics import mean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.classifier import BoostedClassifier, BoostedModel
from tablewright.ml.metrics import classification_metrics, roc_auc_by_group
from tablewright.ml.sampling import TRAIN, with_stratified_folds, with_stratified_split
from tablewright.operators.ordering import Order
from tablewright.operators.reshape import union_all
from tablewright.runtime import checkpoint, run_concurrently, materialize

log = logging.getLogger(__name__)


def prepare_holdout_split(classifier: BoostedClassifier, df: DataFrame) -> DataFrame:
    """Materialize the classifier's input columns with a stratified ``split`` column, using the classifier's seed."""
    input_df = df.select(*classifier.input_columns)
    return materialize(
        with_stratified_split(
            input_df, classifier.label, classifier.key, classifier.boosting.seed
        )
    )


def fit_and_predict_holdout(
    classifier: BoostedClassifier, df: DataFrame
) -> tuple[BoostedModel, DataFrame]:
    """Fit on a stratified 75% training split; return the model and every row's split, score and prediction."""
    split_df = prepare_holdout_split(classifier, df)
    model = classifier.fit(split_df.filter(F.col("split") == TRAIN))
    return model, model.transform(split_df).select(
        classifier.key, classifier.label, "split", "score", "prediction"
    )


@dataclass(frozen=True)
class CrossValidationResult:
    """Per-fold metrics, and the mean fitting and scoring time per fold in seconds.

    ``folds`` has the columns ``fold``, ``row_count``, ``positives``, ``f1`` and ``roc_auc``.
    """

    folds: DataFrame
    fit_seconds: float
    score_seconds: float

    def means(self, decimals: int = 2) -> tuple[float | None, float | None]:
        """Return the mean F1 and mean ROC AUC across folds."""
        return tuple(
            self.folds.agg(
                *(F.round(F.avg(name), decimals) for name in ("f1", "roc_auc"))
            ).first()
        )


def cross_validate(
    classifier: BoostedClassifier, df: DataFrame, order: Order, folds: int = 5
) -> CrossValidationResult:
    """Run stratified k-fold cross-validation, refitting the whole classifier for each fold.

    Folds are trained concurrently, as many as fit in the executors' cache: boosting is a long sequence of short jobs,
    so a single fit underutilizes the cluster.
    """
    label = classifier.label
    folds_df = materialize(
        with_stratified_folds(df.select(*classifier.input_columns), label, order, folds)
    )

    def evaluate_fold(fold: int) -> tuple[DataFrame, float, float]:
        fit_start = time.perf_counter()
        model = classifier.fit(folds_df.filter(F.col("fold") != fold))
        fit_end = time.perf_counter()
        scored_df = model.transform(folds_df.filter(F.col("fold") == fold)).select(
            "fold", label, "score", "prediction"
        )
        return checkpoint(scored_df), fit_end - fit_start, time.perf_counter() - fit_end

    scored_folds, *timings = zip(
        *run_concurrently(
            df.sparkSession, *(partial(evaluate_fold, fold) for fold in range(folds))
        )
    )
    fit_seconds, score_seconds = map(mean, timings)
    log.info(
        "%d folds: mean fitting time %.2f s, mean scoring time %.2f s",
        folds,
        fit_seconds,
        score_seconds,
    )

    scored_df = union_all(scored_folds)
    f1 = classification_metrics(label, F.col("prediction"))["f1"]
    f1_df = scored_df.groupBy("fold").agg(
        F.count("*").alias("row_count"), f1.alias("f1")
    )
    metrics_df = f1_df.join(
        roc_auc_by_group(scored_df, ["fold"], "score", label), "fold"
    )
    fold_metrics = checkpoint(
        metrics_df.select("fold", "row_count", "positives", "f1", "roc_auc")
    )
    return CrossValidationResult(fold_metrics, fit_seconds, score_seconds)
