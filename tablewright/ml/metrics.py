"""Binary classification metrics for predictions and scores. Class 1 is the positive class."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import numeric_array_literal
from tablewright.functions.missing import nan_to_null
from tablewright.operators.binning import approx_split_points, with_bucket_index
from tablewright.operators.ordering import (
    AscendingOrder,
    RunningTotalSpec,
    with_running_totals,
)
from tablewright.operators.reshape import (
    aggregate_per_column,
    to_struct_array,
    unpivot_columns,
)
from tablewright.runtime import checkpoint


def classification_metrics(label: str, prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for 0/1 predictions: confusion counts, F1 of class 1 and balanced accuracy.

    Balanced accuracy, ``label_auc``, equals the ROC AUC of hard predictions. It is null if a class is absent.
    """
    counts = _confusion_counts(label, prediction)
    return counts | _metrics_from_confusion_counts(**counts)


def classification_report(
    df: DataFrame, label: str, predictors: Mapping[str, Column]
) -> DataFrame:
    """Return one row of ``classification_metrics`` for each named 0/1 ``predictor``, computed in a single scan."""
    counts = aggregate_per_column(
        df, list(predictors), lambda name: _confusion_counts(label, predictors[name])
    )
    metrics = _metrics_from_confusion_counts(
        counts["tp"], counts["fp"], counts["fn"], counts["tn"]
    )
    return counts.withColumns(metrics).withColumnRenamed("column_name", "predictor")


def roc_auc_by_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, label: str
) -> DataFrame:
    """Return the exact ROC AUC of each group, with its ``positives`` and ``negatives`` counts.

    Tied pairs count as one half. Rows without a score are excluded. The AUC is null if a class is absent.
    """
    scored_df = nan_to_null(df.select(*group_cols, score_col, label)).filter(
        F.col(score_col).isNotNull()
    )
    class_counts = checkpoint(
        _count_classes(scored_df, [*group_cols, score_col], label)
    )
    negatives_spec = RunningTotalSpec("negatives", F.col("negatives"), group_cols)
    return _aggregate_roc_auc(
        with_running_totals(class_counts, AscendingOrder(score_col), [negatives_spec]),
        group_cols,
        negatives_spec.before,
    )


def roc_auc_report(df: DataFrame, scores: Sequence[str], label: str) -> DataFrame:
    """Return one row per ``score_column`` with its exact ROC AUC."""
    return _summarize_by_score_column(
        roc_auc_by_group(
            unpivot_columns(df, scores, keep=[label]), ["column_name"], "value", label
        ),
        scores,
    )


def estimated_roc_auc_report(
    df: DataFrame, scores: Sequence[str], label: str, max_error: float = 0.005
) -> DataFrame:
    """Approximate ``roc_auc_report`` to within ``max_error``, without shuffling the scores.

    Scores are binned at approximate quantiles, and each quantile value gets its own bin so that heavy ties
    stay exact. Only pairs inside a bin between two quantiles can be miscounted, each by one half. Such a bin holds
    at most ``max_error`` of all rows, hence at most twice that fraction of the majority class.
    """
    scores_df = nan_to_null(
        df.select(label, *(F.col(name).cast("double") for name in scores))
    )
    bin_structs = []
    for name, split_points in zip(
        scores, approx_split_points(scores_df, scores, math.ceil(2 / max_error))
    ):
        scores_df = with_bucket_index(
            scores_df, F.zeroifnull(name), split_points, f"_{name}_range"
        )
        bucket_index = F.col(f"_{name}_range")
        is_above_split = (
            F.col(name)
            != numeric_array_literal([-math.inf, *split_points])[bucket_index]
        )
        bin_structs.append(
            {
                "column_name": F.lit(name),
                "level": 2 * bucket_index + is_above_split.cast("int"),
            }
        )
    binned_df = scores_df.select(label, F.inline(to_struct_array(bin_structs))).filter(
        F.col("level").isNotNull()
    )
    preceding_window = (
        Window.partitionBy("column_name")
        .orderBy("level")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    class_counts = _count_classes(binned_df, ["column_name", "level"], label)
    ranked_df = class_counts.withColumn(
        "negatives_below",
        F.coalesce(F.sum("negatives").over(preceding_window), F.lit(0)),
    )
    return _summarize_by_score_column(
        _aggregate_roc_auc(ranked_df, ["column_name"], "negatives_below"), scores
    )


def _confusion_counts(label: str, prediction: Column) -> dict[str, Column]:
    outcome = 2 * F.col(label) + prediction
    return {
        name: F.count_if(outcome == code)
        for name, code in (("tp", 3), ("fp", 1), ("fn", 2), ("tn", 0))
    }


def _metrics_from_confusion_counts(
    tp: Column, fp: Column, fn: Column, tn: Column
) -> dict[str, Column]:
    return {
        "f1": F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0)),
        "label_auc": (F.try_divide(tp, tp + fn) + F.try_divide(tn, tn + fp)) / 2,
    }


def _count_classes(df: DataFrame, group_cols: Sequence[str], label: str) -> DataFrame:
    positives = F.count_if(F.col(label) == 1)
    negatives = F.count_if(F.col(label) == 0)
    return df.groupBy(*group_cols).agg(
        positives.alias("positives"), negatives.alias("negatives")
    )


def _aggregate_roc_auc(
    ranked_df: DataFrame, group_cols: Sequence[str], negatives_below_col: str
) -> DataFrame:
    # Count pairs as doubles: the pair count overflows a long at a few billion rows.
    u_statistic = F.sum(
        F.col("positives") * (F.col(negatives_below_col) + F.col("negatives") / 2)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    auc = F.try_divide(u_statistic, positives.cast("double") * negatives)
    return ranked_df.groupBy(*group_cols).agg(
        positives.alias("positives"), negatives.alias("negatives"), auc.alias("roc_auc")
    )


def _summarize_by_score_column(auc_df: DataFrame, scores: Sequence[str]) -> DataFrame:
    def build_aggregates(name: str) -> dict[str, Column]:
        def get_metric(metric: str) -> Column:
            return F.max(F.when(F.col("column_name") == name, F.col(metric)))

        return {
            **{
                count_col: F.zeroifnull(get_metric(count_col))
                for count_col in ("positives", "negatives")
            },
            "roc_auc": get_metric("roc_auc"),
        }

    return aggregate_per_column(auc_df, scores, build_aggregates).withColumnRenamed(
        "column_name", "score_column"
    )
