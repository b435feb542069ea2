import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.ml.features import FeatureEncoding, one_hot_encode_long
from tablewright.ml.metrics import (
    estimated_roc_auc_report,
    classification_report,
    roc_auc_report,
)
from tablewright.ml.sampling import (
    with_class_weights,
    with_stratified_folds,
    with_stratified_split,
)
from tablewright.operators.ordering import AscendingOrder, RandomOrder
from tablewright.plans.churn.features import approx_roc_auc, stratified_split
from tablewright.plans.churn.features_sql import SCORE_ROC_AUC
from tests.support import NAN, pairwise_auc, collect_sorted_rows, run_sql

SCHEMA = "id long, label int, kind string, answer string, x double, flat double"


@pytest.fixture(scope="module")
def training(frame):
    return frame(
        SCHEMA,
        [
            (1, 1, "a", "No", 1.0, 0.1),
            (2, 0, "a", "Yes", 3.0, 0.1),
            (3, 1, "a", None, NAN, 0.1),
            (4, 0, "b", "No", None, None),
            (5, 1, "c", "No", None, None),
            (6, 0, None, "No", None, None),
        ],
    )


@pytest.fixture(scope="module")
def encoding(training):
    return FeatureEncoding.fit(training, ["kind", "answer"], ["x", "flat"], "label")


def test_target_encoding_uses_only_preceding_labels(training, encoding):
    assert collect_sorted_rows(
        encoding.encode_training_rows(training, AscendingOrder("id")).select(
            "id", *encoding.features()
        )
    ) == [
        (1, 0.5, 0.0, -1.0, 0.0),
        (2, 0.75, 1.0, 1.0, 0.0),
        (3, 0.5, None, None, 0.0),
        *((key, 0.5, 0.0, None, None) for key in (4, 5, 6)),
    ]


def test_new_rows_are_encoded_identically_after_save_and_load(
    spark, frame, encoding, tmp_path
):
    encoding.save(spark, str(tmp_path))
    df = frame(
        SCHEMA,
        [
            (1, 0, "a", "yes", 5.0, 9.0),
            (2, 0, "b", "Yes", NAN, None),
            (3, 0, "new", None, 2.0, 0.1),
        ],
    )
    for encoder in (encoding, FeatureEncoding.load(spark, str(tmp_path))):
        assert collect_sorted_rows(
            encoder.encode_new_rows(df).select(
                "id", *encoder.features(), encoder.unseen_values()
            )
        ) == [
            (1, 0.625, None, 3.0, 0.0, 1),
            (2, 0.5, 1.0, None, None, 0),
            (3, 0.5, None, 0.0, 0.0, 0),
        ]


def test_one_hot_encoding_returns_no_rows_without_binary_columns(training):
    result_df = one_hot_encode_long(training, ["kind"], keep=["id"])
    assert (
        result_df.columns == ["id", "column_name", "feature_name", "value"]
        and result_df.isEmpty()
    )


def test_stratified_split_holds_out_a_quarter_of_each_class(spark, awkward_folder):
    counts = Counter(
        row[1:] for row in collect_sorted_rows(stratified_split(spark, awkward_folder))
    )
    for label in (0, 1):
        assert (
            abs(
                counts[label, "holdout"]
                - (counts[label, "holdout"] + counts[label, "train"]) / 4
            )
            < 1
        )


def test_stratified_split_depends_on_seed_but_not_id_range_or_partitioning(spark):
    def get_holdout_ids(num_partitions: int, seed: int) -> list[int]:
        df = spark.range(4000, numPartitions=num_partitions).withColumn(
            "label", (F.col("id") < 1000).cast("int")
        )
        return [
            row[0]
            for row in collect_sorted_rows(
                with_stratified_split(df, "label", "id", seed).filter(
                    "split = 'holdout'"
                )
            )
        ]

    holdout_ids = get_holdout_ids(1, seed=1)
    assert holdout_ids == get_holdout_ids(7, seed=1)
    assert len(set(holdout_ids) & set(get_holdout_ids(1, seed=2))) == pytest.approx(
        250, abs=60
    )
    assert all(
        95 < size < 155 for size in Counter(key // 500 for key in holdout_ids).values()
    )


def test_shuffled_folds_are_balanced_within_each_class(spark):
    df = spark.range(107).withColumn("label", (F.col("id") < 3).cast("int"))
    fold_sizes = Counter(
        row[1:]
        for row in collect_sorted_rows(
            with_stratified_folds(df, "label", RandomOrder("id", 1))
        )
    )
    assert sorted(fold_sizes[0, fold] for fold in range(5)) == [20, 21, 21, 21, 21]
    assert sorted(fold_sizes[1, fold] for fold in range(5)) == [0, 0, 1, 1, 1]


@pytest.mark.parametrize(
    ("labels", "weights"),
    [([0, 0, 0, 1], [1, 1, 1, 3]), ([1, 1], [1, 1]), ([0], [1]), ([], [])],
)
def test_class_weights(frame, labels, weights):
    assert collect_sorted_rows(
        with_class_weights(frame("label int", zip(labels)), "label")
    ) == list(zip(labels, weights))


def test_classification_metrics_and_roc_auc_match_known_values(frame):
    df = frame(
        "label int, said int, score double",
        zip([1, 1, 0, 0, 0], [1, 0, 0, 0, 1], [0.9, 0.4, 0.1, 0.4, 0.6]),
    )
    [metrics] = collect_sorted_rows(
        classification_report(df, "label", {"rule": F.col("said")})
    )
    assert metrics == ("rule", 1, 1, 1, 2, 0.5, pytest.approx(7 / 12))
    assert collect_sorted_rows(roc_auc_report(df, ["score"], "label")) == [
        ("score", 2, 3, 0.75)
    ]


def test_metrics_handle_single_class_and_missing_scores(frame):
    df = frame("label int, score double, none double", [(0, 0.5, NAN), (0, 0.7, None)])
    assert collect_sorted_rows(
        classification_report(df, "label", {"never": F.lit(0)})
    ) == [("never", 0, 0, 0, 2, 0.0, None)]
    for report_fn in (roc_auc_report, estimated_roc_auc_report):
        assert collect_sorted_rows(report_fn(df, ["none", "score"], "label")) == [
            ("none", 0, 0, None),
            ("score", 0, 2, None),
        ]


def test_exact_and_approx_auc_match_pairwise_reference(frame):
    rng = random.Random(4)
    labels = [int(rng.random() < 0.03) for _ in range(4000)]
    scores = {
        "crowded": [
            1e300 if rng.random() < 0.01 else 1 + rng.gauss(label, 1) * 1e-9
            for label in labels
        ],
        "tied": [
            rng.random() * 1e-6 if label or rng.random() < 0.001 else 0.0
            for label in labels
        ],
    }
    df = frame("label int, crowded double, tied double", zip(labels, *scores.values()))
    for report_fn, tolerance in (
        (roc_auc_report, 1e-12),
        (estimated_roc_auc_report, 0.005),
    ):
        auc_by_column = {
            name: auc
            for name, _, _, auc in collect_sorted_rows(
                report_fn(df, list(scores), "label")
            )
        }
        assert auc_by_column == pytest.approx(
            {name: pairwise_auc(labels, values) for name, values in scores.items()},
            abs=tolerance,
        )


def test_approx_auc_of_charges_matches_sql_reference(spark, awkward_folder):
    exact_rows = collect_sorted_rows(run_sql(awkward_folder, SCORE_ROC_AUC))
    expected = [(*counts, pytest.approx(auc, abs=0.005)) for *counts, auc in exact_rows]
    assert collect_sorted_rows(approx_roc_auc(spark, awkward_folder)) == expected
