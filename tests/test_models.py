"""Tests for model quality on holdout rows of the sample tables, and for model behavior on synthetic data."""

import inspect
import logging
import math
import random
from collections import Counter
from itertools import pairwise
from statistics import mean

import pytest
from pyspark.ml.classification import GBTClassifier

from tablewright.ml.classifier import BoostedClassifier, BoostedModel, Boosting
from tablewright.ml.features import FeatureEncoding
from tablewright.ml.preparation import FEATURES_COL, Preparation
from tablewright.ml.validation import (
    cross_validate,
    fit_and_predict_holdout,
    prepare_holdout_split,
)
from tablewright.operators.imputation import fill_missing
from tablewright.operators.ordering import AscendingOrder
from tablewright.plans.churn import model as churn
from tablewright.plans.churn.cleaning_sql import (
    CLEAN_SOURCE_CUSTOMERS,
    CLEAN_STORED_CUSTOMERS,
)
from tablewright.plans.churn.dataset_sql import CHURN_DATASET
from tablewright.plans.churn.features_sql import STRATIFIED_FOLDS
from tablewright.plans.projects.dataset import project_closure_model
from tablewright.plans.projects.dataset_sql import PROJECT_DATASET
from tablewright.runtime import run_concurrently
from tests.support import NAN, pairwise_auc, collect_sorted_rows, run_sql

FAST_BOOSTING = Boosting(rounds=10, depth=3)
SCHEMA = "key long, label int, name string, answer string, none string, x double"
QUERIES = [
    churn.churn_holdout_predictions,
    churn.churn_cross_validation,
    churn.churn_training_curve,
    churn.churn_saved_model_scoring,
    churn.churn_model_build,
    churn.churn_sources_to_scores,
    project_closure_model,
]


def f1_score(pairs: list[tuple[int, int]]) -> float:
    return 2 * pairs.count((1, 1)) / sum(map(sum, pairs))


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    actions = (
        lambda query=query: collect_sorted_rows(
            query(spark, sample_folder, FAST_BOOSTING)
        )
        for query in QUERIES
    )
    return dict(zip(QUERIES, run_concurrently(spark, *actions)))


@pytest.fixture(scope="module")
def planted(frame):
    """Synthetic data where ``answer`` matches the label 90% of the time. ``name`` is unique, so it can only overfit."""
    rng = random.Random(5)
    labels = [int(rng.random() < 0.3) for _ in range(800)]
    answers = ["Yes" if label != (rng.random() < 0.1) else "No" for label in labels]
    noise = [rng.choice([None, NAN, rng.random()]) for _ in labels]
    return frame(
        SCHEMA,
        [
            (key, labels[key], str(key), answers[key], None, noise[key])
            for key in range(800)
        ],
    )


@pytest.fixture(scope="module")
def classifier():
    return BoostedClassifier(
        ["name", "answer", "none"], ["x"], "label", "key", Boosting(rounds=2, depth=2)
    )


@pytest.mark.parametrize(
    ("query", "labels_sql", "least_auc"),
    [
        (churn.churn_holdout_predictions, "SELECT id, target FROM users_churn", 0.75),
        (
            churn.churn_sources_to_scores,
            f"SELECT customer_id, target FROM ({CLEAN_SOURCE_CUSTOMERS})",
            0.72,
        ),
        (
            project_closure_model,
            f"SELECT project_id_alt, target FROM ({PROJECT_DATASET})",
            0.75,
        ),
    ],
    ids=["stored", "sources", "projects"],
)
def test_holdout_scores(results, sample_folder, query, labels_sql, least_auc):
    rows = results[query]
    assert [row[:2] for row in rows] == collect_sorted_rows(
        run_sql(sample_folder, labels_sql)
    )
    assert all(
        0 <= score <= 1 and prediction == (score > 0.5)
        for *_, score, prediction in rows
    )
    labels, scores = zip(
        *((label, score) for _, label, split, score, _ in rows if split == "holdout")
    )
    assert all(
        abs(labels.count(label) - size / 4) < 1
        for label, size in Counter(row[1] for row in rows).items()
    )
    assert pairwise_auc(labels, scores) >= least_auc


def test_churn_holdout_f1_meets_threshold(results):
    rows = results[churn.churn_holdout_predictions]
    assert (
        f1_score(
            [
                (label, prediction)
                for _, label, split, _, prediction in rows
                if split == "holdout"
            ]
        )
        >= 0.5
    )


@pytest.mark.parametrize(
    "function",
    [
        *QUERIES,
        churn.build_churn_model,
        churn.fit_churn_model,
        churn.train_from_sources,
        BoostedClassifier,
    ],
)
def test_boosting_defaults_to_1000_rounds_without_sampling(function):
    default = inspect.signature(function).parameters["boosting"].default
    assert (default.rounds, default.max_tree_rows) == (1000, None)


def test_cross_validation_on_stored_dataset(results, sample_folder):
    folds = results[churn.churn_cross_validation]
    fold_sizes_sql = (
        f"SELECT fold, count(*), sum(target) FROM ({STRATIFIED_FOLDS}) GROUP BY fold"
    )
    assert [row[:3] for row in folds] == collect_sorted_rows(
        run_sql(sample_folder, fold_sizes_sql)
    )
    mean_f1, mean_auc = (
        round(mean(row[column] for row in folds), 2) for column in (3, 4)
    )
    assert {row[5:] for row in folds} == {(mean_f1, mean_auc)}
    assert mean_f1 >= 0.5 and mean_auc >= 0.75


def test_training_loss_decreases(results):
    iterations, losses = zip(*results[churn.churn_training_curve])
    assert iterations == tuple(range(1, FAST_BOOSTING.rounds + 1))
    assert all(
        previous > current > 0 for previous, current in pairwise([math.log(2), *losses])
    )
    assert losses[-1] < 0.6


def test_saved_model_scores_all_current_customers(results, sample_folder):
    customers, labels, scores, _ = zip(*results[churn.churn_saved_model_scoring])
    expected = run_sql(
        sample_folder, f"SELECT customer_id, target FROM ({CHURN_DATASET})"
    )
    assert list(zip(customers, labels)) == collect_sorted_rows(expected)
    assert pairwise_auc(labels, scores) >= 0.7


def test_model_build_metrics_meet_thresholds(results, sample_folder):
    [(clean_rows, holdout_rows, holdout_f1, label_auc, cv_f1, cv_auc)] = results[
        churn.churn_model_build
    ]
    assert clean_rows == run_sql(sample_folder, CLEAN_STORED_CUSTOMERS).num_rows
    assert abs(holdout_rows - clean_rows / 4) < 2
    assert min(holdout_f1, cv_f1) >= 0.5 and label_auc >= 0.67 and cv_auc >= 0.75


def test_holdout_rows_do_not_leak_into_training(classifier, planted):
    model, predictions = fit_and_predict_holdout(classifier, planted)
    training_keys = [
        key
        for key, _, split, *_ in collect_sorted_rows(predictions)
        if split == "train"
    ]
    assert collect_sorted_rows(
        prepare_holdout_split(classifier, planted)
        .filter("split = 'train'")
        .select("key")
    ) == list(zip(training_keys))

    train_only_model = classifier.fit(planted.filter(f"key IN {tuple(training_keys)}"))
    expected = collect_sorted_rows(
        train_only_model.transform(planted.drop("label")).select("key", "score")
    )
    assert model.training_rows == len(training_keys)
    assert dict(
        collect_sorted_rows(predictions.select("key", "score"))
    ) == pytest.approx(dict(expected))


def test_loaded_model_matches_original_including_missing_and_unseen_values(
    frame, classifier, planted, tmp_path
):
    model = classifier.fit(planted)
    model.save(str(tmp_path))
    unseen_rows = [
        (-1, None, None, None, None, None),
        (-2, None, "new", "maybe", "some", NAN),
    ]
    df = planted.union(frame(SCHEMA, unseen_rows))
    scores = dict(collect_sorted_rows(model.transform(df).select("key", "score")))
    assert scores == dict(
        collect_sorted_rows(
            BoostedModel.load(str(tmp_path)).transform(df).select("key", "score")
        )
    )
    assert 0 < scores[-1] == scores[-2] < 0.5
    with pytest.raises(FileNotFoundError):
        BoostedModel.load(str(tmp_path / "absent"))


def test_cross_validation_does_not_overfit_unique_names_and_reports_timings(
    classifier, planted, caplog
):
    with caplog.at_level(logging.INFO, "tablewright"):
        result = cross_validate(classifier, planted, AscendingOrder("key"), folds=2)
    assert min(result.means()) > 0.8
    assert (
        result.fit_seconds > 0
        and result.score_seconds > 0
        and "mean fitting time" in caplog.text
    )


def test_folds_train_sequentially_when_they_exceed_cache_capacity(
    classifier, planted, monkeypatch
):
    original_fit, events = GBTClassifier.fit, []

    def tracked_fit(estimator, dataset):
        events.append("start")
        model = original_fit(estimator, dataset)
        events.append("end")
        return model

    monkeypatch.setattr(GBTClassifier, "fit", tracked_fit)
    monkeypatch.setattr(
        "tablewright.runtime.cache_capacity", lambda spark: 1_000, raising=False
    )
    assert (
        min(cross_validate(classifier, planted, AscendingOrder("key"), folds=3).means())
        > 0.8
    )
    assert events == ["start", "end"] * 3


def test_binary_text_columns_are_excluded_from_training_shuffle(planted):
    prepared_df = Preparation.fit(
        planted, ["name", "answer"], ["x"], "label"
    ).prepare_training_rows(planted, AscendingOrder("key"))
    plan_node = prepared_df.select(FEATURES_COL)._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() != "RepartitionByExpression":
        plan_node = plan_node.children().head()
    assert {"name", "answer"}.intersection(plan_node.schema().fieldNames()) == {"name"}


def test_training_features_match_encoding_of_imputed_rows(planted):
    df = planted.selectExpr(
        "*",
        "if(key % 9 = 0, NULL, answer) AS gappy",
        "nullif(string(key % 7), '0') AS day",
    )
    text_cols = ["gappy", "day", "none"]
    order = AscendingOrder("key")
    prepared_df = Preparation.fit(df, text_cols, ["x"], "label").prepare_training_rows(
        df, order
    )
    imputed_df = fill_missing(df, [*text_cols, "x"])
    encoding = FeatureEncoding.fit(imputed_df, text_cols, ["x"], "label")
    expected = collect_sorted_rows(
        encoding.encode_training_rows(imputed_df, order).select(
            "key", *encoding.features()
        )
    )
    assert collect_sorted_rows(prepared_df.select("key", FEATURES_COL)) == [
        (key, pytest.approx(features)) for key, *features in expected
    ]


@pytest.mark.parametrize(
    ("max_bins", "is_found"), [(Boosting.max_bins, True), (2, False)]
)
def test_learns_signal_in_extreme_percentiles_given_enough_bins(
    spark, max_bins, is_found
):
    df = spark.range(20_000).selectExpr(
        "id", "int(id < 200 OR id >= 19800) AS label", "sqrt(id) AS x"
    )
    model = BoostedClassifier(
        [], ["x"], "label", "id", Boosting(rounds=2, depth=2, max_bins=max_bins)
    ).fit(df)
    assert (
        f1_score(collect_sorted_rows(model.transform(df).select("label", "prediction")))
        > 0.9
    ) == is_found


def test_scores_are_independent_of_partitioning(spark):
    def fit_and_score(num_partitions: int) -> dict:
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        df = session.range(0, 30_000, 1, num_partitions).selectExpr(
            "id", "hash(id) / 1e9 AS x", "string(id % 9) AS kind"
        )
        df = df.selectExpr("*", "int(x + hash(id, 1) / 1e9 + id % 9 / 9 > 1) AS label")
        # With this few bins, MLlib computes split candidates from a sample of the rows.
        model = BoostedClassifier(
            ["kind"], ["x"], "label", "id", Boosting(rounds=2, depth=3, max_bins=32)
        ).fit(df)
        return dict(collect_sorted_rows(model.transform(df).select("id", "score")))

    assert fit_and_score(3) == pytest.approx(fit_and_score(11), abs=1e-9)


def test_max_tree_rows_trains_on_stratified_sample(planted):
    classifier = BoostedClassifier(
        ["answer"],
        ["x"],
        "label",
        "key",
        Boosting(rounds=2, depth=2, max_tree_rows=200),
    )
    model = classifier.fit(planted)
    positive_count = planted.filter("label = 1").count()
    sample_counts = Counter(
        label for [label] in collect_sorted_rows(model._examples.select("label"))
    )
    assert (
        sample_counts.total() == 200 and abs(sample_counts[1] - positive_count / 4) < 1
    )
    scored_rows = collect_sorted_rows(
        model.transform(planted).select("label", "prediction")
    )
    assert (
        len(scored_rows) == model.training_rows == 800 and f1_score(scored_rows) > 0.75
    )


@pytest.mark.parametrize(("text", "numeric"), [(["name"], []), ([], ["x"])])
def test_fit_supports_single_feature_type_and_single_class(planted, text, numeric):
    model = BoostedClassifier(text, numeric, "label", "key", Boosting(rounds=1)).fit(
        planted.filter("label = 1")
    )
    assert collect_sorted_rows(
        model.transform(planted).select("prediction").distinct()
    ) == [(1,)]


def test_fit_raises_on_empty_input(classifier, planted):
    with pytest.raises(ValueError, match="no rows"):
        classifier.fit(planted.filter("key < 0"))
