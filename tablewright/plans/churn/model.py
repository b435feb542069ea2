"""Training, evaluation and scoring for the customer churn model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import double
from tablewright.ml.classifier import BoostedClassifier, BoostedModel, Boosting
from tablewright.ml.metrics import classification_metrics
from tablewright.ml.sampling import HOLDOUT, TRAIN
from tablewright.ml.validation import (
    cross_validate,
    fit_and_predict_holdout,
    prepare_holdout_split,
)
from tablewright.operators.ordering import AscendingOrder, RandomOrder
from tablewright.plans.churn.cleaning import load_clean_churn, refresh_churn
from tablewright.plans.churn.dataset import (
    build_current_customers,
    label_customers,
    read_sources,
)
from tablewright.plans.runs import Run, RunOptions
from tablewright.runtime import checkpoint, run_concurrently, create_scratch_folder
from tablewright.schemas import (
    CHARGES,
    CLEAN_USERS_CHURN,
    CUSTOMER_ID,
    TARGET,
    TEXT_FEATURES,
    USERS_CHURN,
    Table,
)
from tablewright.sources import Folder, Store, open_store, read_table


def build_churn_classifier(boosting: Boosting, key: str = "id") -> BoostedClassifier:
    """Build a classifier on the categorical and charge features. ``end_date`` is excluded to avoid target leakage."""
    return BoostedClassifier(TEXT_FEATURES, CHARGES, TARGET, key, boosting)


def build_churn_model(
    source: Store,
    model_path: str,
    boosting: Boosting = Boosting(),
    table: Table = CLEAN_USERS_CHURN,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Evaluate on a holdout set, cross-validate on the training set, and save a model refitted on all rows.

    Returns the metrics as a single row.
    """
    with Run(source.spark, "build_churn_model", options) as run:
        classifier = build_churn_classifier(boosting, CUSTOMER_ID)
        split_df = prepare_holdout_split(classifier, source.read(table))
        train_df, holdout_df = (
            split_df.filter(F.col("split") == split) for split in (TRAIN, HOLDOUT)
        )

        def evaluate_holdout() -> DataFrame:
            metrics = classification_metrics(TARGET, F.col("prediction"))
            selected_metrics = {
                "rows": F.count("*"),
                "f1": metrics["f1"],
                "label_auc": metrics["label_auc"],
            }
            scored = classifier.fit(train_df).transform(holdout_df)
            return checkpoint(
                scored.agg(
                    *(
                        metric.alias(f"holdout_{name}")
                        for name, metric in selected_metrics.items()
                    )
                )
            )

        holdout_metrics, (cv_f1, cv_auc), model = run_concurrently(
            run.spark,
            evaluate_holdout,
            lambda: cross_validate(
                classifier, train_df, RandomOrder(CUSTOMER_ID, boosting.seed, "folds")
            ).means(),
            lambda: classifier.fit(split_df),
        )
        model.save(model_path)
    clean_rows = F.lit(model.training_rows).cast("long").alias("clean_rows")
    return holdout_metrics.select(
        clean_rows, "*", double(cv_f1).alias("cv_f1"), double(cv_auc).alias("cv_auc")
    )


def fit_churn_model(
    source: Store,
    model_path: str,
    boosting: Boosting = Boosting(),
    table: Table = USERS_CHURN,
) -> BoostedModel:
    """Fit on all rows of a table and save the model, without evaluating it."""
    model = build_churn_classifier(boosting).fit(source.read(table))
    model.save(model_path)
    return model


def score_customers(source: Store, model_path: str) -> DataFrame:
    """Apply the saved model and return the label, score and prediction for each customer in the sources."""
    customers = label_customers(build_current_customers(read_sources(source)))
    return (
        BoostedModel.load(model_path)
        .transform(customers)
        .select(CUSTOMER_ID, TARGET, "score", "prediction")
    )


def train_from_sources(
    source: Store,
    destination: Store,
    model_path: str,
    boosting: Boosting = Boosting(),
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Refresh both churn tables, fit on the cleaned table's training split, save the model and score all cleaned rows."""
    with Run(source.spark, "train_from_sources", options):
        customers = refresh_churn(source, destination, options)
        model, predictions = fit_and_predict_holdout(
            build_churn_classifier(boosting, CUSTOMER_ID), customers
        )
        model.save(model_path)
    return predictions


def churn_holdout_predictions(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Score every stored customer with a model trained without the 25% holdout set."""
    return fit_and_predict_holdout(
        build_churn_classifier(boosting), read_table(spark, folder, USERS_CHURN)
    )[1]


def churn_cross_validation(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return per-fold and mean F1 and ROC AUC from stratified five-fold cross-validation on the stored dataset."""
    result = cross_validate(
        build_churn_classifier(boosting),
        read_table(spark, folder, USERS_CHURN),
        AscendingOrder("id"),
    )
    mean_f1, mean_roc_auc = result.means()
    return result.folds.withColumns(
        {"mean_f1": double(mean_f1), "mean_roc_auc": double(mean_roc_auc)}
    )


def churn_training_curve(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Return the training log loss on the stored dataset after each boosting iteration."""
    return (
        build_churn_classifier(boosting)
        .fit(read_table(spark, folder, USERS_CHURN))
        .training_curve()
    )


def churn_saved_model_scoring(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Fit a model on the stored dataset, save and reload it, then score the current customers."""
    store = open_store(spark, folder)
    model_path = create_scratch_folder(spark)
    fit_churn_model(store, model_path, boosting)
    return score_customers(store, model_path)


def churn_model_build(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Clean the stored dataset and build a model in scratch storage, returning its evaluation metrics."""
    warehouse = Folder.scratch(spark)
    options = RunOptions.scratch(spark)
    load_clean_churn(open_store(spark, folder), warehouse, options=options)
    return build_churn_model(
        warehouse, create_scratch_folder(spark), boosting, options=options
    )


def churn_sources_to_scores(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Run the end-to-end pipeline from the raw sources in scratch storage and return scores for the cleaned rows."""
    source = open_store(spark, folder)
    warehouse = Folder.scratch(spark)
    return train_from_sources(
        source,
        warehouse,
        create_scratch_folder(spark),
        boosting,
        RunOptions.scratch(spark),
    )
