"""Data profiling for the stored churn dataset: summary statistics, histograms and value counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import distributions
from tablewright.operators.ordering import take_first_rows
from tablewright.operators.profiling import (
    infer_feature_roles,
    type_counts,
    value_counts,
)
from tablewright.plans.runs import Run, RunOptions
from tablewright.runtime import run_concurrently, create_scratch_folder
from tablewright.schemas import (
    CHARGES,
    CONTRACT_DATES,
    CUSTOMER_ID,
    TARGET,
    TEXT_FEATURES,
    USERS_CHURN,
    Table,
)
from tablewright.sources import Store, open_store, read_table

NUMERIC_FEATURES = (*CHARGES, "senior_citizen")
CHARTED_CATEGORIES = ("type", "payment_method", "internet_service", "gender")


def write_churn_profile(
    source: Store,
    report_folder: str,
    table: Table = USERS_CHURN,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Write five Parquet reports to a new ``report_folder`` and return the column roles report."""
    with Run(source.spark, "write_churn_profile", options) as run:
        features = source.read(table).drop(CUSTOMER_ID, TARGET)
        roles = infer_feature_roles(features)
        report_builders = {
            "roles": lambda: roles,
            "numeric_summaries": lambda: distributions.describe_numeric(
                features, CHARGES
            ),
            "date_summaries": lambda: distributions.describe_dates(
                features, ["begin_date"]
            ),
            "histograms": lambda: distributions.compute_histograms(
                features, NUMERIC_FEATURES
            ),
            "value_counts": lambda: value_counts(features, CHARTED_CATEGORIES),
        }

        def write_report(name: str) -> None:
            report_builders[name]().write.parquet(f"{report_folder}/{name}")

        run_concurrently(
            run.spark, *(partial(write_report, name) for name in report_builders)
        )
    return run.spark.read.schema(roles.schema).parquet(f"{report_folder}/roles")


def churn_feature_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Write a full profile to a scratch folder and return each feature's kind, cardinality and role."""
    return write_churn_profile(open_store(spark, folder), create_scratch_folder(spark))


def type_and_cardinality_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count features by data type and categorical features by cardinality."""
    features = read_table(spark, folder, USERS_CHURN).drop(CUSTOMER_ID, TARGET)
    by_type = type_counts(features).select(F.lit("type"), "*")
    cardinality = F.col("distinct_values").cast("string")
    by_cardinality = (
        infer_feature_roles(features.select(*TEXT_FEATURES))
        .groupBy(F.lit("cardinality"), cardinality)
        .count()
    )
    return by_type.union(by_cardinality).toDF("counted_by", "value", "column_count")


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, dispersion and exact quartiles of the numeric features."""
    return distributions.describe_numeric(
        read_table(spark, folder, USERS_CHURN), NUMERIC_FEATURES
    )


def describe_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, range and exact quartiles of contract start and end dates."""
    return distributions.describe_dates(
        read_table(spark, folder, USERS_CHURN), CONTRACT_DATES
    )


def numeric_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per equal-width bin of each numeric feature."""
    return distributions.compute_histograms(
        read_table(spark, folder, USERS_CHURN), NUMERIC_FEATURES
    )


def category_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per value of each categorical feature."""
    return value_counts(read_table(spark, folder, USERS_CHURN), TEXT_FEATURES)


def preview_first_rows(spark: SparkSession, folder: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` customers ordered by id."""
    return take_first_rows(read_table(spark, folder, USERS_CHURN), "id", count)
