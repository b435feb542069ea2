"""Individual cleaning steps and data quality reports for the stored churn dataset."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import duplicates, imputation, outliers
from tablewright.operators.cleaning import clean
from tablewright.operators.keys import key_uniqueness_report
from tablewright.operators.ordering import with_row_number
from tablewright.operators.profiling import missing_counts
from tablewright.operators.reshape import union_all
from tablewright.schemas import (
    CHARGES,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_ID,
    CUSTOMER_IDS,
    TARGET,
    USERS_CHURN,
)
from tablewright.sources import read_table


def duplicate_customers_sorted(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers duplicated on all non-id columns, numbered so that duplicates are adjacent."""
    duplicates_df = duplicates.duplicate_rows(
        read_table(spark, folder, USERS_CHURN), CUSTOMER_IDS
    )
    return with_row_number(
        duplicates_df.select("group_size", *USERS_CHURN.columns),
        [*CUSTOMER_ATTRIBUTES, "id"],
    )


def drop_all_duplicates(
    spark: SparkSession, folder: str, ignore: Sequence[str] = CUSTOMER_IDS
) -> DataFrame:
    """Drop every row of each duplicate group, comparing all columns except those in ``ignore``."""
    return duplicates.drop_all_duplicates(
        read_table(spark, folder, USERS_CHURN), ignore
    )


def imputation_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report the columns that need imputation, with the mean, median or mode of each."""
    return imputation.imputation_report(read_table(spark, folder, USERS_CHURN))


def fill_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing numeric values with the unrounded mean and missing strings with the mode."""
    customers = read_table(spark, folder, USERS_CHURN)
    upcast_df = customers.withColumn(
        "senior_citizen", F.col("senior_citizen").cast("double")
    )
    return imputation.fill_missing(
        upcast_df, [name for name in CUSTOMER_ATTRIBUTES if name != TARGET]
    )


def iqr_fences(
    spark: SparkSession, folder: str, factor: float = outliers.IQR_MULTIPLIER
) -> DataFrame:
    """Report the exact IQR bounds of both charge columns, with outlier and missing value counts."""
    return outliers.iqr_report(read_table(spark, folder, USERS_CHURN), CHARGES, factor)


def outlier_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers dropped by outlier removal, with the outlier status of each charge column."""
    customers = read_table(spark, folder, USERS_CHURN)
    bounds = outliers.fit_iqr_bounds(customers, CHARGES)
    status_columns = (
        bounds[name].status(F.col(name)).alias(name.replace("charges", "status"))
        for name in CHARGES
    )
    return customers.filter(~outliers.is_within_bounds(bounds)).select(
        *CUSTOMER_IDS, *CHARGES, *status_columns
    )


def remove_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the customers whose charges are both non-null and within their IQR bounds."""
    return outliers.remove_outliers(read_table(spark, folder, USERS_CHURN), CHARGES)


def remove_outliers_until_stable(spark: SparkSession, folder: str) -> DataFrame:
    """Return the iteration of outlier removal that drops each customer, if any."""
    customers = read_table(spark, folder, USERS_CHURN).select("id", *CHARGES)
    return outliers.with_outlier_removal_round(customers, CHARGES, decimals=6).drop(
        *CHARGES
    )


def approx_iqr_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the quartiles and IQR bounds of both charge columns in one scan, with at most 0.1% rank error."""
    return outliers.approx_iqr_report(read_table(spark, folder, USERS_CHURN), CHARGES)


def approx_outlier_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each customer passes the outlier filter using approximate IQR bounds."""
    customers = read_table(spark, folder, USERS_CHURN)
    return customers.select(
        "id",
        *CHARGES,
        outliers.is_within_bounds(outliers.approx_iqr_bounds(customers, CHARGES)).alias(
            "kept"
        )
    )


def churn_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report row counts at each cleaning stage: duplicate keys, duplicate rows, nulls and outliers."""
    customers = read_table(spark, folder, USERS_CHURN)
    cleaning_result = clean(customers, CUSTOMER_IDS)
    remaining_count = cleaning_result.distinct.agg(F.count("*")).scalar()
    totals = key_uniqueness_report(customers, CUSTOMER_ID).select(
        F.lit("").alias("column_name"),
        F.col("row_count").alias("rows"),
        "repeated_key_rows",
        (F.col("row_count") - remaining_count).alias("duplicate_rows"),
        remaining_count.alias("remaining_rows"),
        cleaning_result.outliers.agg(F.count("*")).scalar().alias("outlier_rows"),
    )
    missing_reports = (
        missing_counts(df).select(
            F.lit(check_name).alias("check_name"),
            "column_name",
            F.col("missing").alias("row_count"),
        )
        for check_name, df in (
            ("missing_before", cleaning_result.distinct),
            ("missing_after", cleaning_result.filled),
        )
    )
    return union_all(
        [
            *missing_reports,
            totals.unpivot("column_name", None, "check_name", "row_count"),
        ]
    )
