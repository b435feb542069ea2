"""Data quality reports across the customer and project tables."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import get_columns_by_type
from tablewright.operators.keys import key_uniqueness_report
from tablewright.operators.profiling import column_info, estimated_distinct_counts
from tablewright.operators.reshape import union_all
from tablewright.schemas import (
    COUNTRY_INDICATORS,
    CUSTOMER_SOURCES,
    PROJECTS,
    USERS_CHURN,
    Table,
)
from tablewright.sources import open_store

KEYED_TABLES = (*CUSTOMER_SOURCES, USERS_CHURN, PROJECTS)


def _union_table_reports(
    tables: Iterable[Table], report: Callable[[Table], DataFrame]
) -> DataFrame:
    return union_all(
        report(table).select(F.lit(table.name).alias("table_name"), "*")
        for table in tables
    )


def source_column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Report the main tables' shapes, column types and missing values, using stored rather than declared schemas."""
    store = open_store(spark, folder)
    return _union_table_reports(
        (*KEYED_TABLES, COUNTRY_INDICATORS),
        lambda table: column_info(store.read_as_stored(table.name)),
    )


def repeated_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the null and duplicate business keys in each keyed table."""
    store = open_store(spark, folder)
    return _union_table_reports(
        KEYED_TABLES, lambda table: key_uniqueness_report(store.read(table), table.key)
    )


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct values in each string column of the two largest tables."""
    store = open_store(spark, folder)

    def estimate_cardinality(table: Table) -> DataFrame:
        df = store.read(table)
        return estimated_distinct_counts(df, get_columns_by_type(df, "text"))

    return _union_table_reports((USERS_CHURN, PROJECTS), estimate_cardinality)
