"""Queries for inspecting the raw customer sources before deduplication and loading."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_dates
from tablewright.functions.missing import (
    label_if_not_null,
    nan_to_null,
    sentinel_to_null,
)
from tablewright.operators.joins import skew_aware_left_join
from tablewright.operators.keys import join_coverage_report
from tablewright.plans.churn.dataset import ACTIVE_CONTRACT_END_DATE, read_sources
from tablewright.plans.runs import keyless_rows
from tablewright.schemas import (
    CONTRACT_DATES,
    CONTRACTS,
    CUSTOMER_DETAILS,
    CUSTOMER_ID,
    CUSTOMER_SOURCES,
    ROW_INDEX,
)
from tablewright.sources import open_store, read_table

# Date column names used in contract exports. Not every export has all of them.
DATE_COLUMNS = ("begin_date", "start_date", "end_date")

log = logging.getLogger(__name__)


def qualified_columns(sources: Mapping[str, DataFrame]) -> list[str]:
    """Return the sorted ``table.column`` names of all source columns except the join key and row index."""
    table_columns = (
        (table, column) for table, df in sources.items() for column in df.columns
    )
    return sorted(
        f"{table}.{column}"
        for table, column in table_columns
        if column not in (CUSTOMER_ID, ROW_INDEX)
    )


def schema_driven_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left-join contracts to the other sources using their current schemas. Duplicate keys cause row fan-out."""
    store = open_store(spark, folder)
    sources = {
        table.name: store.read_as_stored(table.name).drop(ROW_INDEX)
        for table in CUSTOMER_SOURCES
    }
    qualified_names = qualified_columns(sources)
    log.info("source columns: %s", ",".join(qualified_names))
    contracts, *detail_dfs = sources.values()
    joined = nan_to_null(skew_aware_left_join(contracts, detail_dfs, [CUSTOMER_ID]))
    return joined.select(
        CUSTOMER_ID, *(name.split(".", 1)[1] for name in qualified_names)
    )


def source_join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report each detail source's join key coverage of contracts and the join's row count without deduplication."""
    store = open_store(spark, folder)
    coverage = join_coverage_report(
        store.read(CONTRACTS), read_sources(store, CUSTOMER_DETAILS), CUSTOMER_ID
    )
    return coverage.toDF(
        *(name.replace("_keys", "_customers") for name in coverage.columns)
    )


def rejected_customer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that every load rejects for having a null customer id."""
    return keyless_rows(read_sources(open_store(spark, folder)), CUSTOMER_ID).drop(
        CUSTOMER_ID
    )


def contract_dates_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse contract dates as timestamps and count each row's unparseable values in ``bad_dates``."""
    begin_date, end_date = map(F.col, CONTRACT_DATES)
    input_date_count = label_if_not_null(begin_date) + label_if_not_null(
        sentinel_to_null(end_date, ACTIVE_CONTRACT_END_DATE)
    )
    parsed = parse_dates(
        read_table(spark, folder, CONTRACTS).withColumn("given", input_date_count),
        DATE_COLUMNS,
    )
    bad_dates = (
        F.col("given") - label_if_not_null(begin_date) - label_if_not_null(end_date)
    )
    return parsed.select(
        ROW_INDEX, CUSTOMER_ID, begin_date, end_date, bad_dates.alias("bad_dates")
    )
