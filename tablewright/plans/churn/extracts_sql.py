"""DuckDB reference SQL for the queries in ``extracts``."""

from tablewright.plans.shared_sql import (
    listed,
    parse_timestamp_sql,
    nan_charges_to_null_sql,
)
from tablewright.schemas import CUSTOMER_SOURCES

_SOURCE_COLUMNS = [table.columns[2:] for table in CUSTOMER_SOURCES]

JOINED_SOURCES = f"""
    SELECT c.customer_id, {listed(name for names in _SOURCE_COLUMNS for name in names)}
    FROM ({nan_charges_to_null_sql("contracts")}) c
    LEFT JOIN internet USING (customer_id) LEFT JOIN personal USING (customer_id) LEFT JOIN phone USING (customer_id)"""

SCHEMA_DRIVEN_JOIN = f"""
    SELECT customer_id, {listed(name for names in _SOURCE_COLUMNS for name in sorted(names))} FROM ({JOINED_SOURCES})"""

SOURCE_JOIN_COVERAGE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name,
           count(c.customer_id) FILTER (o.customer_id IS NOT NULL) AS matched_customers,
           count(c.customer_id) FILTER (o.customer_id IS NULL) AS unmatched_customers,
           count(o.customer_id) FILTER (c.customer_id IS NULL) AS orphan_customers,
           (SELECT count(*) FROM contracts LEFT JOIN {name} USING (customer_id)) AS joined_rows
    FROM (SELECT DISTINCT customer_id FROM contracts) c
    FULL JOIN (SELECT DISTINCT customer_id FROM {name}) o ON o.customer_id = c.customer_id"""
    for name in ("internet", "personal", "phone")
)

_NULL_KEY_ROWS = " UNION ALL BY NAME ".join(
    f"SELECT '{table.name}' AS source_table, * EXCLUDE (customer_id) FROM {table.name} WHERE customer_id IS NULL"
    for table in CUSTOMER_SOURCES
)
REJECTED_CUSTOMER_ROWS = nan_charges_to_null_sql(f"({_NULL_KEY_ROWS})")

CONTRACT_DATES_PARSE = f"""
    SELECT row_index, customer_id, begins AS begin_date, ends AS end_date,
           (c.begin_date IS NOT NULL AND begins IS NULL)::INT
           + (c.end_date IS NOT NULL AND c.end_date <> 'No' AND ends IS NULL)::INT AS bad_dates
    FROM (SELECT *, {parse_timestamp_sql("begin_date")} AS begins, {parse_timestamp_sql("end_date")} AS ends FROM contracts) c"""
