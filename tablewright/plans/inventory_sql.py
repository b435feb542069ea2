"""DuckDB reference SQL for the queries in ``inventory``."""

from tablewright.plans.inventory import KEYED_TABLES
from tablewright.plans.shared_sql import union_all_sql, known
from tablewright.schemas import COUNTRY_INDICATORS, DOUBLE, Table


def _column_info_sql(table: Table) -> str:
    return union_all_sql(
        table.schema,
        lambda field: f"""
            SELECT '{table.name}' AS table_name, '{field.name}' AS column_name,
                   {table.columns.index(field.name) + 1} AS position, '{field.dataType.simpleString()}' AS data_type,
                   count(*) AS table_rows, {len(table.columns)} AS table_columns,
                   count({known(field.name) if field.dataType == DOUBLE else field.name}) AS known,
                   table_rows - known AS missing
            FROM {table.name}""",
    )


SOURCE_COLUMN_INFO = union_all_sql(
    (*KEYED_TABLES, COUNTRY_INDICATORS), _column_info_sql
)

REPEATED_KEY_CHECK = union_all_sql(
    KEYED_TABLES,
    lambda table: f"""
        SELECT '{table.name}' AS table_name, count(*) AS row_count, count(*) - count(key) AS null_key_rows,
               count(DISTINCT key) AS distinct_keys, count(DISTINCT key) FILTER (copies > 1) AS repeated_keys,
               count(*) FILTER (copies > 1) AS repeated_key_rows, coalesce(max(copies), 0) AS max_rows_per_key,
               repeated_keys = 0 AS is_unique
        FROM (SELECT {table.key} AS key, count(key) OVER (PARTITION BY key) AS copies FROM {table.name})""",
)
