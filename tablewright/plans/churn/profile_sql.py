"""DuckDB reference SQL for the queries in ``profile``."""

from pyspark.sql.types import StructField

from tablewright.plans.churn.profile import NUMERIC_FEATURES
from tablewright.plans.shared_sql import (
    STORED_CTE,
    union_all_sql,
    listed,
    summary_stats_sql,
)
from tablewright.schemas import (
    CONTRACT_DATES,
    CUSTOMER_ID,
    TARGET,
    TEXT,
    TEXT_FEATURES,
    TIMESTAMP,
    USERS_CHURN,
)

_FEATURES = [
    field for field in USERS_CHURN.schema if field.name not in (CUSTOMER_ID, TARGET)
]


def _column_role_sql(field: StructField) -> str:
    varchar_expr = f"{field.name}::VARCHAR"
    kind = {TEXT: "text", TIMESTAMP: "date"}.get(field.dataType, "numeric")
    return f"""
        SELECT '{field.name}' AS column_name, '{kind}' AS kind, count(DISTINCT {field.name}) AS distinct_values,
               CASE WHEN kind <> 'text' THEN NULL WHEN distinct_values <> 2 THEN 'other'
                    WHEN min({varchar_expr}) = 'No' AND max({varchar_expr}) = 'Yes' THEN 'yes_no' ELSE 'binary' END AS role
        FROM stored"""


def _date_summary_sql(name: str) -> str:
    stat_names = ("mean", "min_value", "q1", "median", "q3", "max_value")
    return f"""
        SELECT '{name}' AS column_name, n, {listed(stat_names, "make_timestamp(floor({0} + 0.5)::BIGINT * 1000000) AS {0}")}
        FROM (SELECT {summary_stats_sql(f"epoch({name})")} FROM users_churn)"""


def _histogram_sql(name: str) -> str:
    return f"""
        WITH spread AS (
            SELECT {name}::DOUBLE AS x, count(*) OVER () AS n, min(x) OVER () AS lo, max(x) OVER () AS hi,
                   quantile_cont(x, 0.75) OVER () - quantile_cont(x, 0.25) OVER () AS iqr
            FROM stored WHERE {name} IS NOT NULL),
        binned AS (
            SELECT lo, hi, CASE WHEN iqr > 0 THEN (hi - lo) * pow(n, 1 / 3) / (2 * iqr) END AS by_spread,
                   CASE WHEN lo = hi THEN 1 ELSE ceil(greatest(log2(n) + 1, by_spread)) END::BIGINT AS bins,
                   CASE WHEN x = hi THEN bins - 1 ELSE floor((x - lo) / (hi - lo) * bins) END::BIGINT AS bin
            FROM spread)
        SELECT '{name}' AS column_name, bin, bins,
               CASE WHEN lo = hi THEN lo - 0.5 ELSE lo + bin * (hi - lo) / bins END AS bin_low,
               CASE WHEN lo = hi THEN hi + 0.5 ELSE lo + (bin + 1) * (hi - lo) / bins END AS bin_high,
               count(*) AS row_count
        FROM binned GROUP BY ALL"""


CHURN_FEATURE_PROFILE = (
    f"WITH {STORED_CTE} {union_all_sql(_FEATURES, _column_role_sql)}"
)

TYPE_AND_CARDINALITY_COUNTS = f"""
    SELECT counted_by, value, count(*) AS column_count FROM (
        {union_all_sql(_FEATURES, lambda field: f"SELECT 'type' AS counted_by, '{field.dataType.simpleString()}' AS value")}
        UNION ALL
        {union_all_sql(TEXT_FEATURES, lambda name: f"SELECT 'cardinality', count(DISTINCT {name})::TEXT FROM users_churn")})
    GROUP BY ALL"""

DESCRIBE_NUMERIC = f"WITH {STORED_CTE} " + union_all_sql(
    NUMERIC_FEATURES,
    lambda name: f"SELECT '{name}' AS column_name, {summary_stats_sql(f'{name}::DOUBLE')} FROM stored",
)

DESCRIBE_DATES = union_all_sql(CONTRACT_DATES, _date_summary_sql)

NUMERIC_HISTOGRAMS = (
    f"WITH {STORED_CTE} {union_all_sql(NUMERIC_FEATURES, _histogram_sql)}"
)

CATEGORY_VALUE_COUNTS = union_all_sql(
    TEXT_FEATURES,
    lambda name: f"""
        SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count
        FROM users_churn WHERE {name} IS NOT NULL GROUP BY ALL""",
)

PREVIEW_FIRST_ROWS = f"""
    WITH {STORED_CTE} SELECT (row_number() OVER (ORDER BY id))::INT AS position, * FROM stored ORDER BY id LIMIT 5"""
