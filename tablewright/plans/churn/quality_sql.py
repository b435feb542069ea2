"""DuckDB reference SQL for the exact queries in ``quality``."""

from tablewright.plans.churn.cleaning_sql import cleaning_ctes
from tablewright.plans.shared_sql import (
    STORED_CTE,
    iqr_fences_sql,
    filled,
    union_all_sql,
    within_fences_sql,
    listed,
    mode_sql,
)
from tablewright.schemas import CHARGES, CUSTOMER_ATTRIBUTES, TEXT_FEATURES, USERS_CHURN

_NUMERIC_COLUMNS = (*CHARGES, "senior_citizen")
_DUPLICATE_COUNT = f"count(*) OVER (PARTITION BY {listed(CUSTOMER_ATTRIBUTES)})"


def _outlier_status_sql(column: str) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
        WHEN {column} < (SELECT lower_fence FROM ({iqr_fences_sql(column, "stored")})) THEN 'low'
        WHEN {column} > (SELECT upper_fence FROM ({iqr_fences_sql(column, "stored")})) THEN 'high' ELSE 'ok' END"""


def _imputation_values_sql(name: str) -> str:
    numeric_expr, mode_expr = (
        (f"{name}::DOUBLE", "NULL")
        if name in _NUMERIC_COLUMNS
        else ("NULL::DOUBLE", mode_sql(name, "stored"))
    )
    return f"""
        SELECT '{name}' AS column_name, count(*) - count({name}) AS missing, avg({numeric_expr}) AS mean,
               median({numeric_expr}) AS median, {mode_expr}::VARCHAR AS most_frequent
        FROM stored HAVING missing > 0"""


def _null_counts_sql(check_name: str, relation: str) -> str:
    return union_all_sql(
        USERS_CHURN.columns,
        lambda name: f"SELECT '{check_name}', '{name}', count(*) - count({name}) FROM {relation}",
    )


DUPLICATE_CUSTOMERS_SORTED = f"""
    WITH {STORED_CTE}
    SELECT row_number() OVER (ORDER BY {listed(CUSTOMER_ATTRIBUTES, "{0} NULLS LAST")}, id) AS position, *
    FROM (SELECT {_DUPLICATE_COUNT} AS group_size, * FROM stored) WHERE group_size > 1"""

DROP_ALL_DUPLICATES = (
    f"WITH {STORED_CTE} SELECT * FROM stored QUALIFY {_DUPLICATE_COUNT} = 1"
)

IMPUTATION_VALUES = f"WITH {STORED_CTE} {union_all_sql((*_NUMERIC_COLUMNS, *TEXT_FEATURES), _imputation_values_sql)}"

FILL_MISSING = f"WITH {STORED_CTE} {filled('stored', _NUMERIC_COLUMNS, TEXT_FEATURES)}"

IQR_FENCES = f"WITH {STORED_CTE} " + union_all_sql(
    CHARGES,
    lambda name: f"""
        SELECT '{name}' AS column_name, * EXCLUDE (n),
               (SELECT count(*) FROM stored WHERE {name} < lower_fence) AS below,
               (SELECT count(*) FROM stored WHERE {name} > upper_fence) AS above,
               (SELECT count(*) FROM stored WHERE {name} IS NULL) AS missing
        FROM ({iqr_fences_sql(name, "stored")})""",
)

OUTLIER_ROWS = f"""
    WITH {STORED_CTE}
    SELECT id, customer_id, monthly_charges, total_charges,
           {_outlier_status_sql("monthly_charges")} AS monthly_status, {_outlier_status_sql("total_charges")} AS total_status
    FROM stored WHERE NOT ({within_fences_sql(CHARGES, "stored")})"""

REMOVE_OUTLIERS = f"WITH {STORED_CTE} SELECT * FROM stored WHERE {within_fences_sql(CHARGES, 'stored')}"

CHURN_QUALITY_AUDIT = f"""
    WITH {STORED_CTE}, {cleaning_ctes("SELECT * FROM stored")}
    SELECT 'rows' AS check_name, '' AS column_name, count(*) AS row_count FROM stored
    UNION ALL SELECT 'repeated_key_rows', '', count(*)
        FROM (SELECT 1 FROM stored QUALIFY count(*) OVER (PARTITION BY customer_id) > 1)
    UNION ALL SELECT 'duplicate_rows', '', count(*) FROM (SELECT 1 FROM stored QUALIFY {_DUPLICATE_COUNT} > 1)
    UNION ALL SELECT 'remaining_rows', '', count(*) FROM remaining
    UNION ALL {_null_counts_sql("missing_before", "remaining")}
    UNION ALL {_null_counts_sql("missing_after", "filled")}
    UNION ALL SELECT 'outlier_rows', '', count(*) FROM filled ANTI JOIN kept USING (id)"""
