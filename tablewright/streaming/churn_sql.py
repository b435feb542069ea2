"""DuckDB reference queries for the output of the ``churn`` streaming jobs once all input has been processed."""

from tablewright.plans.churn.features import CONTRACT_CATEGORIES
from tablewright.plans.shared_sql import (
    STORED_CTE,
    union_all_sql,
    within_fences_sql,
    known,
    listed,
    mode_sql,
)
from tablewright.schemas import CHARGES, CUSTOMER_ATTRIBUTES
from tablewright.streaming.churn import CLEANED_CONTRACT_COLUMNS

_PRIOR = "(SELECT avg(target) FROM users_churn)"


def _fill_with_mode_sql(name: str) -> str:
    if name in CHARGES:
        return f"coalesce({known(name)}, (SELECT avg({name}) FROM stored)) AS {name}"
    return f"coalesce({name}, {mode_sql(name, 'stored')}) AS {name}"


CLEANED_CONTRACTS = f"""
    WITH {STORED_CTE}
    SELECT *, NOT ({within_fences_sql(CHARGES, "stored")}) AS is_outlier
    FROM (SELECT row_index, customer_id, {listed(map(_fill_with_mode_sql, CLEANED_CONTRACT_COLUMNS))} FROM contracts)"""

DUPLICATE_GROUPS = f"""
    WITH {STORED_CTE}
    SELECT min(id) AS first_id, max(id) AS last_id, count(*) AS group_size
    FROM stored GROUP BY {listed(CUSTOMER_ATTRIBUTES)} HAVING count(*) > 1"""

TARGET_STATISTICS = union_all_sql(
    CONTRACT_CATEGORIES,
    lambda name: f"""
        SELECT '{name}' AS column_name, {name} AS value, count(*) AS row_count, sum(target)::BIGINT AS positives,
               CASE WHEN row_count = 1 THEN {_PRIOR} ELSE (positives + {_PRIOR}) / (row_count + 1) END AS encoded
        FROM users_churn GROUP BY {name}""",
)
