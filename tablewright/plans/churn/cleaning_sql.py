"""DuckDB SQL equivalents of the queries in ``cleaning``. Load queries omit generated IDs."""

from tablewright.plans.churn.dataset_sql import CHURN_DATASET, STORED_AFTER_LOAD
from tablewright.plans.shared_sql import (
    filled,
    within_fences_sql,
    listed,
    nan_charges_to_null_sql,
)
from tablewright.schemas import CHARGES, CUSTOMER_ATTRIBUTES, TEXT_FEATURES


def cleaning_ctes(
    source_sql: str, compared: tuple[str, ...] = CUSTOMER_ATTRIBUTES
) -> str:
    """Build the CTEs that drop all duplicated rows (``remaining``), impute (``filled``) and drop outliers (``kept``)."""
    return f"""
        remaining AS MATERIALIZED (SELECT * FROM ({source_sql}) QUALIFY count(*) OVER (PARTITION BY {listed(compared)}) = 1),
        filled AS MATERIALIZED ({filled("remaining", CHARGES, TEXT_FEATURES, ["senior_citizen"])}),
        kept AS (SELECT * FROM filled WHERE {within_fences_sql(CHARGES, "filled")})"""


_STORED_CUSTOMERS = nan_charges_to_null_sql("users_churn")

CLEAN_STORED_CUSTOMERS = (
    f"WITH {cleaning_ctes(_STORED_CUSTOMERS)} SELECT * EXCLUDE (id) FROM kept"
)

CLEAN_SOURCE_CUSTOMERS = f"WITH {cleaning_ctes(CHURN_DATASET)} SELECT * FROM kept"

CLEAN_CUSTOMERS_WITH_STORED_IDS = f"""
    WITH {cleaning_ctes(_STORED_CUSTOMERS, compared=("id", *CUSTOMER_ATTRIBUTES))} SELECT * FROM kept"""

CLEAN_CUSTOMERS_AFTER_REFRESH = f"""
    WITH latest AS (WITH {cleaning_ctes(STORED_AFTER_LOAD)} SELECT * FROM kept)
    SELECT * FROM latest
    UNION ALL
    SELECT * FROM ({CLEAN_STORED_CUSTOMERS}) ANTI JOIN latest USING (customer_id)"""

_FILLED_COLUMNS = listed(
    CUSTOMER_ATTRIBUTES, "CASE WHEN r.{0} IS NULL AND f.{0} IS NOT NULL THEN '{0}' END"
)
_OUTLIER_COLUMNS = listed(
    f"CASE WHEN NOT {within_fences_sql([name], 'filled')} THEN '{name}' END"
    for name in CHARGES
)

CHURN_CLEANING_TRACE = f"""
    WITH {cleaning_ctes(_STORED_CUSTOMERS)},
    outside AS (SELECT id, concat_ws(',', {_OUTLIER_COLUMNS}) AS names FROM filled)
    SELECT id, u.customer_id,
           CASE WHEN names IS NULL THEN 'duplicate' WHEN id IN (SELECT id FROM kept) THEN 'kept' ELSE 'outlier' END
               AS outcome,
           concat_ws(',', {_FILLED_COLUMNS}) AS filled_columns, coalesce(names, '') AS outlier_columns
    FROM users_churn u LEFT JOIN remaining r USING (id) LEFT JOIN filled f USING (id) LEFT JOIN outside USING (id)"""
