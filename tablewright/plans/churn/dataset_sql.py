"""DuckDB reference SQL for the queries in ``dataset``. Load results exclude the generated surrogate keys."""

from tablewright.plans.shared_sql import (
    STORED_CTE,
    listed,
    parse_timestamp_sql,
    nan_charges_to_null_sql,
)
from tablewright.schemas import CUSTOMER_ATTRIBUTES, INTERNET


def latest_rows_sql(table: str) -> str:
    return f"""(
        SELECT * FROM {table} WHERE customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY row_index DESC) = 1)"""


CUSTOMERS_WITH_ROW_INDEX = f"""
    SELECT customer_id, {parse_timestamp_sql("c.begin_date")} AS begin_date, {parse_timestamp_sql("c.end_date")} AS end_date,
           {listed(CUSTOMER_ATTRIBUTES[2:-1])}, (c.end_date IS DISTINCT FROM 'No')::INT AS target, c.row_index
    FROM ({nan_charges_to_null_sql(latest_rows_sql("contracts"))}) c
    LEFT JOIN {latest_rows_sql("internet")} USING (customer_id)
    LEFT JOIN {latest_rows_sql("personal")} USING (customer_id)
    LEFT JOIN {latest_rows_sql("phone")} USING (customer_id)"""

CHURN_DATASET = f"SELECT * EXCLUDE (row_index) FROM ({CUSTOMERS_WITH_ROW_INDEX})"

STORED_AFTER_LOAD = f"""
    WITH {STORED_CTE}, incoming AS ({CHURN_DATASET})
    SELECT * FROM incoming
    UNION ALL
    SELECT * EXCLUDE (id) FROM stored ANTI JOIN incoming USING (customer_id)"""

STORED_AFTER_INTERNET_LOAD = f"""
    WITH {STORED_CTE}, batch AS {latest_rows_sql("internet")}
    SELECT * EXCLUDE (id) FROM stored ANTI JOIN batch USING (customer_id)
    UNION ALL BY NAME
    SELECT batch.* EXCLUDE (row_index), stored.* EXCLUDE (id, {listed(INTERNET.columns[1:])})
    FROM batch LEFT JOIN stored USING (customer_id)"""

_CHANGED_COLUMNS = listed(
    CUSTOMER_ATTRIBUTES, "CASE WHEN s.{0} IS DISTINCT FROM i.{0} THEN '{0}' END"
)
CHURN_LOAD_CHANGE_REPORT = f"""
    WITH {STORED_CTE}, compared AS (
        SELECT customer_id, s.target AS old_target, i.target AS new_target, concat_ws(',', {_CHANGED_COLUMNS}) AS changes
        FROM stored s FULL JOIN ({CHURN_DATASET}) i USING (customer_id))
    SELECT customer_id,
           CASE WHEN old_target IS NULL THEN 'insert' WHEN new_target IS NULL THEN 'retain'
                WHEN changes <> '' THEN 'update' ELSE 'unchanged' END AS action,
           CASE WHEN action = 'update' THEN changes ELSE '' END AS changed_columns, old_target, new_target
    FROM compared"""

SURROGATE_ID_ASSIGNMENT = """
    SELECT customer_id, id, false AS is_new FROM users_churn
    UNION ALL
    SELECT customer_id,
           (SELECT coalesce(max(id), 0) FROM users_churn) + row_number() OVER (ORDER BY min(row_index)), true
    FROM contracts ANTI JOIN users_churn USING (customer_id)
    WHERE customer_id IS NOT NULL GROUP BY customer_id"""

CHURN_TABLE_RESET = """
    SELECT step, action, action <> 'drop' AS table_exists, share * (SELECT count(*) FROM users_churn) AS row_count
    FROM (VALUES (1, 'create', 0), (2, 'load', 1), (3, 'create', 1), (4, 'drop', NULL), (5, 'create', 0))
        steps(step, action, share)"""
