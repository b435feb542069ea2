"""DuckDB reference queries for the output of the ``projects`` streaming jobs once all input has been processed."""

from tablewright.plans.shared_sql import union_all_sql
from tablewright.schemas import PROJECTS

BLANK_PROJECT_VALUES = union_all_sql(
    PROJECTS.columns[1:],
    lambda name: f"""
        SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
               count(*) FILTER ({name} = '') AS empty_count
        FROM projects""",
)
