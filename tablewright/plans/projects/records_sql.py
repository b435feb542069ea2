"""DuckDB reference SQL for the exact queries in ``records``."""

from tablewright.plans.projects.countries_sql import REGIONS, RESOLVE_COUNTRY_CODES
from tablewright.plans.shared_sql import (
    AMOUNT,
    COUNTRY_NAME,
    iqr_fences_sql,
    parse_timestamp_sql,
)

_RESOLVED_PROJECTS = f"""(
    SELECT p.*, coalesce(c.countrycode, '') AS countrycode, name IN {REGIONS} AS is_region
    FROM (SELECT *, {COUNTRY_NAME} AS name FROM projects) p
    LEFT JOIN ({RESOLVE_COUNTRY_CODES}) c ON c.countryname = p.name)"""

CLEAN_PROJECTS = rf"""
    SELECT row_index, id, name AS countryname,
           CASE WHEN sector1 IS NULL THEN ''
                WHEN sector1 <> '!$!0' THEN regexp_replace(regexp_replace(sector1, '(?s)!.+', ''), '^\(Historic\)', '')
           END AS sector1,
           countrycode, {AMOUNT} AS totalamt,
           coalesce(strftime({parse_timestamp_sql("boardapprovaldate")}, '%Y'), '') AS year,
           coalesce(strftime({parse_timestamp_sql("closingdate")}, '%Y'), '') AS year_close,
           (year_close <> '')::INT AS target
    FROM {_RESOLVED_PROJECTS} WHERE countrycode <> '' AND NOT is_region"""

DROPPED_PROJECTS = f"""
    SELECT DISTINCT row_index, id, countryname,
           CASE WHEN countrycode = '' THEN 'no_code' WHEN is_region THEN 'non_country' WHEN id IS NULL THEN 'no_id'
                WHEN row_index < max(row_index) FILTER (countrycode <> '' AND NOT is_region) OVER (PARTITION BY id)
                THEN 'superseded' END AS reason
    FROM {_RESOLVED_PROJECTS} QUALIFY reason IS NOT NULL"""

AMOUNTS_BY_COUNTRY = f"""
    SELECT {COUNTRY_NAME} AS countryname, {AMOUNT} AS amount FROM projects
    WHERE countryname IS NOT NULL AND amount IS NOT NULL"""

PROJECT_AMOUNT_FENCES = f"""
    WITH amounts AS ({AMOUNTS_BY_COUNTRY})
    SELECT f.*, count(*) FILTER (amount < lower_fence OR amount > upper_fence) AS outliers
    FROM ({iqr_fences_sql("amount", "amounts", by="countryname,")}) f JOIN amounts USING (countryname) GROUP BY ALL"""

PROJECT_TARGET_ENCODE = f"""
    WITH records AS (
        SELECT DISTINCT row_index, {COUNTRY_NAME} AS countryname, ({parse_timestamp_sql("closingdate")} NOTNULL)::INT AS target
        FROM projects)
    SELECT *, count(*) OVER earlier AS earlier_rows,
           (coalesce(sum(target) OVER earlier, 0) + avg(target) OVER ()) / (earlier_rows + 1) AS encoded
    FROM records
    WINDOW earlier AS (PARTITION BY countryname ORDER BY row_index ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
