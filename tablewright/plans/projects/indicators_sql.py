"""DuckDB reference SQL for the queries in ``indicators``."""

from collections.abc import Sequence

from tablewright.plans.projects.countries_sql import REGIONS
from tablewright.plans.shared_sql import union_all_sql, known, listed, summary_stats_sql
from tablewright.schemas import COUNTRY_KEYS, INDICATOR_KEYS, POPULATION_SLICES


def _unpivot_sql(wide_relation: str) -> str:
    return f"""(
        SELECT * REPLACE (substr(year, 2) AS year, {known("value::DOUBLE")} AS value)
        FROM {wide_relation} UNPIVOT INCLUDE NULLS (value FOR year IN (COLUMNS('^y[0-9]+$'))))"""


def _null_safe_join_condition(left: str, right: str, keys: Sequence[str]) -> str:
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in keys
    )


def _join_population_slices_sql(keys: Sequence[str]) -> str:
    year_columns = f"* EXCLUDE (row_index, {listed(INDICATOR_KEYS)})"
    return f"""(
        SELECT 'population' AS series, a.*, b.{year_columns}, c.{year_columns}
        FROM population_1960_1980 a
        LEFT JOIN (population_1981_2000 b LEFT JOIN population_2001_2017 c ON {_null_safe_join_condition("b", "c", INDICATOR_KEYS)})
            ON {_null_safe_join_condition("a", "b", INDICATOR_KEYS)}
        QUALIFY row_number() OVER (
            PARTITION BY {listed(keys, "a.{0}")} ORDER BY a.row_index, b.row_index, c.row_index) = 1)"""


def _fill_gaps_sql(wide_relation: str) -> str:
    deduplicated_sql = f"""(
        SELECT * FROM {wide_relation} WHERE country_name IS NULL OR country_name NOT IN {REGIONS}
        QUALIFY row_number() OVER (PARTITION BY series, country_name, country_code ORDER BY row_index) = 1)"""
    return f"""(
        SELECT row_index, series, country_name, country_code, year,
               coalesce(last_value(cell.value IGNORE NULLS) OVER up, last_value(cell.value IGNORE NULLS) OVER down)
               AS value,
               year::INT - coalesce(max(year) FILTER (cell.value NOTNULL) OVER up,
                                    min(year) FILTER (cell.value NOTNULL) OVER down)::INT AS lag,
               CASE sign(lag) WHEN 0 THEN 'known' WHEN 1 THEN 'forward' WHEN -1 THEN 'backward' ELSE 'none' END
               AS origin
        FROM {_unpivot_sql(deduplicated_sql)} cell
        WINDOW up AS (PARTITION BY row_index ORDER BY year), down AS (PARTITION BY row_index ORDER BY year DESC))"""


UNPIVOT_YEARS = f"SELECT row_index, series, country_name, country_code, year, value FROM {_unpivot_sql('country_indicators')}"

DESCRIBE_INDICATOR_YEARS = f"""
    SELECT series, year, count(*) - count(value) AS missing, {summary_stats_sql("value")}
    FROM ({UNPIVOT_YEARS}) GROUP BY ALL"""

POPULATION_BY_SOURCE_ROW = union_all_sql(
    POPULATION_SLICES,
    lambda table: f"SELECT year, row_index, country_name, country_code, value FROM {_unpivot_sql(table.name)}",
)

POPULATION_STITCHED = f"SELECT * EXCLUDE (series) FROM {_unpivot_sql(_join_population_slices_sql(INDICATOR_KEYS))}"

INDICATOR_LONG = (
    f"SELECT * EXCLUDE (row_index, lag) FROM {_fill_gaps_sql('country_indicators')}"
)

INDICATOR_GAP_REPORT = f"""
    SELECT series, year, count(*) AS countries, count(*) FILTER (origin = 'known') AS known,
           count(*) FILTER (origin = 'forward') AS forward_filled,
           count(*) FILTER (origin = 'backward') AS backward_filled,
           count(*) FILTER (origin = 'none') AS still_missing, coalesce(max(abs(lag)), 0) AS max_carry_years
    FROM {_fill_gaps_sql("country_indicators")} GROUP BY ALL"""

_COUNTRY_YEAR_KEYS = (*COUNTRY_KEYS, "year")
INDICATOR_PANEL = f"""
    WITH cells AS MATERIALIZED {_fill_gaps_sql("country_indicators")}
    SELECT v.country_name AS countryname, v.country_code AS countrycode, v.year,
           v.value AS vvp, p.value AS population, e.value AS electricity, r.value AS rural, v.row_index
    FROM cells v
    JOIN {_fill_gaps_sql(_join_population_slices_sql(COUNTRY_KEYS))} p ON {_null_safe_join_condition("v", "p", _COUNTRY_YEAR_KEYS)}
    JOIN cells e ON {_null_safe_join_condition("v", "e", _COUNTRY_YEAR_KEYS)}
    JOIN cells r ON {_null_safe_join_condition("v", "r", _COUNTRY_YEAR_KEYS)}
    WHERE v.series = 'vvp' AND e.series = 'electricity' AND r.series = 'rural'"""
