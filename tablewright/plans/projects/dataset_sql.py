"""DuckDB reference SQL for the exact queries in ``dataset``."""

from tablewright.plans.projects.dataset import PROJECT_NUMERIC_COLUMNS
from tablewright.plans.projects.indicators_sql import INDICATOR_PANEL
from tablewright.plans.projects.records_sql import CLEAN_PROJECTS
from tablewright.plans.shared_sql import filled, within_fences_sql

_STAGE_CTES = f"records AS MATERIALIZED ({CLEAN_PROJECTS}), panel AS MATERIALIZED ({INDICATOR_PANEL})"

PROJECTS_WITH_ROW_INDEX = f"""
    WITH {_STAGE_CTES}
    SELECT id AS project_id_alt, r.countryname AS countryname_off, p.countryname, countrycode, sector1, year,
           year_close, totalamt, vvp, population, electricity, rural, target, r.row_index
    FROM records r LEFT JOIN panel p USING (countrycode, year)
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY r.row_index DESC, p.row_index DESC) = 1"""

PROJECT_DATASET = f"SELECT * EXCLUDE (row_index) FROM ({PROJECTS_WITH_ROW_INDEX})"

PROJECT_RUN_METRICS = f"""
    WITH {_STAGE_CTES}
    SELECT (SELECT count(*) FROM projects) AS source_rows,
           (SELECT count(*) FROM records) AS clean_rows,
           (SELECT count(*) FROM panel) AS panel_rows,
           (SELECT count(*) FROM records WHERE countrycode IS NULL) AS project_null_codes,
           (SELECT count(*) FROM panel WHERE countrycode IS NULL) AS panel_null_codes,
           (SELECT count(*) FROM records SEMI JOIN panel USING (countrycode, year)) AS matched_rows,
           (SELECT count(*) FROM records LEFT JOIN panel USING (countrycode, year)) AS joined_rows,
           (SELECT count(DISTINCT id) FROM records) AS loaded_rows"""

CLEAN_PROJECT_DATASET = f"""
    WITH remaining AS MATERIALIZED (
        SELECT any_value(project_id_alt) AS project_id_alt, * EXCLUDE (project_id_alt) FROM ({PROJECT_DATASET})
        GROUP BY ALL HAVING count(*) = 1),
    filled AS MATERIALIZED ({filled("remaining", PROJECT_NUMERIC_COLUMNS, ["sector1"])})
    SELECT * FROM filled WHERE {within_fences_sql(PROJECT_NUMERIC_COLUMNS, "filled")}"""
