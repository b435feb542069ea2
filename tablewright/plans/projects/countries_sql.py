"""DuckDB reference SQL for the queries in ``countries``."""

from tablewright.plans.shared_sql import COUNTRY_NAME


def _document_body_sql(file_name: str) -> str:
    return f"(SELECT body FROM lookup_files WHERE file_name = '{file_name}' AND json_valid(body))"


REGIONS = f"""(
    SELECT DISTINCT name
    FROM (SELECT unnest(json_extract_string({_document_body_sql("non_countries.json")}, '$.non_countries[*]')) AS name)
    WHERE name IS NOT NULL)"""

_OVERRIDES = f"""(
    SELECT key AS name, value ->> '$' AS code FROM json_each({_document_body_sql("country_overrides.json")})
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY id DESC) = 1)"""

_COUNTRY_NAME_COUNTS = f"(SELECT {COUNTRY_NAME} AS name, count(*) AS project_rows FROM projects WHERE name IS NOT NULL GROUP BY 1)"

RESOLVE_COUNTRY_CODES = f"""
    SELECT name AS countryname,
           coalesce(CASE WHEN o.name IS NOT NULL THEN o.code ELSE registered END, '') AS countrycode,
           CASE WHEN o.name IS NOT NULL THEN 'override' WHEN registered IS NOT NULL THEN 'register' ELSE 'none' END
           AS matched_by,
           project_rows
    FROM (
        SELECT *, (SELECT min(code) FROM country_codes c
                   WHERE lower(u.name) IN (lower(c.code), lower(c.name), lower(c.official_name))) AS registered
        FROM {_COUNTRY_NAME_COUNTS} u)
    LEFT JOIN {_OVERRIDES} o USING (name)"""

LOOKUP_ENTRY_USAGE = f"""
    SELECT file_name, name, code, coalesce(project_rows, 0) AS project_rows
    FROM (SELECT 'country_overrides.json' AS file_name, name, code FROM {_OVERRIDES}
          UNION ALL SELECT 'non_countries.json', name, NULL FROM {REGIONS})
    LEFT JOIN {_COUNTRY_NAME_COUNTS} USING (name)"""
