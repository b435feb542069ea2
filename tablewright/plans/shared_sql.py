"""Pieces of the ``*_sql`` modules.

Those state in plain DuckDB SQL, over views named like the tables, what the queries beside them return. They
are written for clarity rather than scale, and the tests compare every query with its statement.
"""

from collections.abc import Callable, Iterable

from tablewright.schemas import CHARGES

COUNTRY_NAME = "string_split(countryname, ';')[1]"
AMOUNT = "try_cast(regexp_replace(totalamt, '[^0-9.]', '', 'g') AS DOUBLE)"


def listed(items: Iterable[str], template: str = "{0}") -> str:
    return ", ".join(template.format(item) for item in items)


def union_all_sql(items: Iterable, select: Callable[..., str]) -> str:
    return "\nUNION ALL\n".join(f"({select(item)})" for item in items)


def known(number: str) -> str:
    return f"CASE WHEN NOT isnan({number}) THEN {number} END"


def parse_timestamp_sql(text: str) -> str:
    shape = r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\dZ)?"
    formats = "['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%SZ']"
    return f"CASE WHEN regexp_full_match({text}, '{shape}') THEN try_strptime({text}, {formats}) END"


def nan_charges_to_null_sql(table: str) -> str:
    return (
        f"SELECT * REPLACE ({listed(CHARGES, known('{0}') + ' AS {0}')}) FROM {table}"
    )


def summary_stats_sql(value: str) -> str:
    return f"""count({value}) AS n, avg({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min_value,
        quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.5) AS median,
        quantile_cont({value}, 0.75) AS q3, max({value}) AS max_value"""


def iqr_fences_sql(value: str, rows: str, by: str = "") -> str:
    return f"""
        SELECT {by} count({value}) AS n, quantile_cont({value}, 0.25) AS q1, quantile_cont({value}, 0.75) AS q3,
               q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM {rows} GROUP BY ALL"""


def within_fences_sql(columns: Iterable[str], rows: str) -> str:
    def inside(name: str) -> str:
        fences = iqr_fences_sql(name, rows)
        lower, upper = (
            f"(SELECT {side} FROM ({fences}))"
            for side in ("lower_fence", "upper_fence")
        )
        return f"coalesce({name} BETWEEN {lower} AND {upper}, false)"

    return " AND ".join(map(inside, columns))


def mode_sql(text: str, rows: str) -> str:
    return f"(SELECT {text} FROM {rows} WHERE {text} IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"


def filled(
    rows: str,
    numbers: Iterable[str],
    texts: Iterable[str],
    integers: Iterable[str] = (),
) -> str:
    fills = {
        **{name: f"(SELECT avg({name}) FROM {rows})" for name in numbers},
        **{
            name: f"(SELECT floor(avg({name}) + 0.5)::INT FROM {rows})"
            for name in integers
        },
        **{name: mode_sql(name, rows) for name in texts},
    }
    replacements = (
        f"coalesce({name}, {fill}) AS {name}" for name, fill in fills.items()
    )
    return f"SELECT * REPLACE ({listed(replacements)}) FROM {rows}"


STORED_CTE = f"stored AS ({nan_charges_to_null_sql('users_churn')})"
