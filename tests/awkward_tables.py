"""Small synthetic versions of all input tables, covering the edge cases that their schemas allow.

One hot key holds a third of the rows, row indices and ids exceed 32 bits, and some columns are constant or all null.
The malformed dates, amounts and names are intentional.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from tablewright import schemas
from tests.support import NAN, write_table

CUSTOMER_KEYS = [f"C-{number}" for number in range(900)] + [
    "c-1",
    "C-1 ",
    " C-1",
    "",
    "Ç-𝟙",
    "C-1|",
    None,
]
DATES = [
    *(
        "2020-02-29",
        "1999-12-31T23:59:59Z",
        "2018-11-04 00:30:00",
        "1960-01-01",
        "2017-06-30",
        "1985-05-05",
    ),
    *(
        "2021-02-29",
        "2020-13-01",
        "2020-1-1",
        "2020",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T00:00:00",
    ),
    *("2020-01-01 25:00:00", "1959-12-31", "", "No", "No", "No", "no", "No ", None),
]
CATEGORIES = [
    "a",
    "a",
    "a",
    "A",
    "a ",
    "",
    "é",
    "e\u0301",
    "\uffee",
    "😀",
    "note " * 900,
    None,
]
YES_NO_VALUES = ["Yes", "Yes", "No", "No", None]
AMOUNTS = [
    "1,200,000",
    "0",
    "0",
    "-5",
    "1.2.3",
    "",
    ".",
    "5.",
    ".5",
    "2.5e6",
    "$3\xa0000",
    "٣",
    "n/a",
    None,
]
SECTORS = [
    *(
        "!$!0",
        " !$!0",
        "Roads!$!45!$!TA",
        "(Historic) Ports!$!9",
        "(Historic)(Historic)x",
    ),
    *("Hi!", "a!\nb", "", None),
]
PLAIN_COUNTRIES = [(f"Land {number}", f"L{number:02d}") for number in range(30)]
COUNTRIES = [
    *(
        ("Avra", "AVR"),
        ("Avra", "AV2"),
        ("Bélo", "BEL"),
        ("Old Bélo", "BEL"),
        ("Кора", "KOR"),
    ),
    *PLAIN_COUNTRIES,
    *(
        ("World", "WLD"),
        (None, "NON"),
        ("Nocode", None),
        (None, None),
        ("Dusk", "DSK"),
        ("avra", "avr"),
    ),
]
PROJECT_COUNTRIES = [
    *["Republic of Avra;Republic of Avra"] * 23,
    *(name for name, _ in PLAIN_COUNTRIES),
    *(
        "AVRA;Bélo",
        "BÉLO",
        "Belo",
        "кора;",
        " Avra",
        "World;World",
        "world",
        "Twice",
        "Blocked",
        "Nothing",
    ),
    *('Port "Q"', "non", "", ";Avra", "Unknown", None),
]
OVERRIDES_JSON = """{
  "Twice": "AVR", "Blocked": "", "Nothing": null, "World": "WLD",
  "Port \\"Q\\"": "KOR", "B\\u00c9LO": "DSK", "Twice": "BEL", "Unused": "AVR"
}"""
NON_COUNTRIES_JSON = '{"revision": {"n": 1},\n "non_countries": ["World", "World", null, "Unknown", "Elsewhere"]}'


def write_edge_case_tables(folder: Path) -> None:
    rng = random.Random(7)
    _write_customer_sources(folder, rng)
    _write_stored_customers(folder, rng)
    _write_projects(folder, rng)
    _write_indicators(folder, rng)


def _assign_row_indices(
    records: list[dict], rng: random.Random, column: str = "row_index"
) -> list[dict]:
    """Assign unique row indices from two widely separated ranges, independent of the records' order in the file."""
    indices = rng.sample(range(1, 5 * len(records)), len(records))
    return [
        {**record, column: index + (index % 4 == 0) * 2**55}
        for record, index in zip(records, indices)
    ]


def _random_charge(rng: random.Random, scale: float) -> float | None:
    return rng.choice(
        [
            None,
            NAN,
            0.0,
            -scale * 9,
            scale * 40,
            *(rng.lognormvariate(0, 0.6) * scale,) * 45,
        ]
    )


def _random_billing(rng: random.Random) -> dict:
    return {
        "type": rng.choice(CATEGORIES),
        "paperless_billing": rng.choice(YES_NO_VALUES),
        "payment_method": rng.choice(
            ["card", "card", "cash", None, f"voucher {rng.randrange(2000)}"]
        ),
        "monthly_charges": _random_charge(rng, 50),
        "total_charges": _random_charge(rng, 2000),
    }


def _write_customer_sources(folder: Path, rng: random.Random) -> None:
    customer_ids = (
        ["WALK-IN"] * 600 + rng.choices(CUSTOMER_KEYS, k=1200) + CUSTOMER_KEYS[-7:]
    )
    date_ranges = (
        {"begin_date": rng.choice(DATES), "end_date": rng.choice(DATES)}
        for _ in customer_ids
    )
    contracts = [
        {"customer_id": key, **dates, **_random_billing(rng)}
        for key, dates in zip(customer_ids, date_ranges)
    ]
    write_table(folder, schemas.CONTRACTS, _assign_row_indices(contracts, rng))
    for table, hot_keys in zip(
        schemas.CUSTOMER_DETAILS, (["WALK-IN"] * 3, [None] * 300, ["C-1 "] * 1100)
    ):
        choices = {
            name: [0, 1, None] if name == "senior_citizen" else [*YES_NO_VALUES, "yes"]
            for name in table.columns[2:]
        }
        customer_ids = hot_keys + rng.choices(CUSTOMER_KEYS, k=700) + ["orphan", None]
        details = (
            {name: rng.choice(values) for name, values in choices.items()}
            for _ in customer_ids
        )
        records = [
            {"customer_id": key, **attributes}
            for key, attributes in zip(customer_ids, details)
        ]
        write_table(folder, table, _assign_row_indices(records, rng))


def _write_stored_customers(folder: Path, rng: random.Random) -> None:
    def make_customer() -> dict:
        record = {
            name: rng.choice(YES_NO_VALUES) for name in schemas.TEXT_FEATURES
        } | _random_billing(rng)
        return record | {
            "begin_date": datetime(1965, 1, 1)
            + timedelta(days=rng.randrange(3000), seconds=rng.random()),
            "online_backup": None,
            "tech_support": "Yes",
            "gender": rng.choice(["\uffee", "😀", None]),
            "partner": rng.choice(["", "Yes"]),
            "senior_citizen": rng.choice([0, 1, 1, None]),
            "target": int(rng.random() < (0.6 if record["type"] == "a" else 0.15)),
        }

    unique_records = [make_customer() for _ in range(2100)]
    duplicate_group = [
        {**unique_records[0], "total_charges": rng.choice([None, NAN])}
        for _ in range(1100)
    ]
    records = [*unique_records, *unique_records[1:40], *duplicate_group]
    customer_ids = [
        "C-1 ",
        *(f"C-{number}" for number in range(400, 400 + len(records))),
    ]
    keyed_records = [
        {**record, "customer_id": key} for record, key in zip(records, customer_ids)
    ]
    write_table(
        folder, schemas.USERS_CHURN, _assign_row_indices(keyed_records, rng, "id")
    )


def _write_projects(folder: Path, rng: random.Random) -> None:
    def make_project() -> dict:
        valid_id = f"P{rng.randrange(2500)}"
        malformed_id = f"p{rng.randrange(50)} "
        return {
            "id": rng.choice(["P-hot"] * 4 + [None, malformed_id] + [valid_id] * 6),
            "project_name": rng.choice(["", " ", None, "name"]),
            "countryname": rng.choice(PROJECT_COUNTRIES),
            "boardapprovaldate": rng.choice(DATES[:6] * 20 + DATES),
            "closingdate": rng.choice(DATES),
            "sector1": rng.choice(SECTORS),
            "totalamt": rng.choice([rng.choice(AMOUNTS), f"{rng.randrange(10**7):,}"]),
        }

    projects = _assign_row_indices([make_project() for _ in range(3500)], rng)
    write_table(folder, schemas.PROJECTS, projects + rng.choices(projects, k=200))
    country_codes = [
        *(
            ("AVR", "Avra", "Republic of Avra"),
            ("ZZZ", "Avra", None),
            ("BEL", "Bélo", None),
            ("KOR", "Кора", None),
        ),
        *(
            ("WLD", "World", None),
            ("NON", "Nameless", ""),
            ("BLK", "Blocked", "Nothing"),
        ),
        *((code, name, None) for name, code in PLAIN_COUNTRIES),
    ]
    write_table(
        folder,
        schemas.COUNTRY_CODES,
        (dict(zip(schemas.COUNTRY_CODES.columns, row)) for row in country_codes),
    )
    documents = {
        "country_overrides.json": OVERRIDES_JSON,
        "non_countries.json": NON_COUNTRIES_JSON,
        "notes.json": "{",
    }
    write_table(
        folder,
        schemas.LOOKUP_FILES,
        ({"file_name": name, "body": body} for name, body in documents.items()),
    )


def _write_indicators(folder: Path, rng: random.Random) -> None:
    def make_records(
        table: schemas.Table, countries: list[tuple], **constant_columns: str
    ) -> list[dict]:
        year_fields = [field for field in table.schema if field.name.startswith("y")]
        missing_values = (
            [None, NAN] if year_fields[0].dataType == schemas.DOUBLE else [None]
        )
        records = []
        for name, code in countries * 2:
            coverage = 0 if code == "L00" else rng.choice([0.05, 0.5, 0.9, 1])
            year_values = {
                field.name: rng.choice(missing_values) for field in year_fields
            }
            year_values |= {
                name: rng.randrange(100)
                for name in year_values
                if rng.random() < coverage
            }
            indicator = {
                "indicator_name": rng.choice(["People", "People", "People", "PEOPLE"])
            }
            records.append(
                {
                    "country_name": name,
                    "country_code": code,
                    **indicator,
                    **constant_columns,
                    **year_values,
                }
            )
        return records

    indicators_table = schemas.COUNTRY_INDICATORS
    series = {
        "vvp": COUNTRIES,
        "electricity": COUNTRIES,
        "rural": COUNTRIES[:-1],
        "population": COUNTRIES[:2],
    }
    records = [
        record
        for name, countries in series.items()
        for record in make_records(indicators_table, countries, series=name)
    ]
    write_table(folder, indicators_table, _assign_row_indices(records, rng))
    for table, countries in zip(
        schemas.POPULATION_SLICES,
        (COUNTRIES, COUNTRIES[:4] + COUNTRIES[5:], COUNTRIES[1:]),
    ):
        write_table(
            folder, table, _assign_row_indices(make_records(table, countries), rng)
        )
