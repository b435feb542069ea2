"""Definitions and schemas of the jobs' input and output tables."""

from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class Table:
    """A table's name and schema.

    ``key`` is the business key. It may be duplicated or null in source tables, but is unique and non-null in a
    ``unique`` table. ``generated_id`` is a surrogate key column, generated on load for new rows that do not supply it.
    """

    name: str
    schema: StructType
    key: str | None = None
    unique: bool = False
    generated_id: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def named(self, name: str) -> "Table":
        """Return a copy of this table definition with a different name."""
        return replace(self, name=name)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Position of a row in its source; a higher index means a later row.
ROW_INDEX = "row_index"
CUSTOMER_ID = "customer_id"
PROJECT_ID = "project_id_alt"
TARGET = "target"

_BILLING_COLUMNS = dict(
    type=TEXT,
    paperless_billing=TEXT,
    payment_method=TEXT,
    monthly_charges=DOUBLE,
    total_charges=DOUBLE,
)
_INTERNET_COLUMNS = dict(
    internet_service=TEXT,
    online_security=TEXT,
    online_backup=TEXT,
    device_protection=TEXT,
    tech_support=TEXT,
    streaming_tv=TEXT,
    streaming_movies=TEXT,
)
_PERSONAL_COLUMNS = dict(gender=TEXT, senior_citizen=INT, partner=TEXT, dependents=TEXT)
_PHONE_COLUMNS = dict(multiple_lines=TEXT)


def _customer_source_table(name: str, **columns: DataType) -> Table:
    return Table(
        name, build_schema(row_index=LONG, customer_id=TEXT, **columns), key=CUSTOMER_ID
    )


CONTRACTS = _customer_source_table(
    "contracts", begin_date=TEXT, end_date=TEXT, **_BILLING_COLUMNS
)
INTERNET = _customer_source_table("internet", **_INTERNET_COLUMNS)
PERSONAL = _customer_source_table("personal", **_PERSONAL_COLUMNS)
PHONE = _customer_source_table("phone", **_PHONE_COLUMNS)
CUSTOMER_DETAILS = (INTERNET, PERSONAL, PHONE)
CUSTOMER_SOURCES = (CONTRACTS, *CUSTOMER_DETAILS)

USERS_CHURN = Table(
    "users_churn",
    build_schema(
        id=LONG,
        customer_id=TEXT,
        begin_date=TIMESTAMP,
        end_date=TIMESTAMP,
        **_BILLING_COLUMNS,
        **_INTERNET_COLUMNS,
        **_PERSONAL_COLUMNS,
        **_PHONE_COLUMNS,
        target=INT,
    ),
    key=CUSTOMER_ID,
    unique=True,
    generated_id="id",
)
ALT_USERS_CHURN = USERS_CHURN.named("alt_users_churn")
CLEAN_USERS_CHURN = USERS_CHURN.named("clean_users_churn")

CUSTOMER_IDS = ("id", CUSTOMER_ID)
CHARGES = ("monthly_charges", "total_charges")
CONTRACT_DATES = ("begin_date", "end_date")
CUSTOMER_ATTRIBUTES = tuple(
    name for name in USERS_CHURN.columns if name not in CUSTOMER_IDS
)
TEXT_FEATURES = tuple(
    name for name in CUSTOMER_ATTRIBUTES if USERS_CHURN.schema[name].dataType == TEXT
)

PROJECTS = Table(
    "projects",
    build_schema(
        row_index=LONG,
        id=TEXT,
        project_name=TEXT,
        countryname=TEXT,
        boardapprovaldate=TEXT,
        closingdate=TEXT,
        sector1=TEXT,
        totalamt=TEXT,
    ),
    key="id",
)
COUNTRY_CODES = Table(
    "country_codes", build_schema(code=TEXT, name=TEXT, official_name=TEXT)
)
LOOKUP_FILES = Table("lookup_files", build_schema(file_name=TEXT, body=TEXT))

FIRST_YEAR, LAST_YEAR = 1960, 2017
YEARS = tuple(str(year) for year in range(FIRST_YEAR, LAST_YEAR + 1))
COUNTRY_KEYS = ("country_name", "country_code")
INDICATOR_KEYS = (*COUNTRY_KEYS, "indicator_name", "indicator_code")
INDICATORS = ("vvp", "population", "electricity", "rural")


def _wide_indicator_table(
    name: str, first_year: int, last_year: int, **leading_cols: DataType
) -> Table:
    year_cols = {f"y{year}": DOUBLE for year in range(first_year, last_year + 1)}
    return Table(
        name,
        build_schema(
            row_index=LONG,
            **leading_cols,
            **dict.fromkeys(INDICATOR_KEYS, TEXT),
            **year_cols,
        ),
    )


def _with_integer_years(table: Table) -> Table:
    column_types = {
        field.name: LONG if field.dataType == DOUBLE else field.dataType
        for field in table.schema
    }
    return replace(table, schema=build_schema(**column_types))


COUNTRY_INDICATORS = _wide_indicator_table(
    "country_indicators", FIRST_YEAR, LAST_YEAR, series=TEXT
)
# The series of COUNTRY_INDICATORS, for sources that store each one in a separate table.
SINGLE_INDICATORS = tuple(
    _wide_indicator_table(name, FIRST_YEAR, LAST_YEAR)
    for name in INDICATORS
    if name != "population"
)
POPULATION_SLICES = (
    _wide_indicator_table("population_1960_1980", 1960, 1980),
    _with_integer_years(_wide_indicator_table("population_1981_2000", 1981, 2000)),
    _wide_indicator_table("population_2001_2017", 2001, 2017),
)

PROJECT_INDICATORS = Table(
    "project_indicators",
    build_schema(
        id=LONG,
        project_id_alt=TEXT,
        countryname_off=TEXT,
        countryname=TEXT,
        countrycode=TEXT,
        sector1=TEXT,
        year=TEXT,
        year_close=TEXT,
        totalamt=DOUBLE,
        **dict.fromkeys(INDICATORS, DOUBLE),
        target=INT,
    ),
    key=PROJECT_ID,
    unique=True,
    generated_id="id",
)
