"""Readers for the two manually maintained JSON lookup files of country names.

A missing or malformed file is treated as empty and logged as a warning instead of failing the job.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from tablewright.schemas import TEXT, build_schema
from tablewright.sources.json_documents import parse_document, read_documents

# JSON object mapping country names to codes that override those in the country code reference table.
OVERRIDES_FILE = "country_overrides.json"
# JSON object whose non_countries field lists region names.
NON_COUNTRIES_FILE = "non_countries.json"

log = logging.getLogger(__name__)


def read_lookup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lookup files in ``folder`` into a DataFrame with the ``lookup_files`` schema."""
    return (
        read_documents(spark, folder)
        .filter(F.col("file_name").isin(OVERRIDES_FILE, NON_COUNTRIES_FILE))
        .drop("file_path")
    )


def parse_lookup_entries(documents_df: DataFrame) -> DataFrame:
    """Parse documents into ``(file_name, name, code)`` rows, keeping the last entry for each name in each file."""
    exploded_df = documents_df.select(
        "file_name", F.posexplode(_parse_entries()).alias("position", "entry")
    )
    entries_df = exploded_df.select("file_name", "position", "entry.*").filter(
        F.col("name").isNotNull()
    )
    return entries_df.groupBy("file_name", "name").agg(
        F.max_by("code", "position").alias("code")
    )


def report_unusable_documents(documents_df: DataFrame) -> dict[str, str]:
    """Log a warning for each ``absent`` or ``malformed`` lookup file and return those statuses by file name."""
    expected_files = (OVERRIDES_FILE, NON_COUNTRIES_FILE)
    validated_df = documents_df.select(
        "file_name", _parse_entries().isNotNull().alias("sound")
    )
    status_df = validated_df.agg(
        *(
            F.bool_and(F.when(F.col("file_name") == name, F.col("sound")))
            for name in expected_files
        )
    )
    problems = {
        name: "absent" if is_valid is None else "malformed"
        for name, is_valid in zip(expected_files, status_df.first())
        if not is_valid
    }
    for name, problem in problems.items():
        log.warning("lookup document %s is %s and has no entries", name, problem)
    return problems


def _parse_entries() -> Column:
    def build_entry(name: Column, code: Column) -> Column:
        return F.struct(name.alias("name"), code.cast("string").alias("code"))

    file_name = F.col("file_name")
    body = F.col("body")
    overrides = F.map_entries(parse_document(body, MapType(TEXT, TEXT)))
    regions = parse_document(body, build_schema(non_countries=ArrayType(TEXT)))[
        "non_countries"
    ]
    override_entries = F.transform(
        overrides, lambda pair: build_entry(pair["key"], pair["value"])
    )
    region_entries = F.transform(regions, lambda name: build_entry(name, F.lit(None)))
    return F.when(file_name == OVERRIDES_FILE, override_entries).when(
        file_name == NON_COUNTRIES_FILE, region_entries
    )
