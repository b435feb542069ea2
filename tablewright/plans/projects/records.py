"""Clean raw project records, report dropped records and compute per-country statistics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_timestamp, year_text
from tablewright.functions.missing import (
    label_if_not_null,
    label_if_not_sentinel,
    sentinel_to_null,
)
from tablewright.functions.text import (
    first_token,
    parse_amount,
    strip_prefix,
    strip_suffix,
)
from tablewright.ml.target_encoding import with_ordered_encoding
from tablewright.operators.distributions import approx_group_quartiles
from tablewright.operators.joins import Lookup
from tablewright.operators.ordering import AscendingOrder
from tablewright.operators.outliers import grouped_iqr_report
from tablewright.operators.reshape import union_all
from tablewright.plans.projects.countries import CountryDirectory
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.runtime import checkpoint
from tablewright.schemas import PROJECTS, ROW_INDEX, TARGET
from tablewright.sources import read_table

# Source format for sectors: the sentinel for no sector, the delimiter after the name, and the prefix for retired ones.
NO_SECTOR = "!$!0"
SECTOR_DELIMITER = "!"
HISTORIC_SECTOR_MARKER = "(Historic)"


def sector_name(sector: Column) -> Column:
    """Extract the sector name, returning ``''`` for null input and null for the ``NO_SECTOR`` sentinel."""
    normalized = sentinel_to_null(F.coalesce(sector, F.lit("")), NO_SECTOR)
    return strip_prefix(
        strip_suffix(normalized, SECTOR_DELIMITER), HISTORIC_SECTOR_MARKER
    )


def clean_records(
    projects: DataFrame, countries: CountryDirectory, names: DataFrame | None = None
) -> DataFrame:
    """Parse and label the projects whose first listed country has a code and is not a region. Duplicates are kept.

    The target is 1 for a project with a closing date. Unknown years are ``''``.

    ``names`` is the output of ``resolve_usage`` for these projects. It is used in place of ``countries`` when that
    directory is too large to broadcast.
    """
    name = F.col("countryname")
    code = F.col("countrycode")
    # Null names never get a code. They are not counted in ``names``, so a join would shuffle them all to one task.
    non_null_df = (
        projects.drop("project_name")
        .filter(name.isNotNull())
        .withColumn("countryname", first_token(name))
    )
    is_country = (code != "") & ~F.col("is_region")
    if names is None or countries.fits_broadcast:
        valid_df = countries.resolve(non_null_df).filter(is_country)
    else:
        code_lookup = Lookup.of(
            names.filter(is_country).select(name, code), ["countryname"]
        )
        valid_df = code_lookup.attach(non_null_df, skewed_like=names).filter(
            code.isNotNull()
        )
    parsed_df = valid_df.select(
        ROW_INDEX,
        "id",
        "countryname",
        sector_name(F.col("sector1")).alias("sector1"),
        "countrycode",
        parse_amount(F.col("totalamt")).alias("totalamt"),
        year_text(F.col("boardapprovaldate")).alias("year"),
        year_text(F.col("closingdate")).alias("year_close"),
    )
    return parsed_df.withColumn(TARGET, label_if_not_sentinel(F.col("year_close"), ""))


def _read_amounts_by_country(spark: SparkSession, folder: str) -> DataFrame:
    country = first_token(F.col("countryname"))
    amount = parse_amount(F.col("totalamt"))
    non_null_df = read_table(spark, folder, PROJECTS).filter(
        F.col("countryname").isNotNull()
    )
    return non_null_df.select(country.alias("countryname"), amount.alias("amount"))


def clean_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the raw project records."""
    inputs = ProjectInputs.at(spark, folder)
    return clean_records(inputs.read(PROJECTS), CountryDirectory.build(inputs))


def dropped_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw records excluded from the loaded table, each with the first ``reason`` that applies."""
    inputs = ProjectInputs.at(spark, folder)
    raw_name = F.col("countryname")
    projects = inputs.read(PROJECTS).select(
        ROW_INDEX,
        "id",
        raw_name.alias("given"),
        first_token(raw_name).alias("countryname"),
    )
    drop_reason = (
        F.when(F.col("countrycode") == "", "no_code")
        .when(F.col("is_region"), "non_country")
        .when(F.col("id").isNull(), "no_id")
    )
    resolved_df = CountryDirectory.build(inputs).resolve(projects)
    records = resolved_df.select(
        ROW_INDEX,
        "id",
        F.col("given").alias("countryname"),
        drop_reason.alias("reason"),
    )
    # Match the latest revisions back on row_index to avoid skew: one id may have any number of revisions.
    latest_df = (
        records.filter(F.col("reason").isNull())
        .groupBy("id")
        .agg(F.max(ROW_INDEX).alias(ROW_INDEX))
    )
    combined_df = union_all(
        [records, latest_df.select(ROW_INDEX, F.lit(True).alias("loaded"))]
    )
    status_df = combined_df.groupBy(ROW_INDEX).agg(
        *(F.max(name).alias(name) for name in combined_df.columns[1:])
    )
    return (
        status_df.filter(F.col("loaded").isNull())
        .drop("loaded")
        .fillna({"reason": "superseded"})
    )


def project_amount_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles, IQR fences and outlier count of project amounts for each country."""
    return grouped_iqr_report(
        _read_amounts_by_country(spark, folder), ["countryname"], "amount"
    )


def approx_amount_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the quartiles of project amounts for each country, with a rank error of at most 1%."""
    return approx_group_quartiles(
        _read_amounts_by_country(spark, folder), ["countryname"], "amount"
    )


def project_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode each distinct record's country by how often that country's earlier projects have a closing date."""
    country = first_token(F.col("countryname")).alias("countryname")
    label = label_if_not_null(parse_timestamp(F.col("closingdate"))).alias(TARGET)
    records = checkpoint(
        read_table(spark, folder, PROJECTS).select(ROW_INDEX, country, label).distinct()
    )
    encoded_df = with_ordered_encoding(
        records, ["countryname"], TARGET, AscendingOrder(ROW_INDEX)
    )
    return encoded_df.toDF(*records.columns, "earlier_rows", "encoded")
