"""Resolve the country names in project records to country codes.

A manual override that matches the name exactly takes precedence, even if it has no code. Other names are matched
case-insensitively against the country register. A second manually maintained list identifies regions, which are
not treated as countries even if they have a code.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import first_token
from tablewright.operators.joins import Lookup
from tablewright.operators.keys import SOURCE_ROW_COUNT_COL
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.runtime import checkpoint, run_concurrently
from tablewright.schemas import COUNTRY_CODES, PROJECTS
from tablewright.sources.lookup_documents import (
    NON_COUNTRIES_FILE,
    OVERRIDES_FILE,
    parse_lookup_entries,
    report_unusable_documents,
)


def parse_country_lookups(documents: DataFrame) -> DataFrame:
    """Return ``override`` (``''`` for no code) and ``is_region`` for each ``countryname`` in either lookup document."""
    file_name = F.col("file_name")
    override = F.max(F.when(file_name == OVERRIDES_FILE, F.coalesce("code", F.lit(""))))
    entries_by_name = parse_lookup_entries(documents).groupBy(
        F.col("name").alias("countryname")
    )
    return entries_by_name.agg(
        override.alias("override"),
        F.bool_or(file_name == NON_COUNTRIES_FILE).alias("is_region"),
    )


def build_spelling_lookup(register: DataFrame) -> DataFrame:
    """Map each lowercased code, name and official name to its smallest country code, in column ``registered``."""
    spellings = F.array(*(F.lower(name) for name in ("code", "name", "official_name")))
    exploded_df = register.select(
        F.explode(spellings).alias("spelling"), "code"
    ).filter(F.col("spelling").isNotNull())
    return exploded_df.groupBy("spelling").agg(F.min("code").alias("registered"))


def with_spelling_key(df: DataFrame) -> DataFrame:
    """Add ``spelling``, the lowercased ``countryname`` used as the join key for the country register."""
    return df.withColumn("spelling", F.lower("countryname"))


@dataclass(frozen=True)
class CountryDirectory:
    """The manual and country register lookups, computed once and reused across batches."""

    listed: Lookup
    register: Lookup

    @classmethod
    def build(cls, inputs: ProjectInputs) -> "CountryDirectory":
        documents = inputs.documents()
        manual_lookup, register_lookup, _ = run_concurrently(
            inputs.spark,
            lambda: Lookup.of(parse_country_lookups(documents), ["countryname"]),
            lambda: Lookup.of(
                build_spelling_lookup(inputs.read(COUNTRY_CODES)), ["spelling"]
            ),
            lambda: report_unusable_documents(documents),
        )
        return cls(manual_lookup, register_lookup)

    @property
    def fits_broadcast(self) -> bool:
        return self.listed.fits_broadcast and self.register.fits_broadcast

    def resolve(self, df: DataFrame, is_distinct: bool = False) -> DataFrame:
        """Look up ``countryname`` and add ``countrycode`` (``''`` if there is none), ``matched_by`` and ``is_region``.

        A lookup too large to broadcast needs an extra pass to detect hot keys. Set ``is_distinct`` to skip that pass
        when the names in ``df`` are unique.
        """
        keyed_df = with_spelling_key(df)
        if is_distinct:
            joined_df = self.register.attach_to_distinct(
                self.listed.attach_to_distinct(keyed_df)
            )
        else:
            joined_df = self.register.attach(
                self.listed.attach(keyed_df), skewed_like=keyed_df
            )
        override = F.col("override")
        registered = F.col("registered")
        matched_by = (
            F.when(override.isNotNull(), "override")
            .when(registered.isNotNull(), "register")
            .otherwise("none")
        )
        return joined_df.select(
            *df.columns,
            F.coalesce(override, registered, F.lit("")).alias("countrycode"),
            matched_by.alias("matched_by"),
            F.coalesce("is_region", F.lit(False)).alias("is_region"),
        )

    def resolve_usage(self, project_counts: DataFrame) -> DataFrame:
        """Resolve and checkpoint the output of ``count_projects_by_country``.

        The result identifies which names and codes are needed and which are hot keys.
        """
        return checkpoint(
            self.resolve(
                project_counts.withColumnRenamed("project_rows", SOURCE_ROW_COUNT_COL),
                is_distinct=True,
            )
        )


def count_projects_by_country(projects: DataFrame) -> DataFrame:
    """Count project rows by their first listed country, returning ``countryname`` and ``project_rows``."""
    non_null_df = projects.filter(F.col("countryname").isNotNull())
    return non_null_df.groupBy(
        first_token(F.col("countryname")).alias("countryname")
    ).agg(F.count("*").alias("project_rows"))


def resolve_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each project country name with its code and match source, to help identify missing overrides."""
    inputs = ProjectInputs.at(spark, folder)
    resolved_df = CountryDirectory.build(inputs).resolve(
        count_projects_by_country(inputs.read(PROJECTS))
    )
    return resolved_df.select(
        "countryname", "countrycode", "matched_by", "project_rows"
    )


def lookup_entry_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count the project rows that match each entry in the two lookup documents."""
    inputs = ProjectInputs.at(spark, folder)
    documents = inputs.documents()
    report_unusable_documents(documents)
    project_counts = count_projects_by_country(inputs.read(PROJECTS)).withColumnRenamed(
        "countryname", "name"
    )
    entries = parse_lookup_entries(documents).join(project_counts, "name", "left")
    return entries.select(
        "file_name", "name", "code", F.zeroifnull("project_rows").alias("project_rows")
    )
