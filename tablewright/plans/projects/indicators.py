"""Yearly country indicators: gross output (``vvp``), population, electricity access and rural share.

Countries are deduplicated, joined and gap-filled while each is still a single row with an array of yearly values.
The arrays are exploded to one row per year only after all shuffles.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import double
from tablewright.operators import series
from tablewright.operators.distributions import describe_groups
from tablewright.operators.joins import Lookup
from tablewright.operators.keys import (
    EARLIEST,
    join_deduplicated_sources,
    deduplicate_by_key,
)
from tablewright.operators.reshape import union_all
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.schemas import (
    COUNTRY_INDICATORS,
    COUNTRY_KEYS,
    INDICATOR_KEYS,
    INDICATORS,
    POPULATION_SLICES,
    ROW_INDEX,
    YEARS,
)
from tablewright.sources import read_table
from tablewright.sources.lookup_documents import (
    NON_COUNTRIES_FILE,
    parse_lookup_entries,
)


def read_population(
    spark: SparkSession, early_location: str, middle_location: str, late_location: str
) -> DataFrame:
    """Read the three population slices, each from its own folder or database, as one row per source row and year."""
    slices = (
        read_table(spark, location, table)
        for location, table in zip(
            (early_location, middle_location, late_location), POPULATION_SLICES
        )
    )
    long_df = union_all(
        series.unpivot_years(df, [ROW_INDEX, *COUNTRY_KEYS]) for df in slices
    )
    return long_df.select("year", ROW_INDEX, *COUNTRY_KEYS, "value")


def join_period_slices(slices: Sequence[DataFrame]) -> DataFrame:
    """Return one row per key in the first slice, with the yearly values of all slices concatenated in ``cells``.

    This behaves like a chain of left joins: a key missing from one slice also gets nulls for all later slices.
    For duplicate keys, the earliest row is kept.
    """
    packed_slices = {
        f"slice_{index}": _pack_year_columns(df, INDICATOR_KEYS)
        for index, df in enumerate(slices)
    }
    all_matched, period_arrays = F.lit(True), []
    for name, df in zip(packed_slices, slices):
        all_matched &= F.col(name).isNotNull()
        null_array = F.array_repeat(double(None), len(series.year_columns(df)))
        period_arrays.append(
            F.when(all_matched, F.col(name)["cells"]).otherwise(null_array)
        )
    joined_df = join_deduplicated_sources(
        packed_slices, INDICATOR_KEYS, ROW_INDEX, EARLIEST
    ).filter(F.col("slice_0").isNotNull())
    return joined_df.select(
        f"slice_0.{ROW_INDEX}", *INDICATOR_KEYS, F.concat(*period_arrays).alias("cells")
    )


def build_country_series(inputs: ProjectInputs) -> DataFrame:
    """Return one row per country present in all four indicators, with a gap-filled array over ``YEARS`` for each.

    ``row_index`` comes from the country's gross output (``vvp``) row.
    """
    other_series_df = _pack_year_columns(
        inputs.indicators(), ["series", *COUNTRY_KEYS]
    ).filter(F.col("series") != "population")
    population_df = join_period_slices(inputs.population_slices()).withColumn(
        "series", F.lit("population")
    )
    row_index_by_series = {
        name: F.when(F.col("series") == name, F.col(ROW_INDEX)) for name in INDICATORS
    }
    earliest_values = (
        F.min_by("cells", row_index_by_series[name]).alias(name) for name in INDICATORS
    )
    countries = (
        union_all([other_series_df, population_df])
        .groupBy(*COUNTRY_KEYS)
        .agg(*earliest_values, F.min(row_index_by_series["vvp"]).alias(ROW_INDEX))
        .dropna(subset=list(INDICATORS))
    )
    return _exclude_regions(countries, inputs).select(
        F.col("country_name").alias("countryname"),
        F.col("country_code").alias("countrycode"),
        *(series.fill_gaps(F.col(name)).alias(name) for name in INDICATORS),
        ROW_INDEX,
    )


def _pack_year_columns(wide_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return wide_df.select(
        ROW_INDEX, *keys, series.year_values_array(wide_df).alias("cells")
    )


def _exclude_regions(countries: DataFrame, inputs: ProjectInputs) -> DataFrame:
    region_entries = parse_lookup_entries(
        inputs.documents().filter(F.col("file_name") == NON_COUNTRIES_FILE)
    )
    regions = region_entries.select(
        F.col("name").alias("country_name"), F.lit(True).alias("is_region")
    )
    return (
        Lookup.of(regions, ["country_name"])
        .attach(countries)
        .filter(F.col("is_region").isNull())
        .drop("is_region")
    )


def _build_filled_indicators(inputs: ProjectInputs) -> DataFrame:
    keys = ["series", *COUNTRY_KEYS]
    countries = deduplicate_by_key(
        _pack_year_columns(inputs.indicators(), keys), keys, ROW_INDEX, EARLIEST
    )
    return series.explode_filled_series(
        _exclude_regions(countries, inputs).drop(ROW_INDEX), YEARS, "cells"
    )


def unpivot_years(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide indicator table to one row per source row and year, keeping missing values."""
    return series.unpivot_years(
        read_table(spark, folder, COUNTRY_INDICATORS),
        [ROW_INDEX, "series", *COUNTRY_KEYS],
    )


def describe_indicator_years(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the coverage and distribution of the raw values for each indicator and year."""
    return describe_groups(unpivot_years(spark, folder), ["series", "year"], "value")


def population_stitched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the yearly population from the three joined slices, without gap filling."""
    joined_df = join_period_slices(ProjectInputs.at(spark, folder).population_slices())
    return series.explode_years(
        joined_df.withColumnRenamed("cells", "value"), YEARS, ["value"]
    )


def indicator_long(spark: SparkSession, folder: str) -> DataFrame:
    """Return the gap-filled value and its ``origin`` for each indicator, country and year."""
    return _build_filled_indicators(ProjectInputs.at(spark, folder)).drop("carry_years")


def indicator_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reported, forward-filled, backward-filled and still missing values for each indicator and year."""
    column_by_origin = {
        "known": "known",
        "forward": "forward_filled",
        "backward": "backward_filled",
        "none": "still_missing",
    }
    return (
        _build_filled_indicators(ProjectInputs.at(spark, folder))
        .groupBy("series", "year")
        .agg(
            F.count("*").alias("countries"),
            *(
                F.count_if(F.col("origin") == origin).alias(name)
                for origin, name in column_by_origin.items()
            ),
            F.zeroifnull(F.max("carry_years")).alias("max_carry_years"),
        )
    )


def indicator_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per country and year, with a column for each of the four gap-filled indicators."""
    panel = series.explode_years(
        build_country_series(ProjectInputs.at(spark, folder)), YEARS, INDICATORS
    )
    return panel.select("countryname", "countrycode", "year", *INDICATORS, ROW_INDEX)
