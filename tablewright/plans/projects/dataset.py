"""Build the project dataset: each project's latest clean record joined to its country's approval-year indicators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.classifier import BoostedClassifier, Boosting
from tablewright.ml.validation import fit_and_predict_holdout
from tablewright.operators.cleaning import clean
from tablewright.operators.joins import Lookup
from tablewright.operators.keys import deduplicate_by_key
from tablewright.operators.reshape import union_all
from tablewright.plans.projects.countries import (
    CountryDirectory,
    count_projects_by_country,
)
from tablewright.plans.projects.indicators import build_country_series
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.plans.projects.records import clean_records
from tablewright.plans.runs import Run, RunOptions
from tablewright.runtime import run_concurrently, materialize
from tablewright.schemas import (
    FIRST_YEAR,
    INDICATORS,
    PROJECT_ID,
    PROJECT_INDICATORS,
    PROJECTS,
    ROW_INDEX,
    TARGET,
    YEARS,
    Table,
)
from tablewright.sources import Folder, Store

PROJECT_NUMERIC_COLUMNS = ("totalamt", *INDICATORS)
PROJECT_CATEGORICAL_COLUMNS = ("countrycode", "sector1", "year")
STAGE_RETRIES = 2


def build_indicator_lookup(country_series: DataFrame) -> Lookup:
    """Build a lookup by country code from the output of ``build_country_series``.

    If several names share a code, keep the one with the latest gross output (``vvp``) row.
    """
    non_null_df = country_series.filter(F.col("countrycode").isNotNull())
    return Lookup.of(
        deduplicate_by_key(non_null_df, ["countrycode"], ROW_INDEX).drop(ROW_INDEX),
        ["countrycode"],
    )


def build_project_lookups(inputs: ProjectInputs) -> tuple[CountryDirectory, Lookup]:
    """Build the country and indicator lookups required by ``clean_records`` and ``enrich_records``."""
    countries, indicators = run_concurrently(
        inputs.spark,
        lambda: CountryDirectory.build(inputs),
        lambda: build_indicator_lookup(build_country_series(inputs)),
    )
    return countries, indicators


def build_enriched_projects(
    projects: DataFrame, countries: CountryDirectory, indicators: Lookup
) -> DataFrame:
    """Clean and enrich raw project records. If a join needs hot key detection, resolve country names once up front."""
    resolved_names = None
    if not (countries.fits_broadcast and indicators.fits_broadcast):
        resolved_names = countries.resolve_usage(count_projects_by_country(projects))
    return enrich_records(
        clean_records(projects, countries, resolved_names), indicators, resolved_names
    ).drop(ROW_INDEX)


def enrich_records(
    records: DataFrame, indicators: Lookup, code_counts: DataFrame | None = None
) -> DataFrame:
    """Join the latest clean record for each project ID to its indicators, keeping the record's ``row_index``."""
    latest_df = deduplicate_by_key(
        records.filter(F.col("id").isNotNull()), ["id"], ROW_INDEX
    )
    renamed_df = latest_df.withColumnsRenamed(
        {"id": PROJECT_ID, "countryname": "countryname_off"}
    )
    joined_df = indicators.attach(
        renamed_df, skewed_like=records if code_counts is None else code_counts
    )
    year_index = _year_index()
    approval_year_values = {name: F.get(name, year_index) for name in INDICATORS}
    approval_year_values["countryname"] = F.when(
        year_index.isNotNull(), F.col("countryname")
    )
    output_columns = (
        name
        for name in PROJECT_INDICATORS.columns
        if name != PROJECT_INDICATORS.generated_id
    )
    return joined_df.withColumns(approval_year_values).select(
        *output_columns, ROW_INDEX
    )


def _year_index() -> Column:
    """Return the approval year's index in the indicator arrays, or null if the year is out of range."""
    year = F.col("year")
    return F.when(year.between(YEARS[0], YEARS[-1]), year.try_cast("int") - FIRST_YEAR)


def load_project_indicators(
    inputs: ProjectInputs,
    destination: Store,
    table: Table = PROJECT_INDICATORS,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Build the project dataset, upsert it into ``table`` and return that table.

    A failed stage is retried up to twice. Completed stages are not rerun on retry or when the run is resumed.
    """
    with Run(
        inputs.spark,
        "load_project_indicators",
        options.beside(destination),
        STAGE_RETRIES,
    ) as run:
        has_null_code = F.col("countrycode").isNull()

        def transform() -> DataFrame:
            transform_inputs = run_concurrently(
                run.spark,
                lambda: inputs.read(PROJECTS),
                lambda: CountryDirectory.build(inputs),
                lambda: build_indicator_lookup(run.output("countries")),
            )
            return build_enriched_projects(*transform_inputs)

        run_concurrently(
            run.spark,
            lambda: run.stage("create", lambda: destination.create(table)),
            lambda: run.stage(
                "countries",
                lambda: build_country_series(inputs),
                null_codes=has_null_code,
            ),
            lambda: run.set_aside({PROJECTS.name: inputs.read(PROJECTS)}, PROJECTS.key),
        )
        run.stage("transform", transform, null_codes=has_null_code)
        run.stage(
            "load",
            lambda: run.load(
                destination, table, run.output("transform"), is_stored=True
            ),
        )
    return destination.read(table)


def project_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the enriched project dataset from the current sources without loading it into a table."""
    inputs = ProjectInputs.at(spark, folder)
    return build_enriched_projects(
        inputs.read(PROJECTS), *build_project_lookups(inputs)
    )


def project_indicators_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the project dataset into a new scratch table and return that table."""
    inputs = ProjectInputs.at(spark, folder)
    return load_project_indicators(
        inputs, Folder.scratch(spark), options=RunOptions.scratch(spark)
    )


def project_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single row with the row counts and null key counts at each step of the project load.

    The join size is computed from per-code counts without running the join.
    """
    inputs = ProjectInputs.at(spark, folder)
    projects = inputs.read(PROJECTS)
    countries, country_series = run_concurrently(
        spark,
        lambda: CountryDirectory.build(inputs),
        lambda: build_country_series(inputs),
    )
    records = clean_records(projects, countries)
    combined_df = union_all(
        [
            records.select(
                "countrycode", F.lit(1).alias("records"), _year_index().alias("dated")
            ),
            country_series.select("countrycode", F.lit(1).alias("names")),
        ]
    )
    code_counts = combined_df.groupBy("countrycode").agg(
        *(F.count(name).alias(name) for name in combined_df.columns[1:])
    )
    record_count = F.col("records")
    in_range_count = F.col("dated")
    name_count = F.col("names")
    has_null_code = F.col("countrycode").isNull()
    matched_count = F.when(name_count > 0, in_range_count).otherwise(0)
    metrics = {
        "clean_rows": record_count,
        "panel_rows": name_count * len(YEARS),
        "project_null_codes": F.when(has_null_code, record_count),
        "panel_null_codes": F.when(has_null_code, name_count * len(YEARS)),
        "matched_rows": matched_count,
        "joined_rows": record_count + matched_count * (name_count - 1),
    }
    return code_counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items())
    ).select(
        projects.agg(F.count("*")).scalar().alias("source_rows"),
        "*",
        records.agg(F.count_distinct("id")).scalar().alias("loaded_rows"),
    )


def clean_project_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Return the project dataset with duplicates and outliers removed and missing numeric and sector values imputed."""
    dataset = project_dataset(spark, folder)
    return clean(dataset, [PROJECT_ID], fill=[*PROJECT_NUMERIC_COLUMNS, "sector1"]).kept


def project_closure_model(
    spark: SparkSession, folder: str, boosting: Boosting = Boosting()
) -> DataFrame:
    """Predict each project's probability of having a closing date, holding out 25% of the data from training."""
    classifier = BoostedClassifier(
        PROJECT_CATEGORICAL_COLUMNS,
        PROJECT_NUMERIC_COLUMNS,
        TARGET,
        PROJECT_ID,
        boosting,
        find_binary=False,
    )
    dataset = materialize(
        project_dataset(spark, folder).select(*classifier.input_columns)
    )
    return fit_and_predict_holdout(classifier, dataset)[1]
