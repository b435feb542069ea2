"""Streaming jobs that keep project data up to date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import get_columns_by_type
from tablewright.operators.profiling import blank_counts
from tablewright.plans.projects.countries import (
    CountryDirectory,
    count_projects_by_country,
    with_spelling_key,
)
from tablewright.plans.projects.dataset import enrich_records, build_project_lookups
from tablewright.plans.projects.inputs import ProjectInputs
from tablewright.plans.projects.records import clean_records
from tablewright.runtime import checkpoint
from tablewright.schemas import PROJECT_ID, PROJECTS, ROW_INDEX
from tablewright.streaming.jobs import StreamJob
from tablewright.streaming.lookups import BatchLookup
from tablewright.streaming.sinks import AppendTable, LatestTable


def upsert_project_dataset(
    projects: DataFrame, inputs: ProjectInputs, path: str
) -> StreamJob:
    """Upsert the latest cleaned and enriched record for each project. Countries and indicators are read once.

    Records with a null id are appended to the ``rejected`` table under ``path``. If a lookup is too large to
    broadcast, each batch's country names are counted and resolved once, then used instead of the full records to
    prune the lookups and detect hot keys.
    """
    sink = LatestTable(inputs.spark, path, [PROJECT_ID], ROW_INDEX)
    rejected_sink = AppendTable(inputs.spark, f"{path}/rejected")
    countries, indicators = build_project_lookups(inputs)
    country_codes, indicators = map(BatchLookup.of, (countries.register, indicators))

    def upsert_batch(batch_df: DataFrame) -> None:
        directory, resolved_names = countries, None
        if not (countries.fits_broadcast and indicators.whole.fits_broadcast):
            name_counts_df = checkpoint(count_projects_by_country(batch_df))
            directory = CountryDirectory(
                countries.listed,
                country_codes.for_batch(with_spelling_key(name_counts_df)),
            )
            resolved_names = directory.resolve_usage(name_counts_df)
        cleaned_df = clean_records(batch_df, directory, names=resolved_names)
        sink.upsert(
            enrich_records(
                cleaned_df,
                indicators.for_batch(
                    cleaned_df if resolved_names is None else resolved_names
                ),
                resolved_names,
            )
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Run sequentially: concurrent writes would both read the source files before the batch is cached.
        rejected_sink.append(batch_df.filter(F.col(PROJECTS.key).isNull()), batch_id)
        upsert_batch(batch_df)

    return StreamJob(inputs.spark, sink.writer(projects, process_batch), sink.read)


def track_blank_values(rows: DataFrame, path: str) -> StreamJob:
    """Maintain running counts of nulls and empty strings for each string column."""
    sink = LatestTable(rows.sparkSession, path, ["column_name"], "row_count")
    writer = sink.writer(
        blank_counts(rows, get_columns_by_type(rows, "text")),
        lambda counts_df, _: sink.upsert(counts_df),
    )
    return StreamJob(sink.spark, writer.outputMode("complete"), sink.read)
