"""Command-line interface with one subcommand per job. A location is a directory path, or a jdbc: or sqlite: URL."""

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright import schemas
from tablewright.ml.classifier import Boosting
from tablewright.plans import inventory
from tablewright.plans.churn import cleaning, dataset, extracts, model, profile, quality
from tablewright.plans.projects import countries, indicators, records
from tablewright.plans.projects import dataset as project_dataset
from tablewright.plans.projects.inputs import ProjectInputs, build_mapped_sources
from tablewright.plans.runs import Run, RunOptions, StagedLoad
from tablewright.session import build_session
from tablewright.sources import open_store
from tablewright.sources.versions import Versions
from tablewright.streaming import churn as churn_streams
from tablewright.streaming import projects as project_streams
from tablewright.streaming.jobs import StreamJob, read_file_stream

REPORT_FUNCTIONS = {
    "columns": inventory.source_column_info,
    "keys": inventory.repeated_key_check,
    "join-coverage": extracts.source_join_coverage,
    "planned-changes": dataset.churn_load_change_report,
    "quality": quality.churn_quality_audit,
    "cleaning-trace": cleaning.churn_cleaning_trace,
    "duplicates": quality.duplicate_customers_sorted,
    "outliers": quality.outlier_rows,
    "country-codes": countries.resolve_country_codes,
    "lookup-usage": countries.lookup_entry_usage,
    "dropped-projects": records.dropped_projects,
    "indicator-gaps": indicators.indicator_gap_report,
    "project-metrics": project_dataset.project_run_metrics,
}

ARGUMENT_SPECS = {
    "source": dict(help="location of the input tables"),
    "destination": dict(help="location of the tables to write"),
    "model": dict(help="folder of the saved model"),
    "output": dict(help="folder to write to"),
    "arrivals": dict(help="folder in which Parquet files arrive"),
    "table": dict(help="name of the table"),
    "path": dict(
        help="folder of a written table, of a saved model, or the 'rows' folder of a stream"
    ),
    "report": dict(choices=REPORT_FUNCTIONS),
    "--stage": dict(
        choices=StagedLoad.STAGES,
        action="append",
        default=[],
        help="do only this stage; repeatable",
    ),
    "--run-id": dict(help="name of the run; give an earlier one to resume it"),
    "--run-folder": dict(
        help="where runs keep stage outputs and rejected rows; by default DESTINATION/_runs"
    ),
    "--retry-delay": dict(
        type=float, default=300.0, help="seconds before a failed stage is retried"
    ),
    "--rounds": dict(type=int, default=Boosting.rounds, help="number of trees"),
    "--depth": dict(type=int, default=Boosting.depth, help="depth of each tree"),
    "--seed": dict(
        type=int,
        default=Boosting.seed,
        help="seed of the split, the encodings and the trees",
    ),
    "--max-bins": dict(
        type=int,
        default=Boosting.max_bins,
        help="into how many ranges a feature can be split",
    ),
    "--max-tree-rows": dict(
        type=int, help="grow the trees on a stratified sample of at most this many rows"
    ),
    "--sources": dict(
        type=Path,
        help="JSON file with the location, table name and column names of each source",
    ),
    "--elsewhere": dict(
        nargs=2,
        metavar=("TABLE", "LOCATION"),
        action="append",
        default=[],
        help="another source",
    ),
    "--lookups": dict(
        help="folder with the two JSON lookup documents, in place of the table lookup_files"
    ),
    "--every": dict(
        help="keep running and look for files at this interval, such as '1 minute'"
    ),
    "--files-per-batch": dict(type=int, help="the most files that one batch reads"),
}
RUN_ARGS = ("--run-id", "--run-folder", "--retry-delay")
LOAD_ARGS = ("source", "destination", *RUN_ARGS)
BOOSTING_ARGS = ("--rounds", "--depth", "--seed", "--max-bins", "--max-tree-rows")
PROJECT_INPUT_ARGS = ("--sources", "--elsewhere", "--lookups")
STREAM_ARGS = ("arrivals", "output", "--every", "--files-per-batch")

Handler = Callable[[SparkSession, Namespace], object]
_COMMANDS: dict[Handler, Sequence[str]] = {}


def command(*arg_names: str) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand of the same name, with the given arguments from ``ARGUMENT_SPECS``."""

    def register(handler: Handler) -> Handler:
        _COMMANDS[handler] = arg_names
        return handler

    return register


@command(*LOAD_ARGS)
def load_churn(spark: SparkSession, args: Namespace) -> None:
    """Build users_churn from the four customer sources."""
    dataset.load_churn_dataset(**_build_load_kwargs(spark, args))


@command(*LOAD_ARGS, "--stage")
def load_churn_staged(spark: SparkSession, args: Namespace) -> None:
    """Build alt_users_churn in resumable stages."""
    dataset.staged_churn_load(**_build_load_kwargs(spark, args)).execute(*args.stage)


@command(*LOAD_ARGS)
def clean_churn(spark: SparkSession, args: Namespace) -> None:
    """Build clean_users_churn from users_churn."""
    cleaning.load_clean_churn(**_build_load_kwargs(spark, args))


@command(*LOAD_ARGS, "--stage")
def clean_churn_staged(spark: SparkSession, args: Namespace) -> None:
    """Build clean_users_churn in resumable stages, preserving the IDs and duplicates of users_churn."""
    cleaning.staged_clean_load(**_build_load_kwargs(spark, args)).execute(*args.stage)


@command(*LOAD_ARGS)
def refresh_churn(spark: SparkSession, args: Namespace) -> None:
    """Build users_churn and then clean_users_churn."""
    cleaning.refresh_churn(**_build_load_kwargs(spark, args))


@command(*LOAD_ARGS, *PROJECT_INPUT_ARGS)
def load_projects(spark: SparkSession, args: Namespace) -> None:
    """Build project_indicators from projects and country statistics."""
    destination = open_store(spark, args.destination)
    project_dataset.load_project_indicators(
        _build_project_inputs(spark, args),
        destination,
        options=_build_run_options(args),
    )


@command("source", "output")
def profile_churn(spark: SparkSession, args: Namespace) -> None:
    """Write summary statistics, histograms and value counts for users_churn."""
    profile.write_churn_profile(open_store(spark, args.source), args.output)


@command("report", "source", "output")
def report(spark: SparkSession, args: Namespace) -> None:
    """Write the selected report as Parquet."""
    REPORT_FUNCTIONS[args.report](spark, args.source).write.parquet(args.output)


@command("source", "model", *BOOSTING_ARGS)
def train(spark: SparkSession, args: Namespace) -> None:
    """Evaluate the churn model on clean_users_churn, refit it on all rows and save it."""
    model.build_churn_model(
        open_store(spark, args.source), args.model, _build_boosting_params(args)
    ).show()


@command("source", "model", "output")
def score(spark: SparkSession, args: Namespace) -> None:
    """Score every customer in the sources with the saved model."""
    model.score_customers(open_store(spark, args.source), args.model).write.parquet(
        args.output
    )


@command(*LOAD_ARGS, "model", "output", *BOOSTING_ARGS)
def sources_to_scores(spark: SparkSession, args: Namespace) -> None:
    """Build both churn tables, train and save a model, and score every customer in the cleaned table."""
    scores_df = model.train_from_sources(
        model_path=args.model,
        boosting=_build_boosting_params(args),
        **_build_load_kwargs(spark, args),
    )
    scores_df.write.parquet(args.output)


@command("destination", "table")
def drop_table(spark: SparkSession, args: Namespace) -> None:
    """Drop a table by name."""
    open_store(spark, args.destination).drop(args.table)


@command("path")
def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """List superseded versions under a path, which are safe to delete once active readers have finished."""
    for version_dir in Versions(spark, args.path).superseded():
        print(version_dir)


@command("source", *STREAM_ARGS)
def stream_churn(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming contracts into the churn dataset."""
    contracts_df = _read_input_stream(spark, args, schemas.CONTRACTS)
    source = open_store(spark, args.source)
    _run_stream(
        churn_streams.upsert_churn_dataset(contracts_df, source, args.output), args
    )


@command("source", "model", *STREAM_ARGS)
def stream_scores(spark: SparkSession, args: Namespace) -> None:
    """Score incoming contracts with the saved model."""
    contracts_df = _read_input_stream(spark, args, schemas.CONTRACTS)
    source = open_store(spark, args.source)
    _run_stream(
        churn_streams.score_contracts(contracts_df, source, args.model, args.output),
        args,
    )


@command("source", *STREAM_ARGS)
def stream_cleaning(spark: SparkSession, args: Namespace) -> None:
    """Impute missing values and check for outliers in incoming contracts."""
    contracts_df = _read_input_stream(spark, args, schemas.CONTRACTS)
    source = open_store(spark, args.source)
    _run_stream(churn_streams.clean_contracts(contracts_df, source, args.output), args)


@command(*STREAM_ARGS)
def stream_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Find groups of duplicate customers in incoming users_churn rows."""
    _run_stream(
        churn_streams.track_duplicate_customers(
            _read_input_stream(spark, args, schemas.USERS_CHURN), args.output
        ),
        args,
    )


@command(*STREAM_ARGS)
def stream_categories(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update target encoding statistics from incoming users_churn rows."""
    _run_stream(
        churn_streams.track_target_statistics(
            _read_input_stream(spark, args, schemas.USERS_CHURN), args.output
        ),
        args,
    )


@command("source", *STREAM_ARGS, *PROJECT_INPUT_ARGS)
def stream_projects(spark: SparkSession, args: Namespace) -> None:
    """Upsert incoming project records into the project dataset."""
    projects_df = _read_input_stream(spark, args, schemas.PROJECTS)
    inputs = _build_project_inputs(spark, args)
    _run_stream(
        project_streams.upsert_project_dataset(projects_df, inputs, args.output), args
    )


@command(*STREAM_ARGS)
def stream_blanks(spark: SparkSession, args: Namespace) -> None:
    """Count null and empty values in incoming project records."""
    _run_stream(
        project_streams.track_blank_values(
            _read_input_stream(spark, args, schemas.PROJECTS), args.output
        ),
        args,
    )


def _build_run_options(args: Namespace) -> RunOptions:
    return RunOptions(args.run_folder, args.run_id, args.retry_delay)


def _build_load_kwargs(spark: SparkSession, args: Namespace) -> dict:
    source = open_store(spark, args.source)
    destination = open_store(spark, args.destination)
    return {
        "source": source,
        "destination": destination,
        "options": _build_run_options(args),
    }


def _build_boosting_params(args: Namespace) -> Boosting:
    return Boosting(
        args.rounds,
        args.depth,
        args.seed,
        max_bins=args.max_bins,
        max_tree_rows=args.max_tree_rows,
    )


def _build_project_inputs(spark: SparkSession, args: Namespace) -> ProjectInputs:
    source_overrides = {
        table: open_store(spark, location) for table, location in args.elsewhere
    }
    if args.sources:
        source_overrides |= build_mapped_sources(
            spark, json.loads(args.sources.read_text(encoding="utf-8"))
        )
    return ProjectInputs(open_store(spark, args.source), source_overrides, args.lookups)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table: schemas.Table
) -> DataFrame:
    return read_file_stream(spark, args.arrivals, table, args.files_per_batch)


def _run_stream(job: StreamJob, args: Namespace) -> None:
    with Run(job.spark, args.handler.__name__):
        job.start(args.every).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for name in arg_names:
            subparser.add_argument(name, **ARGUMENT_SPECS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    args.handler(
        SparkSession.getActiveSession()
        or build_session(f"tablewright {args.handler.__name__}"),
        args,
    )
