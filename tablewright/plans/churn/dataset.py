"""Build and upsert the churn dataset: one labelled row per customer, joined from four source tables.

The sources should be unique per customer but contain corrections, so each is deduplicated to the latest row.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import parse_dates
from tablewright.functions.missing import label_if_not_sentinel
from tablewright.operators.keys import (
    LATEST,
    join_deduplicated_sources,
    deduplicate_by_key,
)
from tablewright.operators.merging import assign_surrogate_keys, preview_upsert
from tablewright.operators.reshape import union_all
from tablewright.plans.churn.database_joins import current_customers_in_database
from tablewright.plans.runs import Run, RunOptions, StagedLoad
from tablewright.runtime import run_concurrently, materialize
from tablewright.schemas import (
    ALT_USERS_CHURN,
    CONTRACT_DATES,
    CONTRACTS,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_ID,
    CUSTOMER_SOURCES,
    INTERNET,
    ROW_INDEX,
    TARGET,
    USERS_CHURN,
    Table,
)
from tablewright.sources import Database, Folder, Store, open_store, read_table

# Sentinel value of end_date in the contracts source while a contract is active.
ACTIVE_CONTRACT_END_DATE = "No"


def read_sources(
    source: Store, tables: tuple[Table, ...] = CUSTOMER_SOURCES
) -> dict[str, DataFrame]:
    dfs = run_concurrently(
        source.spark, *(partial(source.read, table) for table in tables)
    )
    return {table.name: df for table, df in zip(tables, dfs)}


def join_latest_customer_rows(
    sources: Mapping[str, DataFrame], required: str | None = None
) -> DataFrame:
    """Join each customer's latest row from every source, keeping only customers in the ``required`` source if given."""
    non_null_key_sources = {
        name: df.filter(F.col(CUSTOMER_ID).isNotNull()) for name, df in sources.items()
    }
    joined = join_deduplicated_sources(
        non_null_key_sources, [CUSTOMER_ID], ROW_INDEX, LATEST, required
    )
    return joined.select(CUSTOMER_ID, *(f"{name}.*" for name in sources)).drop(
        ROW_INDEX
    )


def build_current_customers(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per customer with a contract, with nulls for unmatched sources. Dates remain strings."""
    return join_latest_customer_rows(sources, required=CONTRACTS.name)


def extract_customers(source: Store) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Return the current customers and, for each source table, a superset of its rows with a null customer id.

    For a database source, the join and the null-key filter are pushed down to avoid fetching entire tables.
    """
    if isinstance(source, Database) and all(
        map(source.can_match_keys, CUSTOMER_SOURCES)
    ):
        null_key_rows = {
            table.name: source.read_keyless(table) for table in CUSTOMER_SOURCES
        }
        return current_customers_in_database(source), null_key_rows
    sources = read_sources(source)
    return build_current_customers(sources), sources


def label_customers(customers: DataFrame) -> DataFrame:
    """Add the churn target (1 unless the contract is known to be active) and parse both dates as timestamps."""
    return parse_dates(
        customers.withColumn(
            TARGET, label_if_not_sentinel(F.col("end_date"), ACTIVE_CONTRACT_END_DATE)
        ),
        CONTRACT_DATES,
    )


def load_churn_dataset(
    source: Store,
    destination: Store,
    table: Table = USERS_CHURN,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Build the dataset from the sources, upsert it into ``table`` and return that table."""
    with Run(source.spark, "load_churn_dataset", options.beside(destination)) as run:
        customers, reject_candidates = extract_customers(source)
        batch, *_ = run_concurrently(
            run.spark,
            lambda: materialize(label_customers(customers)),
            lambda: destination.create(table),
            lambda: run.set_aside(reject_candidates, CUSTOMER_ID),
        )
        run.load(destination, table, batch, is_stored=True)
    return destination.read(table)


def staged_churn_load(
    source: Store,
    destination: Store,
    table: Table = ALT_USERS_CHURN,
    options: RunOptions = RunOptions(),
) -> StagedLoad:
    """Return the ``load_churn_dataset`` pipeline as independently runnable stages."""
    run = Run(source.spark, "staged_churn_load", options.beside(destination))

    def extract() -> DataFrame:
        customers, reject_candidates = extract_customers(source)
        run.set_aside(reject_candidates, CUSTOMER_ID)
        return customers

    return StagedLoad(run, destination, table, extract, label_customers)


def load_one_source(
    source: Store,
    destination: Store,
    source_table: Table,
    table: Table = USERS_CHURN,
    options: RunOptions = RunOptions(),
) -> DataFrame:
    """Upsert only the columns whose schema fields match in ``source_table`` and ``table``, and return ``table``."""
    with Run(source.spark, "load_one_source", options.beside(destination)) as run:
        source_df = source.read(source_table)
        key = table.key
        run_concurrently(
            run.spark,
            lambda: destination.create(table),
            lambda: run.set_aside({source_table.name: source_df}, key),
        )
        shared_columns = [
            field.name for field in source_table.schema if field in table.schema.fields
        ]
        latest = deduplicate_by_key(
            source_df.select(ROW_INDEX, *shared_columns).filter(F.col(key).isNotNull()),
            [key],
            ROW_INDEX,
        )
        run.load(destination, table, latest.drop(ROW_INDEX))
    return destination.read(table)


def churn_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Build the labelled dataset from the current sources without writing it."""
    customers = build_current_customers(read_sources(open_store(spark, folder)))
    return label_customers(customers).select(CUSTOMER_ID, *CUSTOMER_ATTRIBUTES)


def churn_dataset_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run the next load on a scratch copy of the stored dataset and return the result."""
    destination = Folder.scratch(spark, copy_of=folder)
    return load_churn_dataset(
        Folder(spark, folder), destination, options=RunOptions.scratch(spark)
    )


def churn_dataset_staged_load(spark: SparkSession, folder: str) -> DataFrame:
    """Populate a new scratch table with a staged load that stops before its last stage and is then resumed."""
    source = open_store(spark, folder)
    destination = Folder.scratch(spark)
    options = RunOptions.scratch(spark)
    staged_churn_load(source, destination, options=options).execute(
        "create", "extract", "transform"
    )
    staged_churn_load(source, destination, options=options).execute()
    return destination.read(ALT_USERS_CHURN)


def upsert_supplied_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert only the internet columns into a scratch copy of the stored dataset and return the result."""
    destination = Folder.scratch(spark, copy_of=folder)
    return load_one_source(
        Folder(spark, folder), destination, INTERNET, options=RunOptions.scratch(spark)
    )


def churn_load_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report how the next load would change each customer, without writing anything."""
    stored = read_table(spark, folder, USERS_CHURN)
    return preview_upsert(
        stored, churn_dataset(spark, folder), CUSTOMER_ID, show=[TARGET]
    )


def surrogate_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's surrogate key, keeping stored ids and assigning new ones in contract arrival order."""
    store = open_store(spark, folder)
    return assign_surrogate_keys(
        store.read(USERS_CHURN), store.read(CONTRACTS), CUSTOMER_ID, "id", ROW_INDEX
    )


def churn_table_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a reset on a scratch table, reporting whether it exists and its row count after each step."""
    customers = read_table(spark, folder, USERS_CHURN)
    store = Folder.scratch(spark)
    actions = {
        "create": lambda: store.create(USERS_CHURN),
        "load": lambda: store.upsert(USERS_CHURN, customers),
        "drop": lambda: store.drop(USERS_CHURN.name),
    }
    step_results = []
    for step, action in enumerate(
        ("create", "load", "create", "drop", "create"), start=1
    ):
        actions[action]()
        exists = store.exists(USERS_CHURN.name)
        count_df = (
            store.read(USERS_CHURN).agg(F.count("*").alias("row_count"))
            if exists
            else spark.range(1).select()
        )
        step_results.append(
            count_df.withColumns(
                {
                    "step": F.lit(step),
                    "action": F.lit(action),
                    "table_exists": F.lit(exists),
                }
            )
        )
    return union_all(step_results).select("step", "action", "table_exists", "row_count")
