"""Streaming jobs that keep customer data up to date. No job uses a watermark, so late rows are never dropped."""

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.ml.classifier import BoostedModel
from tablewright.ml.target_encoding import (
    compute_category_statistics,
    inference_encoding,
)
from tablewright.operators.imputation import apply_fill_values, fit_fill_values
from tablewright.operators.joins import Lookup
from tablewright.operators.keys import deduplicate_by_key
from tablewright.operators.outliers import IqrBounds, fit_iqr_bounds, is_within_bounds
from tablewright.plans.churn.dataset import (
    label_customers,
    join_latest_customer_rows,
    read_sources,
)
from tablewright.plans.churn.features import CONTRACT_CATEGORIES
from tablewright.runtime import run_concurrently
from tablewright.schemas import (
    CHARGES,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_DETAILS,
    CUSTOMER_ID,
    ROW_INDEX,
    TARGET,
    USERS_CHURN,
)
from tablewright.sources import Store
from tablewright.streaming.jobs import LARGE_STATE_CONF, StreamJob, load_or_fit
from tablewright.streaming.lookups import BatchLookup
from tablewright.streaming.sinks import AppendTable, LatestTable

CLEANED_CONTRACT_COLUMNS = ("type", "paperless_billing", "payment_method", *CHARGES)


def _build_customer_details_lookup(source: Store) -> BatchLookup:
    return BatchLookup.of(
        Lookup.of(
            join_latest_customer_rows(read_sources(source, CUSTOMER_DETAILS)),
            [CUSTOMER_ID],
        )
    )


def upsert_churn_dataset(contracts: DataFrame, source: Store, path: str) -> StreamJob:
    """Upsert one labelled row per customer from a stream of contracts. The other sources are read once.

    Rows with a null customer id are appended to the ``rejected`` table under ``path``.
    """
    sink = LatestTable(source.spark, path, [CUSTOMER_ID], ROW_INDEX)
    rejected_sink = AppendTable(source.spark, f"{path}/rejected")
    details_lookup = _build_customer_details_lookup(source)

    def upsert_batch(batch_df: DataFrame) -> None:
        latest_df = deduplicate_by_key(
            batch_df.filter(F.col(CUSTOMER_ID).isNotNull()), [CUSTOMER_ID], ROW_INDEX
        )
        customers_df = label_customers(
            details_lookup.for_batch(batch_df).attach(latest_df)
        )
        sink.upsert(customers_df.select(CUSTOMER_ID, *CUSTOMER_ATTRIBUTES, ROW_INDEX))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_key_df = batch_df.filter(F.col(CUSTOMER_ID).isNull())
        run_concurrently(
            source.spark,
            lambda: upsert_batch(batch_df),
            lambda: rejected_sink.append(null_key_df, batch_id),
        )

    return StreamJob(source.spark, sink.writer(contracts, process_batch), sink.read)


def score_contracts(
    contracts: DataFrame, source: Store, model_path: str, path: str
) -> StreamJob:
    """Score each incoming contract with the saved churn model and append the result."""
    spark = source.spark
    sink = AppendTable(spark, path)
    model, details_lookup = run_concurrently(
        spark,
        lambda: BoostedModel.load(model_path),
        lambda: _build_customer_details_lookup(source),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = model.transform(details_lookup.for_batch(batch_df).attach(batch_df))
        sink.append(
            scored_df.select(ROW_INDEX, CUSTOMER_ID, "score", "prediction"), batch_id
        )

    return StreamJob(spark, sink.writer(contracts, process_batch), sink.read)


def clean_contracts(contracts: DataFrame, source: Store, path: str) -> StreamJob:
    """Append each incoming contract with missing values imputed and an ``is_outlier`` flag added.

    Fill values and IQR bounds are fitted on the source's churn dataset at the first start and reused on restarts.
    """
    spark = source.spark

    def fit_rules() -> dict:
        churn_df = source.read(USERS_CHURN)
        fill_values, iqr_bounds = run_concurrently(
            spark,
            lambda: fit_fill_values(churn_df, CLEANED_CONTRACT_COLUMNS),
            lambda: fit_iqr_bounds(churn_df, CHARGES),
        )
        return {
            "fill_values": fill_values,
            "fences": {name: asdict(bounds) for name, bounds in iqr_bounds.items()},
        }

    rules = load_or_fit(spark, f"{path}/rules", fit_rules)
    is_outlier = ~is_within_bounds(
        {name: IqrBounds(**bounds) for name, bounds in rules["fences"].items()}
    )
    imputed_df = apply_fill_values(contracts, rules["fill_values"])
    cleaned_df = imputed_df.select(
        ROW_INDEX,
        CUSTOMER_ID,
        *CLEANED_CONTRACT_COLUMNS,
        is_outlier.alias("is_outlier"),
    )
    writer = cleaned_df.writeStream.format("parquet").options(
        path=f"{path}/rows", checkpointLocation=f"{path}/progress"
    )
    return StreamJob(
        spark,
        writer,
        lambda: spark.read.schema(cleaned_df.schema).parquet(f"{path}/rows"),
    )


def track_duplicate_customers(customers: DataFrame, path: str) -> StreamJob:
    """Maintain the minimum id, maximum id and size of each group of customers with identical attributes."""
    aggregates = {
        "first_id": F.min("id"),
        "last_id": F.max("id"),
        "group_size": F.count("*"),
    }
    groups_df = customers.groupBy(*CUSTOMER_ATTRIBUTES).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    # Groups only grow, so the row with the largest size is a group's latest state.
    sink = LatestTable(customers.sparkSession, path, CUSTOMER_ATTRIBUTES, "group_size")
    writer = sink.writer(
        groups_df.filter(F.col("group_size") > 1),
        lambda updates_df, _: sink.upsert(updates_df),
    )
    return StreamJob(
        sink.spark,
        writer.outputMode("update"),
        lambda: sink.read().select(*aggregates),
        LARGE_STATE_CONF,
    )


def track_target_statistics(customers: DataFrame, path: str) -> StreamJob:
    """Maintain target statistics for each contract type and payment method.

    Only counts are stored. The ``encoded`` value depends on the global mean, which changes with every batch, so it
    is computed on read rather than rewritten for all categories.
    """
    sink = LatestTable(
        customers.sparkSession, path, ["column_name", "value"], "row_count"
    )
    statistics_df = compute_category_statistics(customers, CONTRACT_CATEGORIES, TARGET)
    writer = sink.writer(statistics_df, lambda updates_df, _: sink.upsert(updates_df))

    def read_result() -> DataFrame:
        counts_df = sink.read()
        prior = counts_df.select(F.sum("positives") / F.sum("row_count")).scalar()
        return counts_df.withColumn(
            "encoded", inference_encoding(F.col("positives"), F.col("row_count"), prior)
        )

    return StreamJob(
        sink.spark, writer.outputMode("update"), read_result, LARGE_STATE_CONF
    )
