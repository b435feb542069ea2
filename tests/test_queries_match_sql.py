"""Every query whose result SQL can state, compared with that statement.

Each runs on the sample tables, and on the awkward ones with broadcasting off so that the large-table paths run.
"""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from tablewright.plans import inventory, inventory_sql
from tablewright.plans.churn import (
    dataset,
    dataset_sql,
    extracts,
    extracts_sql,
    features,
    features_sql,
    profile,
    profile_sql,
    quality,
    quality_sql,
)
from tablewright.plans.projects import (
    countries,
    countries_sql,
    indicators,
    indicators_sql,
    records,
    records_sql,
)
from tablewright.plans.projects import dataset as projects
from tablewright.plans.projects import dataset_sql as projects_sql
from tests.support import assert_same_rows, executed_plan, collect_sorted_rows, run_sql

QUERIES = {
    dataset.churn_dataset: dataset_sql.CHURN_DATASET,
    dataset.churn_load_change_report: dataset_sql.CHURN_LOAD_CHANGE_REPORT,
    dataset.surrogate_id_assignment: dataset_sql.SURROGATE_ID_ASSIGNMENT,
    dataset.churn_table_reset: dataset_sql.CHURN_TABLE_RESET,
    extracts.schema_driven_join: extracts_sql.SCHEMA_DRIVEN_JOIN,
    extracts.source_join_coverage: extracts_sql.SOURCE_JOIN_COVERAGE,
    extracts.rejected_customer_rows: extracts_sql.REJECTED_CUSTOMER_ROWS,
    extracts.contract_dates_parse: extracts_sql.CONTRACT_DATES_PARSE,
    quality.duplicate_customers_sorted: quality_sql.DUPLICATE_CUSTOMERS_SORTED,
    quality.drop_all_duplicates: quality_sql.DROP_ALL_DUPLICATES,
    quality.imputation_values: quality_sql.IMPUTATION_VALUES,
    quality.fill_missing: quality_sql.FILL_MISSING,
    quality.iqr_fences: quality_sql.IQR_FENCES,
    quality.outlier_rows: quality_sql.OUTLIER_ROWS,
    quality.remove_outliers: quality_sql.REMOVE_OUTLIERS,
    quality.churn_quality_audit: quality_sql.CHURN_QUALITY_AUDIT,
    profile.churn_feature_profile: profile_sql.CHURN_FEATURE_PROFILE,
    profile.type_and_cardinality_counts: profile_sql.TYPE_AND_CARDINALITY_COUNTS,
    profile.describe_numeric: profile_sql.DESCRIBE_NUMERIC,
    profile.describe_dates: profile_sql.DESCRIBE_DATES,
    profile.numeric_histograms: profile_sql.NUMERIC_HISTOGRAMS,
    profile.category_value_counts: profile_sql.CATEGORY_VALUE_COUNTS,
    profile.preview_first_rows: profile_sql.PREVIEW_FIRST_ROWS,
    features.feature_matrix: features_sql.FEATURE_MATRIX,
    features.feature_matrix_new_rows: features_sql.FEATURE_MATRIX_NEW_ROWS,
    features.one_hot_binary: features_sql.ONE_HOT_BINARY,
    features.ordered_target_encode: features_sql.ORDERED_TARGET_ENCODE,
    features.target_encode_new_rows: features_sql.TARGET_ENCODE_NEW_ROWS,
    features.standard_scale: features_sql.STANDARD_SCALE,
    features.stratified_folds: features_sql.STRATIFIED_FOLDS,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.label_metrics: features_sql.LABEL_METRICS,
    features.score_roc_auc: features_sql.SCORE_ROC_AUC,
    countries.resolve_country_codes: countries_sql.RESOLVE_COUNTRY_CODES,
    countries.lookup_entry_usage: countries_sql.LOOKUP_ENTRY_USAGE,
    records.clean_projects: records_sql.CLEAN_PROJECTS,
    records.dropped_projects: records_sql.DROPPED_PROJECTS,
    records.project_amount_fences: records_sql.PROJECT_AMOUNT_FENCES,
    records.project_target_encode: records_sql.PROJECT_TARGET_ENCODE,
    indicators.unpivot_years: indicators_sql.UNPIVOT_YEARS,
    indicators.describe_indicator_years: indicators_sql.DESCRIBE_INDICATOR_YEARS,
    indicators.population_stitched: indicators_sql.POPULATION_STITCHED,
    indicators.indicator_long: indicators_sql.INDICATOR_LONG,
    indicators.indicator_gap_report: indicators_sql.INDICATOR_GAP_REPORT,
    indicators.indicator_panel: indicators_sql.INDICATOR_PANEL,
    projects.project_dataset: projects_sql.PROJECT_DATASET,
    projects.project_run_metrics: projects_sql.PROJECT_RUN_METRICS,
    projects.clean_project_dataset: projects_sql.CLEAN_PROJECT_DATASET,
    inventory.source_column_info: inventory_sql.SOURCE_COLUMN_INFO,
    inventory.repeated_key_check: inventory_sql.REPEATED_KEY_CHECK,
}
LOADS = {
    dataset.churn_dataset_load: dataset_sql.STORED_AFTER_LOAD,
    dataset.churn_dataset_staged_load: dataset_sql.CHURN_DATASET,
    dataset.upsert_supplied_columns: dataset_sql.STORED_AFTER_INTERNET_LOAD,
    projects.project_indicators_load: projects_sql.PROJECT_DATASET,
}
NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "collect_list",
    "collect_set",
)

parametrize_table_sets = pytest.mark.parametrize("tables", ["sample", "awkward"])


@pytest.fixture(scope="module")
def plans(spark):
    """The plan of everything that is checkpointed, collected or written, by the local property ``case``."""
    recorded = defaultdict(list)
    frame_class = type(spark.range(0))

    def recording(action):
        def record_and_act(df, *arguments):
            recorded[spark.sparkContext.getLocalProperty("case")].append(
                executed_plan(df)
            )
            return action(df, *arguments)

        return record_and_act

    with pytest.MonkeyPatch.context() as patch:
        for name in ("checkpoint", "collect", "toArrow"):
            patch.setattr(frame_class, name, recording(getattr(frame_class, name)))
        patch.setattr(frame_class, "write", property(recording(frame_class.write.fget)))
        yield recorded


@pytest.fixture(scope="module")
def outcomes(
    request, spark, spark_without_broadcasts, sample_folder, awkward_folder, plans
):
    """Start all selected cases in the background: on small tables one query leaves most cores idle."""
    places = {
        "sample": (spark, sample_folder),
        "awkward": (spark_without_broadcasts, awkward_folder),
    }

    def evaluate(query, tables):
        session, folder = places[tables]
        case = f"{query.__name__} on {tables}"
        spark.sparkContext.setLocalProperty("case", case)
        return (
            query(session, folder).toArrow(),
            run_sql(folder, (QUERIES | LOADS)[query]),
            "".join(plans[case]),
        )

    selected = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    pool = ThreadPoolExecutor(max_workers=6)
    cases = dict.fromkeys((params["query"], params["tables"]) for params in selected)
    yield {case: pool.submit(evaluate, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@parametrize_table_sets
@pytest.mark.parametrize("query", QUERIES)
def test_query_matches_its_sql(outcomes, query, tables):
    actual, expected, plan = outcomes[query, tables].result()
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
    assert [name for name in NON_SCALABLE_OPERATORS if name in plan] == []


@parametrize_table_sets
@pytest.mark.parametrize("query", LOADS)
def test_load_matches_its_sql_and_gives_distinct_positive_ids(outcomes, query, tables):
    actual, expected, plan = outcomes[query, tables].result()
    assert_same_rows(actual.drop_columns("id"), expected)
    ids = actual["id"].to_pylist()
    assert len(set(ids)) == len(ids) and min(ids) > 0
    assert [name for name in NON_SCALABLE_OPERATORS if name in plan] == []


@parametrize_table_sets
@pytest.mark.parametrize(
    "query", [dataset.churn_dataset_load, dataset.upsert_supplied_columns]
)
def test_stored_customers_keep_their_ids_and_new_ones_get_greater_ones(
    request, outcomes, query, tables
):
    stored = collect_sorted_rows(
        run_sql(
            request.getfixturevalue(f"{tables}_folder"),
            "SELECT id, customer_id FROM users_churn",
        )
    )
    loaded = collect_sorted_rows(
        outcomes[query, tables].result()[0].select(["id", "customer_id"])
    )
    assert loaded[: len(stored)] == stored and len(loaded) > len(stored)
