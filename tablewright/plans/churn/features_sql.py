"""DuckDB reference SQL for the exact queries in ``features``."""

from collections.abc import Callable, Iterable

from tablewright.plans.churn.dataset_sql import CHURN_DATASET
from tablewright.plans.churn.features import CONTRACT_CATEGORIES, YES_NO_FEATURES
from tablewright.plans.shared_sql import STORED_CTE, union_all_sql, listed
from tablewright.schemas import CHARGES, TEXT_FEATURES

_FEATURE_STATS = [
    *(
        f"{{'binary': count(DISTINCT {name}) = 2, 'lo': min({name}), 'hi': max({name})}}"
        for name in TEXT_FEATURES
    ),
    *(
        f"{{'flat': min({name}) = max({name}), 'mean': avg({name}), 'std': stddev_pop({name})}}"
        for name in CHARGES
    ),
]
_FIT_CTES = f"""{STORED_CTE}, fit(prior, {listed((*TEXT_FEATURES, *CHARGES), "of_{0}")}) AS MATERIALIZED (
    SELECT avg(target), {listed(_FEATURE_STATS)} FROM stored)"""


def _binary_encode_sql(name: str) -> str:
    return f"CASE {name} WHEN of_{name}.hi THEN 1 WHEN of_{name}.lo THEN 0 END::DOUBLE"


def _standard_scale_sql(name: str) -> str:
    return f"CASE WHEN of_{name}.flat THEN {name} - {name} ELSE ({name} - of_{name}.mean) / of_{name}.std END"


def _ordered_target_encode_sql(name: str) -> str:
    preceding_window = f"OVER (PARTITION BY {name} ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return f"(coalesce(sum(target) {preceding_window}, 0) + prior) / (count(*) {preceding_window} + 1)"


def _full_target_encode_sql(name: str) -> str:
    return f"CASE WHEN per_{name}.n > 1 THEN (per_{name}.s + prior) / (per_{name}.n + 1) ELSE prior END"


def _category_stats_joins(names: Iterable[str]) -> str:
    return " ".join(
        f"""LEFT JOIN (SELECT {name} AS category, count(*) AS n, sum(target) AS s FROM stored GROUP BY 1) per_{name}
            ON per_{name}.category IS NOT DISTINCT FROM {name}"""
        for name in names
    )


def _feature_columns_sql(target_encoder: Callable[[str], str]) -> str:
    categorical_exprs = (
        f"CASE WHEN of_{name}.binary THEN {_binary_encode_sql(name)} ELSE {target_encoder(name)} END AS {name}"
        for name in TEXT_FEATURES
    )
    return listed(
        [
            *categorical_exprs,
            *(f"{_standard_scale_sql(name)} AS {name}" for name in CHARGES),
        ]
    )


FEATURE_MATRIX = f"WITH {_FIT_CTES} SELECT id, target, {_feature_columns_sql(_ordered_target_encode_sql)} FROM fit, stored"

_UNSEEN_CATEGORY_FLAGS = (
    f"(of_{name}.binary AND {name} NOTNULL AND {_binary_encode_sql(name)} ISNULL)::INT"
    for name in TEXT_FEATURES
)
FEATURE_MATRIX_NEW_ROWS = f"""
    WITH {_FIT_CTES}
    SELECT customer_id, {_feature_columns_sql(_full_target_encode_sql)}, {" + ".join(_UNSEEN_CATEGORY_FLAGS)} AS unseen_values
    FROM fit, ({CHURN_DATASET}) {_category_stats_joins(TEXT_FEATURES)}"""

ONE_HOT_BINARY = f"WITH {_FIT_CTES} " + union_all_sql(
    TEXT_FEATURES,
    lambda name: f"""
        SELECT id, '{name}' AS column_name, '{name}_' || of_{name}.hi AS feature_name, {_binary_encode_sql(name)} AS value
        FROM fit, stored WHERE of_{name}.binary""",
)

ORDERED_TARGET_ENCODE = f"""
    WITH {_FIT_CTES}
    SELECT id, type, payment_method,
           {listed(f"{_ordered_target_encode_sql(name)} AS {name}_encoded" for name in CONTRACT_CATEGORIES)}
    FROM fit, stored"""

TARGET_ENCODE_NEW_ROWS = f"""
    WITH {_FIT_CTES}
    SELECT row_index, type, payment_method,
           {listed(f"{_full_target_encode_sql(name)} AS {name}_encoded" for name in CONTRACT_CATEGORIES)}
    FROM fit, contracts {_category_stats_joins(CONTRACT_CATEGORIES)}"""

STANDARD_SCALE = f"""
    WITH {_FIT_CTES}
    SELECT id, {_standard_scale_sql("monthly_charges")} AS monthly_scaled, {_standard_scale_sql("total_charges")} AS total_scaled
    FROM fit, stored"""

STRATIFIED_FOLDS = """
    SELECT id, target,
           (5 * (row_number() OVER (PARTITION BY target ORDER BY id) - 1) // count(*) OVER (PARTITION BY target))::INT
           AS fold
    FROM users_churn"""

CLASS_WEIGHTS = """
    SELECT id, target, max(size) OVER () / size AS weight
    FROM (SELECT id, target, count(*) OVER (PARTITION BY target) AS size FROM users_churn)"""

LABEL_METRICS = union_all_sql(
    YES_NO_FEATURES,
    lambda name: f"""
        SELECT '{name}' AS predictor,
               count(*) FILTER (said AND target = 1) AS tp, count(*) FILTER (said AND target = 0) AS fp,
               count(*) FILTER (NOT said AND target = 1) AS fn, count(*) FILTER (NOT said AND target = 0) AS tn,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
               (tp / nullif(tp + fn, 0) + tn / nullif(tn + fp, 0)) / 2 AS label_auc
        FROM (SELECT target, {name} IS NOT DISTINCT FROM 'Yes' AS said FROM users_churn)""",
)

# ROC AUC from the Mann-Whitney U statistic: the positive class's mid-rank sum minus its minimum possible value.
SCORE_ROC_AUC = f"WITH {STORED_CTE} " + union_all_sql(
    CHARGES,
    lambda name: f"""
        SELECT '{name}' AS score_column,
               count(*) FILTER (target = 1) AS positives, count(*) FILTER (target = 0) AS negatives,
               (sum(mid_rank * target) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
        FROM (SELECT target, rank() OVER (ORDER BY {name}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS mid_rank
              FROM stored WHERE {name} IS NOT NULL)""",
)
