"""Feature engineering for the churn model: encodings, splits, class weights and baseline metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.ml.features import (
    FeatureEncoding,
    fit_scaler_stats,
    one_hot_encode_long,
)
from tablewright.ml.metrics import (
    estimated_roc_auc_report,
    classification_report,
    roc_auc_report,
)
from tablewright.ml.sampling import (
    DEFAULT_SEED,
    with_class_weights,
    with_stratified_folds,
    with_stratified_split,
)
from tablewright.ml.target_encoding import encoded_name, with_ordered_encoding
from tablewright.operators.ordering import AscendingOrder
from tablewright.plans.churn.dataset import build_current_customers, read_sources
from tablewright.runtime import create_scratch_folder
from tablewright.schemas import (
    CHARGES,
    CONTRACTS,
    CUSTOMER_ID,
    ROW_INDEX,
    TARGET,
    TEXT_FEATURES,
    USERS_CHURN,
)
from tablewright.sources import open_store, read_table

CONTRACT_CATEGORIES = ("type", "payment_method")
YES_NO_FEATURES = tuple(
    name
    for name in TEXT_FEATURES
    if name not in (*CONTRACT_CATEGORIES, "internet_service", "gender")
)


def _read_labelled_columns(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return read_table(spark, folder, USERS_CHURN).select("id", TARGET, *columns)


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 16 training features for each stored customer, using ordered target encoding by ascending id."""
    customers = _read_labelled_columns(spark, folder, *TEXT_FEATURES, *CHARGES)
    encoding = FeatureEncoding.fit(customers, TEXT_FEATURES, CHARGES, TARGET)
    return encoding.encode_training_rows(customers, AscendingOrder("id")).select(
        "id", TARGET, *encoding.features()
    )


def feature_matrix_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an encoding on the stored dataset, save and reload it, then apply it to the current customers."""
    store = open_store(spark, folder)
    path = create_scratch_folder(spark)
    FeatureEncoding.fit(store.read(USERS_CHURN), TEXT_FEATURES, CHARGES, TARGET).save(
        spark, path
    )
    encoding = FeatureEncoding.load(spark, path)
    encoded = encoding.encode_new_rows(build_current_customers(read_sources(store)))
    return encoded.select(
        CUSTOMER_ID,
        *encoding.features(),
        encoding.unseen_values().alias("unseen_values")
    )


def one_hot_binary(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the binary categorical columns in long format, with one row per customer and column."""
    return one_hot_encode_long(
        read_table(spark, folder, USERS_CHURN), TEXT_FEATURES, keep=["id"]
    )


def ordered_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode contract type and payment method for training, using only the labels of rows with smaller ids."""
    customers = _read_labelled_columns(spark, folder, *CONTRACT_CATEGORIES)
    encoded = with_ordered_encoding(
        customers, CONTRACT_CATEGORIES, TARGET, AscendingOrder("id")
    )
    return encoded.select(
        "id", *CONTRACT_CATEGORIES, *map(encoded_name, CONTRACT_CATEGORIES)
    )


def target_encode_new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode type and payment method for each incoming contract row, using the stored dataset's labels."""
    store = open_store(spark, folder)
    encoding = FeatureEncoding.fit(
        store.read(USERS_CHURN), CONTRACT_CATEGORIES, [], TARGET, find_binary=False
    )
    return encoding.encode_new_rows(
        store.read(CONTRACTS).select(ROW_INDEX, *CONTRACT_CATEGORIES)
    )


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardize both charge columns to zero mean and unit variance."""
    customers = read_table(spark, folder, USERS_CHURN)
    scaler_stats = fit_scaler_stats(customers, CHARGES)
    scaled_columns = (
        scaler_stats[name].encode(F.col(name)).alias(name.replace("charges", "scaled"))
        for name in CHARGES
    )
    return customers.select("id", *scaled_columns)


def stratified_split(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each customer to the training or holdout set, holding out a random 25% of each class."""
    return with_stratified_split(
        _read_labelled_columns(spark, folder), TARGET, "id", seed
    )


def stratified_folds(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Assign stratified cross-validation folds as contiguous id ranges within each class."""
    return with_stratified_folds(
        _read_labelled_columns(spark, folder), TARGET, AscendingOrder("id"), folds
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-customer weights that balance the churned and retained classes."""
    return with_class_weights(_read_labelled_columns(spark, folder), TARGET)


def label_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute classification metrics for each yes/no feature, treating "Yes" as a churn prediction."""
    predictions = {
        name: F.col(name).eqNullSafe("Yes").cast("int") for name in YES_NO_FEATURES
    }
    return classification_report(
        read_table(spark, folder, USERS_CHURN), TARGET, predictions
    )


def score_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC of each charge column used as a churn score."""
    return roc_auc_report(read_table(spark, folder, USERS_CHURN), CHARGES, TARGET)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC of each charge column to within 0.005, without sorting the values."""
    return estimated_roc_auc_report(
        read_table(spark, folder, USERS_CHURN), CHARGES, TARGET
    )
