"""Feature encoding for text and numeric columns, with each column's encoding inferred from the data.

Text columns with exactly two distinct values are encoded as 0/1, other text columns are target-encoded, and numeric
columns are standardized.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tablewright.filesystem import HadoopPath
from tablewright.functions.columns import double
from tablewright.functions.missing import nan_to_null
from tablewright.ml.target_encoding import (
    compute_category_statistics,
    encoded_name,
    inference_encoding,
    with_ordered_encoding,
)
from tablewright.operators.joins import Lookup, estimate_row_bytes
from tablewright.operators.ordering import Order
from tablewright.operators.profiling import value_counts
from tablewright.operators.reshape import to_struct_array
from tablewright.runtime import checkpoint, run_concurrently
from tablewright.schemas import DOUBLE, LONG, TEXT, build_schema

_FLAGS_COL = "_flags"
_STATISTICS_SCHEMA = build_schema(
    column_name=TEXT, value=TEXT, row_count=LONG, positives=LONG
)
_ONE_HOT_SCHEMA = build_schema(column_name=TEXT, feature_name=TEXT, value=DOUBLE)


@dataclass(frozen=True)
class ScalerStats:
    """The mean and population standard deviation of a column's non-missing values; None if all are missing."""

    mean: float | None
    std: float | None

    def encode(self, value: Column) -> Column:
        """Return the z-score. A zero-variance column gives 0, and missing values stay null."""
        cleaned = F.nanvl(value.cast("double"), double(None))
        if self.std == 0:
            return F.when(cleaned.isNotNull(), 0.0)
        return (cleaned - double(self.mean)) / double(self.std)


@dataclass(frozen=True)
class BinaryEncoder:
    """Encodes a binary text column, whose two values are stored in code point order."""

    lesser: str
    greater: str

    def encode(self, value: Column) -> Column:
        """Return 1 for the greater value, 0 for the lesser, and null for anything else."""
        return F.when(value == self.greater, 1.0).when(value == self.lesser, 0.0)


def fit_scaler_stats(df: DataFrame, columns: Sequence[str]) -> dict[str, ScalerStats]:
    """Compute the mean and standard deviation of each column in a single scan."""
    if not columns:
        return {}

    def mean_and_std(name: str) -> Column:
        return F.struct(
            F.avg(name),
            F.when(F.min(name) == F.max(name), 0.0).otherwise(F.stddev_pop(name)),
        )

    return {
        name: ScalerStats(*stats)
        for name, stats in zip(
            columns, nan_to_null(df).agg(*map(mean_and_std, columns)).first()
        )
    }


def one_hot_encode_long(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Return one 0/1 ``value`` per input row and binary column, with a ``feature_name`` such as ``partner_Yes``."""
    binary_encoders, _ = _profile_categorical_columns(value_counts(df, columns))
    features = to_struct_array(
        {
            "column_name": F.lit(name),
            "feature_name": F.lit(f"{name}_{encoder.greater}"),
            "value": encoder.encode(F.col(name)),
        }
        for name, encoder in binary_encoders.items()
    )
    return df.select(*keep, F.inline(features.cast(ArrayType(_ONE_HOT_SCHEMA))))


def _profile_categorical_columns(
    categories: DataFrame,
) -> tuple[dict[str, BinaryEncoder], dict[str, int]]:
    """Return encoders for the binary columns, and the estimated size in bytes of each column's category rows.

    ``categories`` has one row per column and value.
    """
    summaries = categories.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.min("value").alias("lesser"),
        F.max("value").alias("greater"),
        F.sum(estimate_row_bytes(categories.schema)).alias("size"),
    )
    rows = sorted(summaries.collect())
    binary_encoders = {
        row.column_name: BinaryEncoder(row.lesser, row.greater)
        for row in rows
        if row.distinct_values == 2
    }
    return binary_encoders, {row.column_name: row.size for row in rows}


def _build_feature_columns(
    encoders: Mapping[str, BinaryEncoder | ScalerStats],
) -> dict[str, Column]:
    return {
        encoded_name(name): encoder.encode(F.col(name))
        for name, encoder in encoders.items()
    }


@dataclass(frozen=True)
class FeatureEncoding:
    """Encoders and statistics fitted on labelled rows. Encoding adds ``<column>_encoded`` for each of ``columns``.

    The per-category ``statistics`` are kept as a DataFrame because column cardinality is unbounded.
    ``categorical`` holds their size in bytes per column, which determines whether they are broadcast.
    """

    columns: Sequence[str]
    label: str
    rows: int
    positives: int
    binary: Mapping[str, BinaryEncoder]
    categorical: Mapping[str, int]
    scales: Mapping[str, ScalerStats]
    statistics: DataFrame | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_columns: Sequence[str],
        numeric_columns: Sequence[str],
        label: str,
        find_binary: bool = True,
    ) -> "FeatureEncoding":
        """Fit on ``df``. If ``find_binary`` is false, binary columns are target-encoded like other text columns."""
        statistics, scaler_stats, (num_rows, num_positives) = run_concurrently(
            df.sparkSession,
            lambda: (
                checkpoint(compute_category_statistics(df, text_columns, label))
                if text_columns
                else None
            ),
            lambda: fit_scaler_stats(df, numeric_columns),
            df.agg(F.count("*"), F.count_if(F.col(label) == 1)).first,
        )
        return cls.of(
            text_columns,
            statistics,
            scaler_stats,
            label,
            num_rows,
            num_positives,
            find_binary,
        )

    @classmethod
    def of(
        cls,
        text_columns: Sequence[str],
        statistics: DataFrame | None,
        scaler_stats: Mapping[str, ScalerStats],
        label: str,
        num_rows: int,
        num_positives: int,
        find_binary: bool,
    ) -> "FeatureEncoding":
        """Choose each text column's encoding from the materialized output of ``compute_category_statistics``."""
        binary_encoders, sizes = (
            _profile_categorical_columns(statistics) if text_columns else ({}, {})
        )
        binary_encoders = binary_encoders if find_binary else {}
        categorical_sizes = {
            name: sizes.get(name, 0)
            for name in text_columns
            if name not in binary_encoders
        }
        return cls(
            [*text_columns, *scaler_stats],
            label,
            num_rows,
            num_positives,
            binary_encoders,
            categorical_sizes,
            scaler_stats,
            statistics,
        )

    @property
    def prior(self) -> float | None:
        """The mean label of the training rows."""
        return self.positives / self.rows if self.rows else None

    def encode_training_rows(self, df: DataFrame, order: Order) -> DataFrame:
        """Encode the training rows. Each row's target encoding uses only the labels that precede it in ``order``."""
        # Encode binary columns first, so that each takes only one byte in the shuffle and sort.
        flags = F.array(
            *(
                encoder.encode(F.col(name)).cast("boolean")
                for name, encoder in self.binary.items()
            )
        )
        with_flags = df.withColumn(_FLAGS_COL, flags.cast("array<boolean>"))
        target_encoded = with_ordered_encoding(
            with_flags, list(self.categorical), self.label, order, self.prior
        )
        binary_features = {
            encoded_name(name): F.col(_FLAGS_COL)[index].cast("double")
            for index, name in enumerate(self.binary)
        }
        encoded = target_encoded.withColumns(
            binary_features | _build_feature_columns(self.scales)
        )
        return encoded.drop(
            _FLAGS_COL, *(f"{name}_earlier_rows" for name in self.categorical)
        )

    def encode_new_rows(self, df: DataFrame) -> DataFrame:
        """Encode rows for inference. They need no label and never affect the statistics."""
        encoded = df
        encoded_value = inference_encoding(
            F.col("_positives"), F.col("_count"), double(self.prior)
        )
        for name, size_bytes in self.categorical.items():
            column_stats = self.statistics.filter(F.col("column_name") == name).drop(
                "column_name"
            )
            joined = Lookup(
                column_stats.toDF(name, "_count", "_positives"), [name], size_bytes
            ).attach(encoded, skewed_like=df)
            encoded = joined.withColumn(encoded_name(name), encoded_value).drop(
                "_count", "_positives"
            )
        return encoded.withColumns(
            _build_feature_columns({**self.binary, **self.scales})
        )

    def features(self) -> list[Column]:
        """Return the encoded columns, aliased to their source column names."""
        return [F.col(encoded_name(name)).alias(name) for name in self.columns]

    def unseen_values(self) -> Column:
        """Count the binary columns in each row whose value was not seen during fitting."""
        unseen_conditions = (
            ~F.col(name).isin(encoder.lesser, encoder.greater)
            for name, encoder in self.binary.items()
        )
        return sum(
            (F.when(condition, 1).otherwise(0) for condition in unseen_conditions),
            F.lit(0),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to a new directory."""
        metadata = {
            "columns": list(self.columns),
            "label": self.label,
            "rows": self.rows,
            "positives": self.positives,
            "binary": {name: asdict(encoder) for name, encoder in self.binary.items()},
            "categorical": dict(self.categorical),
            "scales": {name: asdict(stats) for name, stats in self.scales.items()},
        }
        HadoopPath(spark, f"{path}/roles.json").write_text(
            json.dumps(metadata, indent=2)
        )
        if self.categorical:
            self.statistics.write.parquet(f"{path}/categories")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoding":
        metadata = json.loads(HadoopPath(spark, f"{path}/roles.json").read_text())
        metadata["binary"] = {
            name: BinaryEncoder(**params) for name, params in metadata["binary"].items()
        }
        metadata["scales"] = {
            name: ScalerStats(**stats) for name, stats in metadata["scales"].items()
        }
        reader = spark.read.schema(_STATISTICS_SCHEMA)
        return cls(
            **metadata,
            statistics=(
                reader.parquet(f"{path}/categories")
                if metadata["categorical"]
                else None
            ),
        )
