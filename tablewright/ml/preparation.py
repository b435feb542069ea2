"""Feature preprocessing for the tree model: missing-value imputation followed by encoding."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.filesystem import HadoopPath
from tablewright.ml.features import FeatureEncoding, ScalerStats
from tablewright.ml.target_encoding import compute_category_statistics, encoded_name
from tablewright.operators.imputation import (
    FillValues,
    Moments,
    apply_fill_values,
    get_modes_from_counts,
    compute_moments,
)
from tablewright.operators.ordering import Order
from tablewright.runtime import checkpoint, run_concurrently

FEATURES_COL = "features"


@dataclass(frozen=True)
class Preparation:
    """Preprocessor fitted on training data that adds ``features``, an array with one non-null double per feature.

    Unseen categories are encoded with the prior. A third value in a binary column is treated as missing.
    """

    fill_values: FillValues
    encoding: FeatureEncoding

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        text_cols: Sequence[str],
        numeric_cols: Sequence[str],
        label: str,
        find_binary: bool = True,
    ) -> "Preparation":
        """Fit the fill values and encoding with one scan of the numeric columns and one of the text columns.

        Post-imputation statistics are derived from the results of those scans.
        """
        column_moments, (modes, category_stats) = run_concurrently(
            df.sparkSession,
            lambda: compute_moments(df.select(label, *numeric_cols)),
            lambda: _impute_category_statistics(df, text_cols, label),
        )
        if label not in column_moments:
            raise ValueError("there are no rows to train on")
        label_moments = column_moments.pop(label)
        scaler_stats = {
            name: _adjust_scale_for_imputation(
                column_moments.get(name), label_moments.count
            )
            for name in numeric_cols
        }
        positive_count = int(label_moments.mean * label_moments.count)
        encoding = FeatureEncoding.of(
            text_cols,
            category_stats,
            scaler_stats,
            label,
            label_moments.count,
            positive_count,
            find_binary,
        )
        return cls(
            {name: float(moments.mean) for name, moments in column_moments.items()}
            | modes,
            encoding,
        )

    def prepare_training_rows(self, df: DataFrame, order: Order) -> DataFrame:
        """Impute and encode the training rows. Each row's encoding uses only the labels preceding it in ``order``."""
        return self._with_features(
            self.encoding.encode_training_rows(
                apply_fill_values(df, self.fill_values), order
            )
        )

    def prepare_new_rows(self, df: DataFrame) -> DataFrame:
        """Impute and encode rows for inference."""
        return self._with_features(
            self.encoding.encode_new_rows(apply_fill_values(df, self.fill_values))
        )

    def _with_features(self, encoded_df: DataFrame) -> DataFrame:
        features = F.array(*map(self._feature, self.encoding.columns))
        return encoded_df.withColumn(FEATURES_COL, features).drop(
            *map(encoded_name, self.encoding.columns)
        )

    def _feature(self, name: str) -> Column:
        binary_values = self.encoding.binary.get(name)
        return F.coalesce(
            encoded_name(name),
            F.lit(
                float(
                    bool(binary_values)
                    and self.fill_values[name] == binary_values.greater
                )
            ),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the fill values and encoding to a new directory."""
        HadoopPath(spark, f"{path}/fill_values.json").write_text(
            json.dumps(self.fill_values, indent=2)
        )
        self.encoding.save(spark, f"{path}/encoding")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preparation":
        fill_values = json.loads(
            HadoopPath(spark, f"{path}/fill_values.json").read_text()
        )
        return cls(fill_values, FeatureEncoding.load(spark, f"{path}/encoding"))


def _impute_category_statistics(
    df: DataFrame, text_cols: Sequence[str], label: str
) -> tuple[dict[str, str], DataFrame | None]:
    """Return each column's mode and the category statistics, with missing values counted towards the mode."""
    if not text_cols:
        return {}, None
    raw_stats = checkpoint(compute_category_statistics(df, text_cols, label))
    modes = get_modes_from_counts(raw_stats.dropna(subset="value"))
    imputed_value = F.coalesce(
        "value",
        *(F.when(F.col("column_name") == name, mode) for name, mode in modes.items()),
    )
    sums = (F.sum(name).alias(name) for name in ("row_count", "positives"))
    return modes, checkpoint(
        raw_stats.groupBy("column_name", imputed_value.alias("value")).agg(*sums)
    )


def _adjust_scale_for_imputation(
    moments: Moments | None, row_count: int
) -> ScalerStats:
    """Return the scaler statistics after mean imputation, which adds to the count but not the squared deviations."""
    if moments is None:
        return ScalerStats(None, None)
    # Round for reproducibility: the last digits of the squared deviations depend on row order.
    return ScalerStats(
        float(moments.mean),
        float(f"{(moments.squared_deviations / row_count) ** 0.5:.9e}"),
    )
