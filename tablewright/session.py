"""SparkSession builder with defaults tuned for these jobs. The jobs also run on any other session."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # These two settings let folds, micro-batches and repeated passes reuse generated code from the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "tablewright", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, applying ``overrides`` on top of ``DEFAULT_SPARK_CONF``."""
    conf = SparkConf().setAll(list({**DEFAULT_SPARK_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.config(conf=conf).appName(app_name).getOrCreate()
