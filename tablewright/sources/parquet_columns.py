"""Detect Parquet files that are missing a declared column, which Spark would otherwise read as nulls.

Spark's reader fills a missing column with its default value, so the default is set to a sentinel that never occurs
in real data.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.filesystem import HadoopPath, resolve_reader_path
from tablewright.functions.columns import quoted
from tablewright.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, Table
from tablewright.sources.store import MissingColumns, require_columns

# Sentinel for each column type, as a SQL literal. Each is outside the range of real values.
_MISSING_COLUMN_SENTINELS = {
    TEXT: "'\U0010ffff absent column'",
    INT: "-2147483647",
    LONG: "-9223372036854775807L",
    DOUBLE: "-1.2345678912345E307D",
    TIMESTAMP: "TIMESTAMP_NTZ '9876-05-04 03:02:01.123456'",
}


def schema_with_sentinels(table: Table) -> StructType:
    """Return the read schema with sentinel defaults, as required by ``missing_column_message``."""
    defaults = (
        {"EXISTS_DEFAULT": _MISSING_COLUMN_SENTINELS.get(field.dataType, "NULL")}
        for field in table.schema
    )
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(table.schema, defaults)
        ]
    )


def missing_column_message(table: Table) -> Column:
    """Return an error message naming the row's source file and its missing column, or null if none is missing."""
    missing_column = F.coalesce(
        *(
            F.when(is_sentinel, name)
            for name, is_sentinel in _sentinel_checks(table).items()
        )
    )
    return F.concat(
        "_metadata.file_path",
        F.lit(f" of {table.name} lacks the column "),
        missing_column,
    )


def require_columns_in_files(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``MissingColumns`` if any file is missing a column. Parquet statistics let Spark skip valid files' rows."""
    reader_path = resolve_reader_path(spark, path)
    stored_columns = {name.lower() for name in spark.read.parquet(reader_path).columns}
    require_columns(
        table, [name for name in table.columns if name.lower() in stored_columns]
    )
    if HadoopPath(spark, path).is_folder():
        df = spark.read.schema(schema_with_sentinels(table)).parquet(reader_path)
        invalid_df = df.filter(reduce(or_, _sentinel_checks(table).values()))
        if (
            message := invalid_df.select(missing_column_message(table).alias("message"))
            .agg(F.min("message"))
            .first()[0]
        ):
            raise MissingColumns(message)


def _sentinel_checks(table: Table) -> dict[str, Column]:
    supported_fields = (
        field for field in table.schema if field.dataType in _MISSING_COLUMN_SENTINELS
    )
    return {
        field.name: F.expr(
            f"{quoted(field.name)} = {_MISSING_COLUMN_SENTINELS[field.dataType]}"
        )
        for field in supported_fields
    }
