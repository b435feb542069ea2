"""Helpers for building test tables and comparing results with SQL or pure-Python reference implementations."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.schemas import Table

NAN = math.nan


def make_frame(
    spark: SparkSession, schema: str | StructType, rows: Iterable[tuple]
) -> DataFrame:
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.fieldNames(), row, strict=True)) for row in rows]
    # coalesce prevents the optimizer from evaluating expressions at planning time, so tests exercise generated code.
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).coalesce(3)


def write_table(
    folder: Path, table: Table, records: Iterable[dict], name: str | None = None
) -> None:
    """Write records to a single Parquet file. Columns missing from a record are set to null."""
    folder.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(records), to_arrow_schema(table.schema))
    pq.write_table(arrow_table, folder / f"{name or table.name}.parquet")


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for path in Path(folder).glob("*.parquet"):
            path_pattern = path / "*.parquet" if path.is_dir() else path
            # Without can_have_nan, DuckDB infers from Parquet statistics that the file contains no NaN values.
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path_pattern}', can_have_nan = true)"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: pa.types.is_floating(actual[name].type)
    )
    for got, wanted in zip(
        collect_sorted_rows(actual.select(sort_columns)),
        collect_sorted_rows(expected.select(sort_columns)),
    ):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"{sort_columns}: {got} is not {wanted}"


def _is_close(got: object, wanted: object) -> bool:
    both_floats = isinstance(got, float) and isinstance(wanted, float)
    return (
        math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
        if both_floats
        else got == wanted
    )


def quantile(values: Sequence[float], probability: float) -> float:
    sorted_values = sorted(values)
    position = probability * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    positives = [score for label, score in zip(labels, scores) if label == 1]
    negatives = [score for label, score in zip(labels, scores) if label == 0]
    u_statistic = sum(
        (pos_score > neg_score) + (pos_score == neg_score) / 2
        for pos_score in positives
        for neg_score in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rank_error(
    values: Sequence[float], probability: float, estimate: float, relative_error: float
) -> None:
    sorted_values = sorted(values)
    min_rank = math.floor((probability - relative_error) * len(sorted_values))
    max_rank = math.ceil((probability + relative_error) * len(sorted_values)) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, len(sorted_values)) - 1]
    )
