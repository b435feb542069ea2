"""SQLite table store, which requires neither a database server nor a JDBC jar.

Tasks open the database file directly, so it must be available at the same path on every executor, on a file system
with working locks. Reads run in parallel, but SQLite allows only one writer at a time.
"""

import sqlite3
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tablewright.functions.columns import cast_to_schema, quoted
from tablewright.operators.keys import UniqueKeyError
from tablewright.schemas import DOUBLE, LONG, TEXT, Table, build_schema
from tablewright.sources.database import (
    ALL_ROWS_PREDICATE,
    FETCH_SIZE,
    Database,
    range_predicates,
)
from tablewright.sources.dialects import Sqlite, quote_literal, quote, quote_identifiers

LOCK_TIMEOUT_SECONDS = 3600

_ROW_ID = "_rowid_"
_SPARK_TYPES = {sql_type: spark_type for spark_type, sql_type in Sqlite.types.items()}
_SPARK_TYPES |= {"INTEGER": LONG, "REAL": DOUBLE, "BLOB": BinaryType()}


class SqliteDatabase(Database):
    """A database with a ``url`` of the form ``sqlite:PATH``. The file is created with the first table."""

    def __init__(self, spark: SparkSession, url: str, connections: int | None = None):
        super().__init__(spark, url, connections=connections)
        self.path = Path(url.removeprefix(Sqlite.scheme)).resolve()

    def exists(self, name: str) -> bool:
        return self.path.exists() and bool(
            self._fetch(f"SELECT name FROM pragma_table_info({quote_literal(name)})")
        )

    def execute(self, *statements: str) -> None:
        with closing(self._connector("rwc")()) as connection:
            for statement in ("BEGIN IMMEDIATE", *statements, "COMMIT"):
                connection.execute(statement)

    def _insert(self, table: Table, df: DataFrame) -> None:
        """Stage each partition in its own temporary table, locking the file only to copy the rows to the target.

        The same transaction records the partition as committed, so retried or speculative tasks insert no duplicates.
        """
        connect = self._connector()
        target_table = quote(table.name)
        columns = quote_identifiers(df.columns)
        staging_sql = (
            f"INSERT INTO temp.gathered VALUES ({', '.join('?' * len(df.columns))})"
        )
        commit_table = f"finished_{uuid.uuid4().hex}"

        def insert_partition(batches: Iterator) -> Iterator:
            with closing(connect()) as connection:
                connection.execute(f"CREATE TEMP TABLE gathered ({columns})")
                connection.execute("BEGIN")
                for batch in batches:
                    # Null doubles become NaN here, which SQLite converts back to null.
                    values = (
                        column.to_pandas(integer_object_nulls=True).tolist()
                        for column in batch.columns
                    )
                    connection.executemany(staging_sql, zip(*values))
                connection.execute("COMMIT")
                connection.execute("BEGIN IMMEDIATE")
                claim_sql = f"INSERT OR IGNORE INTO {commit_table} VALUES ({TaskContext.get().partitionId()})"
                if connection.execute(claim_sql).rowcount:
                    connection.execute(
                        f"INSERT INTO main.{target_table} ({columns}) SELECT * FROM temp.gathered"
                    )
                connection.execute("COMMIT")
            yield from ()

        # Sort by key so that each task visits each page of the key index only once.
        sorted_df = df.sortWithinPartitions(quoted(table.key)) if table.key else df
        self.execute(f"CREATE TABLE {commit_table} (partition_id INTEGER PRIMARY KEY)")
        try:
            sorted_df.mapInArrow(insert_partition, df.schema).write.format("noop").mode(
                "append"
            ).save()
        finally:
            self._drop(commit_table)

    def _merge(self, table: Table, batch_df: DataFrame, row_count: int) -> None:
        try:
            super()._merge(table, batch_df, row_count)
        except sqlite3.IntegrityError as error:
            if "UNIQUE" in str(error):
                raise UniqueKeyError(
                    f"a value would be repeated in {table.name}: {error}"
                ) from error
            raise

    def _continue_ids(self, table: Table) -> None:
        """Do nothing: SQLite automatically advances its auto-increment counter past explicitly inserted ids."""

    def _ranges(self, name: str, schema_df: DataFrame, key: str | None) -> list[str]:
        """Return row id range predicates, which avoid a table scan. Views and some tables have no row id."""
        try:
            has_row_id = self._fetch(
                f"SELECT {_ROW_ID} FROM {quote(name)} LIMIT 1"
            ) != [(None,)]
        except sqlite3.OperationalError:
            has_row_id = False
        if not has_row_id:
            return super()._ranges(name, schema_df, key)
        # SQLite coerces a text literal to a number when comparing it with a row id.
        return range_predicates(_ROW_ID, self._text_cuts(quote(name), _ROW_ID))

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        connect = self._connector()
        schema = self._schema(relation)
        text_types = self.dialect.stored_as_text
        storage_schema = build_schema(
            **{
                field.name: TEXT if field.dataType in text_types else field.dataType
                for field in schema
            }
        )
        arrow_schema = to_arrow_schema(storage_schema)

        def read_partition(batches: Iterator) -> Iterator:
            import pyarrow as pa

            with closing(connect()) as connection:
                for condition in (
                    predicate
                    for batch in batches
                    for predicate in batch["condition"].to_pylist()
                ):
                    cursor = connection.execute(
                        f"SELECT * FROM {relation} WHERE {condition}"
                    )
                    while rows := cursor.fetchmany(FETCH_SIZE):
                        # SQLite does not enforce types; the cast rejects values that do not fit the column type.
                        columns = [
                            pa.array(values).cast(dtype)
                            for values, dtype in zip(zip(*rows), arrow_schema.types)
                        ]
                        yield pa.record_batch(columns, schema=arrow_schema)

        # Use an RDD, which has no size estimate. With a range, Spark would assume the table is tiny and broadcast it.
        conditions = [(condition,) for condition in predicates or [ALL_ROWS_PREDICATE]]
        conditions_rdd = self.spark.sparkContext.parallelize(
            conditions, len(conditions)
        )
        return cast_to_schema(
            self.spark.createDataFrame(conditions_rdd, "condition string").mapInArrow(
                read_partition, storage_schema
            ),
            schema,
        )

    def _schema(self, relation: str) -> StructType:
        """Return the declared schema. Computed columns and columns of unknown type get their values' widest type."""
        with closing(self._connector()()) as connection:
            connection.execute(
                f"CREATE TEMP VIEW described_relation AS SELECT * FROM {relation}"
            )
            types = dict(
                connection.execute(
                    "SELECT name, upper(type) FROM pragma_table_info('described_relation')"
                )
            )
            for name in [
                name for name, sql_type in types.items() if sql_type not in _SPARK_TYPES
            ]:
                widest_type_sql = f"SELECT upper(MAX(NULLIF(typeof({quote(name)}), 'null'))) FROM {relation}"
                [(types[name],)] = connection.execute(widest_type_sql)
        return build_schema(
            **{
                name: _SPARK_TYPES.get(sql_type, TEXT)
                for name, sql_type in types.items()
            }
        )

    def _fetch(self, sql: str) -> list[tuple[str | None, ...]]:
        with closing(self._connector()()) as connection:
            return [
                tuple(None if value is None else str(value) for value in row)
                for row in connection.execute(sql)
            ]

    def _connector(self, mode: str = "rw") -> Callable[[], sqlite3.Connection]:
        """Return a picklable connection factory. The default mode fails on a missing file instead of creating it."""
        uri = f"{self.path.as_uri()}?mode={mode}"
        return partial(
            sqlite3.connect,
            uri,
            timeout=LOCK_TIMEOUT_SECONDS,
            isolation_level=None,
            uri=True,
        )
