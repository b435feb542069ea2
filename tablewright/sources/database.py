"""JDBC store for tables in a relational database.

Executors read and write rows over parallel connections. The Spark driver only issues statements and fetches
metadata such as row counts.
"""

import math
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import replace
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.columns import cast_to_schema, get_columns_by_type
from tablewright.functions.missing import nan_to_null
from tablewright.runtime import get_shuffle_partitions
from tablewright.schemas import LONG, Table
from tablewright.sources.dialects import get_dialect, quote_literal, quote
from tablewright.sources.store import Store, require_columns

MAX_CONNECTIONS = 32
FETCH_SIZE = 10_000
ALL_ROWS_PREDICATE = "1 = 1"

_STAGED_ROW_COLUMN = "staged_row"


class Database(Store):
    """Store backed by the database at a JDBC ``url``. ``properties`` may include the user and password."""

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        properties: Mapping[str, str] | None = None,
        connections: int | None = None,
    ):
        super().__init__(spark)
        self.url = url
        self.properties = dict(properties or {})
        self.connections = connections or min(
            get_shuffle_partitions(spark), MAX_CONNECTIONS
        )
        self.dialect = get_dialect(url)

    def exists(self, name: str) -> bool:
        with self._connection() as connection:
            matching_tables = connection.getMetaData().getTables(
                None, connection.getSchema(), name, None
            )
            while matching_tables.next():
                if matching_tables.getString("TABLE_NAME") == name:
                    return True
        return False

    def read(self, table: Table) -> DataFrame:
        """Read the table in parallel, range-partitioned on a long column, the key or an int column, in that order."""
        df = self._scan(
            quote(table.name), self._ranges(table.name, self.describe(table), table.key)
        )
        return nan_to_null(cast_to_schema(df, table.schema))

    def read_keyless(self, table: Table) -> DataFrame:
        """Read rows with a null key, pushing the filter down to the database so that no other rows are fetched."""
        predicates = self._ranges(table.name, self.describe(table), None)
        null_key_predicates = [
            f"({predicate}) AND {quote(table.key)} IS NULL" for predicate in predicates
        ]
        return nan_to_null(
            cast_to_schema(
                self._scan(quote(table.name), null_key_predicates), table.schema
            )
        )

    def read_as_stored(self, name: str) -> DataFrame:
        self._require(name)
        table_df = self._scan(quote(name))
        match_cols = {
            self.dialect.match_column(column): column for column in table_df.columns
        }
        match_cols = {
            match: column
            for match, column in match_cols.items()
            if match != column and match in table_df.columns
        }
        key = next(
            iter([*match_cols.values(), *get_columns_by_type(table_df, "text")]), None
        )
        return self._scan(quote(name), self._ranges(name, table_df, key)).drop(
            *match_cols
        )

    def describe(self, table: Table) -> DataFrame:
        """Return a lazy DataFrame for inspecting the stored schema, which must contain every declared column."""
        self._require(table.name)
        table_df = self._scan(quote(table.name))
        require_columns(table, table_df.columns)
        return table_df

    def can_match_keys(self, table: Table) -> bool:
        """Return whether the database supports case- and whitespace-sensitive comparison of this table's keys."""
        return self.dialect.match_column(table.key) in self.describe(table).columns

    def query(
        self, sql: str, partition_column: str, bounds_table: str | None = None
    ) -> DataFrame:
        """Run a query in the database and read its result in parallel.

        The read is range-partitioned on ``partition_column``, an integer column of the result. Pass the column's
        source table as ``bounds_table`` to compute the partition boundaries without running the query.
        """
        relation = f"({sql}) answer"
        column = quote(partition_column)
        boundaries = self._even_cuts(
            quote(bounds_table) if bounds_table else relation, column
        )
        return nan_to_null(self._scan(relation, range_predicates(column, boundaries)))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to an existing table. Over JDBC, a task retried after committing inserts duplicates."""
        self._require(table.name)
        typed_df = nan_to_null(cast_to_schema(df, table.schema))
        cols_to_cast = (
            field.name
            for field in table.schema
            if field.dataType in self.dialect.stored_as_text
        )
        self._insert(
            table,
            typed_df.withColumns(
                {name: F.col(name).cast("string") for name in cols_to_cast}
            ),
        )
        if table.generated_id in table.columns:
            self._continue_ids(table)

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    jdbc_statement.executeUpdate(statement)
                connection.commit()
            except BaseException:
                if not connection.isClosed():
                    connection.rollback()
                raise

    def _create(self, table: Table) -> None:
        self.execute(*self.dialect.create_statements(table))

    def _insert(self, table: Table, df: DataFrame) -> None:
        writer = df.write.option("numPartitions", self.connections)
        writer.jdbc(self.url, quote(table.name), "append", self.properties)

    def _merge(self, table: Table, batch_df: DataFrame, row_count: int) -> None:
        """Write the batch to a staging table in parallel, then upsert it into the target in a single transaction."""
        batch_fields = [table.schema[name] for name in batch_df.columns]
        staging_schema = StructType(
            [*batch_fields, StructField(_STAGED_ROW_COLUMN, LONG)]
        )
        staging = Table(
            f"staging_{uuid.uuid4().hex}",
            staging_schema,
            table.key,
            generated_id=_STAGED_ROW_COLUMN,
        )
        self._create(staging)
        try:
            self.append(replace(staging, schema=StructType(batch_fields)), batch_df)
            # If an executor is lost just after committing, the task retry stages duplicate rows.
            if self._fetch_integers(f"SELECT COUNT(*) FROM {quote(staging.name)}") != [
                (row_count,)
            ]:
                self.execute(self.dialect.keep_first_statement(staging))
            self.execute(
                *self.dialect.upsert_statements(table, staging.name, batch_df.columns)
            )
        finally:
            self._drop(staging.name)
        if table.generated_id in batch_df.columns:
            self._continue_ids(table)

    def _continue_ids(self, table: Table) -> None:
        """Restart the identity sequence after the maximum ID, since explicitly inserted IDs do not advance it."""
        [(max_id,)] = self._fetch_integers(
            f"SELECT MAX({quote(table.generated_id)}) FROM {quote(table.name)}"
        )
        self.execute(self.dialect.restart_ids_statement(table, max(max_id, 0) + 1))

    def _drop(self, name: str) -> None:
        self.execute(f"DROP TABLE {quote(name)}")

    def _ranges(self, name: str, table_df: DataFrame, key: str | None) -> list[str]:
        """Build predicates that partition a table evenly. Int columns are a last resort because they may be flags."""
        integer_cols = get_columns_by_type(table_df, "integer")
        string_cols = get_columns_by_type(table_df, "text")
        long_cols = [field.name for field in table_df.schema if field.dataType == LONG]
        candidates = [
            *long_cols,
            self.dialect.match_column(key) if key in string_cols else key,
            *integer_cols,
        ]
        column = next(
            (col for col in candidates if col in integer_cols or col in string_cols),
            None,
        )
        if column is None:
            return [ALL_ROWS_PREDICATE]
        find_boundaries = self._even_cuts if column in integer_cols else self._text_cuts
        return range_predicates(
            quote(column), find_boundaries(quote(name), quote(column))
        )

    def _scan(self, relation: str, predicates: list[str] | None = None) -> DataFrame:
        properties = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(FETCH_SIZE),
            **self.properties,
        }
        # Disable predicate pushdown: Spark compares strings exactly, but the database's collation may not.
        properties["pushDownPredicate"] = "false"
        return self.spark.read.jdbc(
            self.url, relation, predicates=predicates, properties=properties
        )

    def _even_cuts(self, relation: str, column: str) -> list[int]:
        """Compute boundaries that split an integer column into partitions of similar size, even if it is skewed."""
        stats_sql = (
            f"SELECT MIN({column}), MAX({column}), COUNT({column}) FROM {relation}"
        )
        [(min_value, max_value, total_rows)] = self._fetch_integers(stats_sql)
        rows_per_partition = max(math.ceil(total_rows / self.connections), 1)

        def split_range(
            low: int, high: int, row_count: int
        ) -> Iterator[tuple[int, int]]:
            if row_count <= rows_per_partition or low == high:
                yield low, row_count
                return
            bucket_width = max((high - low) // (4 * self.connections), 1)
            histogram_sql = f"{stats_sql} WHERE {column} BETWEEN {low} AND {high} GROUP BY {column} / {bucket_width}"
            for bucket in sorted(self._fetch_integers(histogram_sql)):
                yield from split_range(*bucket)

        boundaries, cumulative_rows = [], 0
        for start, row_count in split_range(min_value, max_value, total_rows):
            if cumulative_rows >= rows_per_partition * (len(boundaries) + 1):
                boundaries.append(start)
            cumulative_rows += row_count
        return boundaries

    def _text_cuts(self, relation: str, column: str) -> list[str]:
        """Compute SQL literals that split a string column into equal-sized partitions, in one pass over its index."""
        [(total_rows,)] = self._fetch_integers(
            f"SELECT COUNT({column}) FROM {relation}"
        )
        offset_clause = f"ORDER BY {column} {self.dialect.row_after(total_rows // self.connections)}"
        boundaries = []
        predicate = f"{column} IS NOT NULL"
        while rows := self._fetch(
            f"SELECT {column} FROM {relation} WHERE {predicate} {offset_clause}"
        ):
            boundaries.append(quote_literal(rows[0][0]))
            predicate = f"{column} > {boundaries[-1]}"
        return boundaries[: self.connections - 1]

    def _fetch_integers(self, sql: str) -> list[tuple[int, ...]]:
        return [tuple(int(value or 0) for value in row) for row in self._fetch(sql)]

    def _fetch(self, sql: str) -> list[tuple[str | None, ...]]:
        with self._connection() as connection, closing(
            connection.createStatement()
        ) as jdbc_statement:
            result_set = jdbc_statement.executeQuery(sql)
            column_indexes = range(1, result_set.getMetaData().getColumnCount() + 1)
            rows = []
            while result_set.next():
                rows.append(tuple(map(result_set.getString, column_indexes)))
            return rows

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def range_predicates(column: str, boundaries: Sequence[int | str]) -> list[str]:
    """Build non-overlapping partition predicates that cover every row, including nulls."""
    if not boundaries:
        return [ALL_ROWS_PREDICATE]
    inner_predicates = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(boundaries)
    )
    return [
        f"{column} < {boundaries[0]} OR {column} IS NULL",
        *inner_predicates,
        f"{column} >= {boundaries[-1]}",
    ]
