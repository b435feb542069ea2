"""The storage interface that jobs use to read and write tables."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import quoted
from tablewright.operators.keys import require_unique_key
from tablewright.runtime import materialize
from tablewright.schemas import Table


class TableNotFound(LookupError):
    """Raised when reading, writing or dropping a table that does not exist."""


class MissingColumns(LookupError):
    """Raised when a stored table is missing columns from its declared schema."""


def require_columns(table: Table, stored_columns: Collection[str]) -> None:
    """Raise ``MissingColumns`` if a declared column is missing: read as nulls, it would overwrite valid data."""
    if missing := [name for name in table.columns if name not in stored_columns]:
        raise MissingColumns(f"{table.name} lacks the columns: {', '.join(missing)}")


class Store(ABC):
    """A collection of named tables. Loads store missing numeric values as null, never as NaN."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, name: str) -> bool:
        """Return whether the named table exists."""

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the table with its declared schema, converting NaN to null.

        Raises ``MissingColumns`` if the stored table is missing a declared column.
        """

    @abstractmethod
    def read_as_stored(self, name: str) -> DataFrame:
        """Read the table with its current stored schema, without any conversion."""

    def read_keyless(self, table: Table) -> DataFrame:
        """Read the rows with a null key."""
        return self.read(table).filter(f"{quoted(table.key)} IS NULL")

    @property
    def run_folder(self) -> str | None:
        """The directory for the files of runs that write to this store, or None if the store has none."""
        return None

    def create(self, table: Table) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists(table.name):
            self._create(table)

    def upsert(
        self, table: Table, batch_df: DataFrame, is_materialized: bool = False
    ) -> int:
        """Atomically upsert the batch on the table's key and return the batch's row count.

        The batch may contain a subset of the columns. It is validated first: a null or duplicate key is an error,
        as is an explicit id that collides with another row's.

        The batch is materialized to scratch storage so that the rows validated are the rows written. Set
        ``is_materialized`` if it is already read directly from immutable files.
        """
        self._require(table.name)
        batch_df = batch_df if is_materialized else materialize(batch_df)
        row_count = require_unique_key(batch_df, table.key)
        self._merge(table, batch_df, row_count)
        return row_count

    def drop(self, name: str) -> None:
        """Drop a table. Recreating it does not restore its rows."""
        self._require(name)
        self._drop(name)

    def _require(self, name: str) -> None:
        if not self.exists(name):
            raise TableNotFound(name)

    @abstractmethod
    def _create(self, table: Table) -> None:
        """Create a table that does not exist yet."""

    @abstractmethod
    def _merge(self, table: Table, batch_df: DataFrame, row_count: int) -> None:
        """Upsert a validated batch of ``row_count`` rows into an existing table."""

    @abstractmethod
    def _drop(self, name: str) -> None:
        """Drop an existing table."""
