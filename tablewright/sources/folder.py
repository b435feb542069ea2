"""File-based table store.

An external table ``name`` is a read-only file or folder called ``name.parquet`` or ``name.json``. Tables written
by the jobs are stored as versioned Parquet snapshots under ``name/``, because Parquet files cannot be updated in
place. Reads use the latest snapshot.
"""

from pyspark.sql import DataFrame, SparkSession

from tablewright.filesystem import HadoopPath, resolve_reader_path
from tablewright.functions.missing import nan_to_null
from tablewright.operators.keys import require_unique_key
from tablewright.operators.merging import upsert
from tablewright.operators.reshape import create_literal_dataframe
from tablewright.runtime import create_scratch_folder
from tablewright.schemas import ROW_INDEX, Table
from tablewright.sources.json_documents import JsonTable
from tablewright.sources.parquet_columns import require_columns_in_files
from tablewright.sources.store import Store, TableNotFound, require_columns
from tablewright.sources.versions import DROPPED, Versions


class Folder(Store):
    """Store for the tables under ``root``. Reads fall back to ``base``, if given, for tables not yet written here."""

    def __init__(self, spark: SparkSession, root: str, base: "Folder | None" = None):
        super().__init__(spark)
        self.root = root.rstrip("/")
        self.base = base

    @classmethod
    def scratch(cls, spark: SparkSession, copy_of: str | None = None) -> "Folder":
        """Create a temporary store, either empty or as a zero-copy clone of the folder at ``copy_of``."""
        return cls(
            spark,
            create_scratch_folder(spark),
            cls(spark, copy_of) if copy_of else None,
        )

    def exists(self, name: str) -> bool:
        return self._find(name) is not None

    def read(self, table: Table) -> DataFrame:
        path = self._current_path(table.name)
        if path.endswith(".json"):
            json_table = JsonTable.open(self.spark, path, table.columns)
            require_columns(
                table, json_table.columns(index=table.columns[0]) or table.columns
            )
            return nan_to_null(json_table.read(table.schema))
        if path.endswith(".parquet"):
            require_columns_in_files(self.spark, path, table)
        return nan_to_null(
            self.spark.read.schema(table.schema).parquet(
                resolve_reader_path(self.spark, path)
            )
        )

    def read_as_stored(self, name: str) -> DataFrame:
        path = self._current_path(name)
        if path.endswith(".json"):
            return JsonTable.open(self.spark, path).read_as_stored(index=ROW_INDEX)
        return self.spark.read.parquet(resolve_reader_path(self.spark, path))

    @property
    def run_folder(self) -> str:
        return f"{self.root}/_runs"

    def _create(self, table: Table) -> None:
        self._snapshots(table.name).publish(
            create_literal_dataframe(self.spark, table.schema, [])
        )

    def _merge(self, table: Table, batch_df: DataFrame, row_count: int) -> None:
        with self._snapshots(table.name).writing() as path:
            upsert(
                self.read(table), batch_df, table.key, table.generated_id
            ).write.parquet(path)
            if table.generated_id in batch_df.columns:
                written_df = self.spark.read.schema(table.schema).parquet(
                    resolve_reader_path(self.spark, path)
                )
                require_unique_key(written_df, table.generated_id)

    def _drop(self, name: str) -> None:
        self._snapshots(name).publish(None, DROPPED)

    def _snapshots(self, name: str) -> Versions:
        return Versions(self.spark, f"{self.root}/{name}")

    def _current_path(self, name: str) -> str:
        path = self._find(name)
        if path is None:
            raise TableNotFound(f"{name} in {self.root}")
        return path

    def _find(self, name: str) -> str | None:
        if snapshot := self._snapshots(name).newest():
            return None if snapshot.kind == DROPPED else snapshot.path
        for external_path in (
            f"{self.root}/{name}.parquet",
            f"{self.root}/{name}.json",
        ):
            if HadoopPath(self.spark, external_path).exists():
                return external_path
        return self.base._find(name) if self.base else None
