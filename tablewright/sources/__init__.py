"""Table storage backends: folders of Parquet or JSON files, and relational databases."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.schemas import Table
from tablewright.sources.database import Database
from tablewright.sources.dialects import Sqlite
from tablewright.sources.folder import Folder
from tablewright.sources.sqlite import SqliteDatabase
from tablewright.sources.store import Store


def open_store(spark: SparkSession, location: str) -> Store:
    """Return a database store for a ``jdbc:`` or ``sqlite:`` URL, or a folder store for any other path."""
    if location.startswith(Sqlite.scheme):
        return SqliteDatabase(spark, location)
    return (
        Database(spark, location)
        if location.startswith("jdbc:")
        else Folder(spark, location)
    )


def read_table(spark: SparkSession, location: str, table: Table) -> DataFrame:
    """Read ``table`` from the store at ``location``."""
    return open_store(spark, location).read(table)
