"""Source tables for the project dataset, which may be spread across several stores."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.reshape import union_all
from tablewright.runtime import run_concurrently
from tablewright.schemas import (
    COUNTRY_CODES,
    COUNTRY_INDICATORS,
    LOOKUP_FILES,
    POPULATION_SLICES,
    PROJECTS,
    SINGLE_INDICATORS,
    YEARS,
    Table,
)
from tablewright.sources import Store, open_store
from tablewright.sources.lookup_documents import read_lookup_folder
from tablewright.sources.mapping import MappedSource

PROJECT_SOURCES = {
    table.name: table
    for table in (
        PROJECTS,
        COUNTRY_CODES,
        LOOKUP_FILES,
        COUNTRY_INDICATORS,
        *SINGLE_INDICATORS,
        *POPULATION_SLICES,
    )
}


@dataclass(frozen=True)
class ProjectInputs:
    """Read source tables from ``store``, unless ``elsewhere`` overrides them with another store or a mapped source.

    ``elsewhere`` may also provide a separate table for the ``vvp``, ``electricity`` or ``rural`` series, which replaces
    that series in ``country_indicators``. The two lookup documents are read from files in ``lookup_folder`` if it is
    set, and from the ``lookup_files`` table otherwise.
    """

    store: Store
    elsewhere: Mapping[str, Store | MappedSource] = field(default_factory=dict)
    lookup_folder: str | None = None

    def __post_init__(self) -> None:
        _validate_source_names(self.elsewhere)

    @classmethod
    def at(cls, spark: SparkSession, location: str) -> "ProjectInputs":
        return cls(open_store(spark, location))

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def read(self, table: Table) -> DataFrame:
        return self.elsewhere.get(table.name, self.store).read(table)

    def indicators(self) -> DataFrame:
        """Read all series except population, using the ``country_indicators`` schema."""
        override_tables = [
            table for table in SINGLE_INDICATORS if table.name in self.elsewhere
        ]
        dfs = [
            self.read(table).withColumn("series", F.lit(table.name))
            for table in override_tables
        ]
        if len(override_tables) < len(SINGLE_INDICATORS):
            dfs.append(
                self.read(COUNTRY_INDICATORS).filter(
                    ~F.col("series").isin([table.name for table in override_tables])
                )
            )
        return union_all(dfs)

    def population_slices(self) -> list[DataFrame]:
        return run_concurrently(
            self.spark, *(partial(self.read, table) for table in POPULATION_SLICES)
        )

    def documents(self) -> DataFrame:
        return (
            read_lookup_folder(self.spark, self.lookup_folder)
            if self.lookup_folder
            else self.read(LOOKUP_FILES)
        )


def build_mapped_sources(
    spark: SparkSession, source_configs: Mapping[str, Mapping]
) -> dict[str, MappedSource]:
    """Build the sources for ``ProjectInputs.elsewhere`` from config mappings, such as those loaded from a JSON file.

    Each config requires a ``location``. Optional keys are ``table`` (the source table name), ``columns`` (a mapping
    from declared to source column names) and ``years`` (a year column name template, such as ``"{year}"`` or
    ``"YR{year}"``).
    """

    def build_source(
        declared_table: Table,
        location: str,
        table: str | None = None,
        columns: Mapping | None = None,
        years: str = "y{year}",
    ) -> MappedSource:
        year_mapping = {
            f"y{year}": years.format(year=year)
            for year in YEARS
            if f"y{year}" in declared_table.columns
        }
        return MappedSource(
            open_store(spark, location), table, {**year_mapping, **(columns or {})}
        )

    _validate_source_names(source_configs)
    return {
        name: build_source(PROJECT_SOURCES[name], **config)
        for name, config in source_configs.items()
    }


def _validate_source_names(names: Iterable[str]) -> None:
    if unknown := sorted(set(names) - set(PROJECT_SOURCES)):
        raise ValueError(
            f"no such sources: {', '.join(unknown)}; choose from {', '.join(PROJECT_SOURCES)}"
        )
