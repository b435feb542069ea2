"""Table and column name mapping for sources whose names differ from the declared schema."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted
from tablewright.schemas import Table, build_schema
from tablewright.sources.store import Store


@dataclass(frozen=True)
class MappedSource:
    """A table in a store. ``columns`` maps declared names to source names; unmapped columns keep their names."""

    store: Store
    table_name: str | None = None
    columns: Mapping[str, str] = field(default_factory=dict)

    def read(self, table: Table) -> DataFrame:
        """Read the table using the declared column names. Extra columns are ignored; missing ones raise an error."""
        if unknown_cols := sorted(set(self.columns) - set(table.columns)):
            raise ValueError(
                f"{table.name} has no columns {', '.join(unknown_cols)} to map"
            )
        source_names = {name: self.columns.get(name, name) for name in table.columns}
        schema = build_schema(
            **{source_names[column.name]: column.dataType for column in table.schema}
        )
        source_table = replace(
            table,
            name=self.table_name or table.name,
            schema=schema,
            key=source_names.get(table.key),
        )
        return self.store.read(source_table).selectExpr(
            *(
                f"{quoted(source)} AS {quoted(name)}"
                for name, source in source_names.items()
            )
        )
