"""SQL dialects for the statements that differ between the supported databases."""

from collections.abc import Sequence

from pyspark.sql.types import StructField

from tablewright.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, Table


def quote(name: str) -> str:
    """Quote a table or column name as a case-sensitive SQL identifier."""
    return '"' + name.replace('"', '""') + '"'


def quote_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + value.replace("'", "''") + "'"


def quote_identifiers(names: Sequence[str], prefix: str = "") -> str:
    return ", ".join(prefix + quote(name) for name in names)


class Dialect:
    """Default dialect for PostgreSQL and other databases that support ``INSERT ... ON CONFLICT``."""

    types = {
        TEXT: "TEXT",
        INT: "INTEGER",
        LONG: "BIGINT",
        DOUBLE: "DOUBLE PRECISION",
        TIMESTAMP: "TIMESTAMP",
    }
    stored_as_text = ()
    identity = "{type} GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"

    def match_column(self, key: str) -> str:
        """Return the column to use for case- and whitespace-sensitive comparison of a string key."""
        return key

    def indexed_columns(self, table: Table) -> list[str]:
        return [self.match_column(table.key)]

    def row_after(self, offset: int) -> str:
        """Build a clause that skips ``offset`` rows and fetches the next one."""
        return f"OFFSET {offset} ROWS FETCH FIRST ROW ONLY"

    def column_definitions(self, table: Table) -> list[str]:
        def build_definition(field: StructField) -> str:
            sql_type = self.types[field.dataType]
            type_clause = (
                self.identity.format(type=sql_type)
                if field.name == table.generated_id
                else sql_type
            )
            not_null_clause = (
                " NOT NULL" if field.name == table.key and table.unique else ""
            )
            return f"{quote(field.name)} {type_clause}{not_null_clause}"

        return [build_definition(field) for field in table.schema]

    def create_statements(self, table: Table) -> list[str]:
        statements = [
            f"CREATE TABLE {quote(table.name)} ({', '.join(self.column_definitions(table))})"
        ]
        if table.key:
            index_type = "UNIQUE INDEX" if table.unique else "INDEX"
            index_cols = quote_identifiers(self.indexed_columns(table))
            statements.append(
                f"CREATE {index_type} {quote(f'{table.name}_key')} ON {quote(table.name)} ({index_cols})"
            )
        return statements

    def restart_ids_statement(self, table: Table, next_id: int) -> str:
        return f"ALTER TABLE {quote(table.name)} ALTER COLUMN {quote(table.generated_id)} RESTART WITH {next_id}"

    def keep_first_statement(self, table: Table) -> str:
        """Build a statement that deduplicates by key, keeping the row with the lowest generated ID."""
        name, key, id_col = map(
            quote, (table.name, self.match_column(table.key), table.generated_id)
        )
        min_id_sql = (
            f"SELECT MIN(o.{id_col}) FROM {name} o WHERE o.{key} = {name}.{key}"
        )
        return f"DELETE FROM {name} WHERE {id_col} > ({min_id_sql})"

    def upsert_statements(
        self, table: Table, staging_table: str, columns: Sequence[str]
    ) -> list[str]:
        """Build statements that upsert the given columns from a staging table. Run them in a single transaction."""
        assignments = ", ".join(
            f"{quote(name)} = excluded.{quote(name)}"
            for name in columns
            if name != table.key
        )
        return [
            f"INSERT INTO {quote(table.name)} ({quote_identifiers(columns)})"
            f" SELECT {quote_identifiers(columns)} FROM {quote(staging_table)} WHERE TRUE"
            f" ON CONFLICT ({quote(table.key)}) DO {f'UPDATE SET {assignments}' if assignments else 'NOTHING'}"
        ]


class Derby(Dialect):
    """Dialect for Apache Derby, the embedded database bundled with Spark.

    Derby ignores trailing spaces in comparisons, so keys are matched on a generated column that appends a sentinel
    character. Its timestamps are converted through the JVM time zone, so they are stored as ISO strings instead.
    """

    types = {**Dialect.types, TEXT: "CLOB", TIMESTAMP: "CLOB"}
    stored_as_text = (TIMESTAMP,)
    max_key_length = 3999

    def match_column(self, key: str) -> str:
        return f"{key}_exact"

    def column_definitions(self, table: Table) -> list[str]:
        definitions = super().column_definitions(table)
        if table.key:
            match_col_definition = f"{quote(self.match_column(table.key))} VARCHAR({self.max_key_length + 1})"
            varchar_key = f"CAST({quote(table.key)} AS VARCHAR({self.max_key_length}))"
            definitions.append(
                f"{match_col_definition} GENERATED ALWAYS AS ({varchar_key} || '|')"
            )
            definitions.append(
                f"CHECK (LENGTH({quote(table.key)}) <= {self.max_key_length})"
            )
        return definitions

    def upsert_statements(
        self, table: Table, staging_table: str, columns: Sequence[str]
    ) -> list[str]:
        # Derby's MERGE fails on tables with a generated column.
        match_col = quote(self.match_column(table.key))
        target = quote(table.name)
        source = quote(staging_table)
        join_condition = f"s.{match_col} = t.{match_col}"
        value_cols = (quote(name) for name in columns if name != table.key)
        assignments = ", ".join(
            f"{name} = (SELECT s.{name} FROM {source} s WHERE {join_condition})"
            for name in value_cols
        )
        update = f"UPDATE {target} t SET {assignments} WHERE EXISTS (SELECT 1 FROM {source} s WHERE {join_condition})"
        insert = (
            f"INSERT INTO {target} ({quote_identifiers(columns)}) SELECT {quote_identifiers(columns)} FROM {source} s"
            f" WHERE NOT EXISTS (SELECT 1 FROM {target} t WHERE {join_condition})"
        )
        # Take a table lock to avoid the overhead of row-level locks.
        return [
            f"LOCK TABLE {target} IN EXCLUSIVE MODE",
            *([update] if assignments else []),
            insert,
        ]


class Sqlite(Dialect):
    """Dialect for SQLite.

    ``INTEGER`` is 64-bit, and timestamps are stored as ISO strings. Including ``BLOB`` in a type name disables
    numeric coercion, which would otherwise drop the sign of negative zero.
    """

    scheme = "sqlite:"
    types = {**Dialect.types, INT: "INT", DOUBLE: "DOUBLE BLOB"}
    stored_as_text = (TIMESTAMP,)
    identity = "INTEGER PRIMARY KEY AUTOINCREMENT"

    def indexed_columns(self, table: Table) -> list[str]:
        """Return the key, plus the long columns if it is not unique, so the index covers latest-row lookups."""
        long_cols = [
            field.name
            for field in table.schema
            if field.dataType == LONG and not table.unique
        ]
        return [
            table.key,
            *(
                name
                for name in long_cols
                if name not in (table.key, table.generated_id)
            ),
        ]

    def row_after(self, offset: int) -> str:
        return f"LIMIT 1 OFFSET {offset}"


def get_dialect(url: str) -> Dialect:
    if url.startswith(Sqlite.scheme):
        return Sqlite()
    return Derby() if url.startswith("jdbc:derby:") else Dialect()
