"""Readers for multiline JSON. Each document is parsed by a single task, so tables are split across many files."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    StructType,
    VariantType,
)

from tablewright.filesystem import HadoopPath, resolve_reader_path
from tablewright.functions.columns import cast_to_schema, quoted, string_array_literal
from tablewright.functions.text import strip_prefix
from tablewright.schemas import DOUBLE, LONG, TEXT, build_schema

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": "unreadable",
}
_INFERRED_TYPES = {
    "BIGINT": LONG,
    "DECIMAL": DOUBLE,
    "DOUBLE": DOUBLE,
    "BOOLEAN": BooleanType(),
}
_MALFORMED_ERROR_PREFIX = "malformed JSON document: "


class MalformedDocument(ValueError):
    """Raised when a table's file is empty, is invalid JSON, or does not match the expected structure."""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file with its ``file_path``, ``file_name`` and ``body``. Empty files are skipped."""
    files_df = spark.read.text(
        resolve_reader_path(spark, path), wholetext=True, recursiveFileLookup=True
    )
    return files_df.select(
        "_metadata.file_path", "_metadata.file_name", F.col("value").alias("body")
    )


def parse_document(body: Column, data_type: DataType) -> Column:
    """Parse ``body`` as ``data_type``, returning null unless it is exactly one JSON value of that type."""
    text = strip_prefix(body, _BYTE_ORDER_MARK)
    # Wrap the value in an object so that Spark reports type mismatches instead of silently converting them to null.
    envelope = F.when(
        _is_single_json_value(text), F.concat(F.lit('{"content":'), text, F.lit("}"))
    )
    parsed = F.from_json(
        envelope, build_schema(content=data_type, unreadable=TEXT), _STRICT_JSON_OPTIONS
    )
    return _evaluate_once(
        parsed, lambda result: F.when(result["unreadable"].isNull(), result["content"])
    )


@dataclass(frozen=True)
class JsonTable:
    """A table stored as JSON documents in either of two layouts, detected from each document's first character.

    The ``records`` layout is an array with one object per row. The ``columns`` layout is an object of the form
    ``{column: {row index: value}}``.
    """

    documents: DataFrame
    names: Sequence[str]
    has_index: bool

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, expected_cols: Sequence[str] | None = None
    ) -> "JsonTable":
        """Validate every file under ``path`` and collect the column names.

        Raises ``MalformedDocument`` with the file path if a file is empty, is not a single JSON array or object, or
        has columns but none of ``expected_cols``.
        """
        documents_df = read_documents(spark, path)
        names = F.col("names")
        is_mismatch = (
            (F.size(names) > 0)
            & ~F.arrays_overlap(names, string_array_literal(expected_cols))
            if expected_cols
            else F.lit(False)
        )
        metadata_df = documents_df.select(
            "file_path",
            _column_names().alias("names"),
            (~_is_records_layout()).alias("indexed"),
        )
        exploded_df = metadata_df.withColumn(
            "bad", names.isNull() | is_mismatch
        ).select("*", F.posexplode_outer(names))
        bad_file, files_read, all_names, has_index = exploded_df.agg(
            F.min(F.when(F.col("bad"), F.col("file_path"))),
            F.count_if(F.zeroifnull("pos") == 0),
            F.sort_array(F.collect_set("col")),
            F.bool_or(F.col("indexed") & F.col("col").isNotNull()),
        ).first()
        # Spark's file scan skips zero-byte files, so check for them separately.
        if bad_file is None and files_read < len(
            input_files := documents_df.inputFiles()
        ):
            bad_file = next(
                (
                    file
                    for file in input_files
                    if not HadoopPath(spark, unquote(file)).size()
                ),
                path,
            )
        if bad_file:
            raise MalformedDocument(_MALFORMED_ERROR_PREFIX + bad_file)
        return cls(documents_df, all_names, bool(has_index))

    def columns(self, index: str) -> list[str]:
        """Return the column names across all documents. The row index, if any, comes first and is named ``index``."""
        data_cols = [name for name in self.names if name != index]
        return (
            [index, *data_cols] if self.has_index or index in self.names else data_cols
        )

    def read(self, schema: StructType, layout_column: str | None = None) -> DataFrame:
        """Read rows using ``schema``, whose first column is the index. A type mismatch fails with the file path."""
        body = F.col("body")
        columns_layout_rows = (
            _parse_columns_layout(body, schema, schema.names[0])
            if self.has_index
            else F.array()
        )
        rows = F.when(
            _is_records_layout(), parse_document(body, ArrayType(schema))
        ).otherwise(columns_layout_rows)
        parse_error = F.raise_error(
            F.concat(F.lit(_MALFORMED_ERROR_PREFIX), F.col("file_path"))
        )
        layout = (
            [
                F.when(_is_records_layout(), "records")
                .otherwise("columns")
                .alias(layout_column)
            ]
            if layout_column
            else []
        )
        documents_df = self.documents.select(*layout, "file_path", body)
        return documents_df.select("*", F.inline(F.coalesce(rows, parse_error))).drop(
            "file_path", "body"
        )

    def read_as_stored(self, index: str) -> DataFrame:
        """Read all columns, inferring each type as long, double or boolean and falling back to string."""
        if not self.names:
            return self.documents.select().limit(0)
        raw_types = {
            name: LONG if name == index else VariantType()
            for name in self.columns(index)
        }
        variant_df = self.read(build_schema(**raw_types))
        type_names = variant_df.selectExpr(
            *(f"schema_of_variant_agg({quoted(name)}::variant)" for name in raw_types)
        ).first()
        inferred_types = (
            _INFERRED_TYPES.get(type_name.partition("(")[0], TEXT)
            for type_name in type_names
        )
        return cast_to_schema(
            variant_df, build_schema(**dict(zip(raw_types, inferred_types)))
        )


def read_json_table(
    spark: SparkSession, path: str, schema: StructType, layout_column: str | None = None
) -> DataFrame:
    """Read the rows of all documents under ``path``. A malformed document raises an error with its file path."""
    return JsonTable.open(spark, path, schema.names).read(schema, layout_column)


def _is_single_json_value(text: Column) -> Column:
    """Check that the text is exactly one JSON value, since Spark ignores anything after the first.

    The text is wrapped in an array followed by its own checksum, a sentinel it cannot contain. The text is a single
    value if and only if the parsed array has exactly those two elements.
    """
    checksum = F.sha2(text, 256)
    items = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), checksum, F.lit('"]')),
        ArrayType(TEXT),
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(items, 2, 2) == F.array(checksum)


def _is_records_layout() -> Column:
    return F.col("body").rlike(rf"\A{_BYTE_ORDER_MARK}?\s*\[")


def _column_names() -> Column:
    """Return a document's distinct column names, or null if it is malformed."""
    body = F.col("body")
    object_type = MapType(TEXT, TEXT)
    record_keys = F.flatten(
        F.transform(
            parse_document(body, ArrayType(object_type)), lambda row: F.map_keys(row)
        )
    )
    return F.array_distinct(
        F.when(_is_records_layout(), record_keys).otherwise(
            F.map_keys(parse_document(body, object_type))
        )
    )


def _parse_columns_layout(body: Column, schema: StructType, index: str) -> Column:
    """Parse a ``columns`` layout document into an array of rows, or null if it is malformed."""
    document_schema = build_schema(
        **{
            field.name: MapType(TEXT, field.dataType)
            for field in schema
            if field.name != index
        }
    )

    def build_rows(parsed: Column) -> Column:
        column_maps = {
            name: F.coalesce(parsed[name], F.create_map())
            for name in document_schema.fieldNames()
        }
        labels = F.array_distinct(F.concat(*map(F.map_keys, column_maps.values())))
        index_map = F.map_from_arrays(
            labels, labels.try_cast(ArrayType(schema[index].dataType))
        )
        return F.when(
            parsed.isNotNull(),
            _evaluate_once(
                index_map,
                lambda indexes: _zip_column_maps(indexes, column_maps, schema),
            ),
        )

    return _evaluate_once(parse_document(body, document_schema), build_rows)


def _zip_column_maps(
    index_map: Column, column_maps: Mapping[str, Column], schema: StructType
) -> Column:
    """Zip ``column_maps`` into one row per label in ``index_map``. Return null if any label is not numeric."""

    def align_values(name: str) -> Column:
        # map_zip_with hashes the map once, whereas each key lookup would be a linear scan.
        return F.map_values(
            F.map_zip_with(index_map, column_maps[name], lambda _, __, value: value)
            if name in column_maps
            else index_map
        )

    rows = F.arrays_zip(*map(align_values, schema.fieldNames())).cast(ArrayType(schema))
    return F.when(
        F.forall(F.map_values(index_map), lambda row_index: row_index.isNotNull()), rows
    )


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(expr)``, evaluating the expensive ``expr`` once no matter how often ``func`` references it."""
    return F.transform(F.array(expr), func)[0]
