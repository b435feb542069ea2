"""Write web pages to WARC files and index their records, using Spark's text data source."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.filesystem import HadoopPath
from tablewright.runtime import checkpoint

RECORDS_PER_ARCHIVE = 100_000

# Record framing and header fields, as defined by ISO 28500.
_MAGIC = "WARC/1."
_RECORD_END = "\r\n\r\n"
_HEADER_TEMPLATE = (
    "WARC/1.1\r\n"
    "WARC-Type: resource\r\n"
    "WARC-Record-ID: <urn:md5:%s>\r\n"
    "WARC-Date: %s\r\n"
    "WARC-Target-URI: %s\r\n"
    "WARC-Block-Digest: sha256:%s\r\n"
    "Content-Type: text/html\r\n"
    "Content-Length: %d\r\n"
    "\r\n"
)
_RECORD_DELIMITER = "\n" + _MAGIC


def build_warc_records(
    pages: DataFrame, captured_at: str, records_per_archive: int = RECORDS_PER_ARCHIVE
) -> DataFrame:
    """Return ``page_id``, ``archive`` and ``record`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    ``captured_at`` is the WARC-Date, such as ``2024-01-01T00:00:00Z``. Archives are assigned per partition to avoid a
    shuffle. Null HTML becomes an empty string, a null URL becomes ``about:blank``, and line breaks are stripped from
    URLs. Duplicate rows produce duplicate records. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    url = F.coalesce(F.regexp_replace("url", r"[\r\n]", ""), F.lit("about:blank"))
    record_id = F.md5(F.concat_ws(" ", "page_id", url))
    header = F.format_string(
        _HEADER_TEMPLATE,
        record_id,
        F.lit(captured_at),
        url,
        F.sha2(html, 256),
        F.octet_length(html),
    )
    row_index = F.monotonically_increasing_id() - F.shiftleft(
        F.spark_partition_id().cast("long"), 33
    )
    archive = F.concat_ws(
        "-", F.spark_partition_id(), F.floor(row_index / records_per_archive)
    )
    return pages.select(
        "page_id", archive.alias("archive"), F.concat(header, html).alias("record")
    )


def write_archives(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write the records to a new directory, with one file per ``archive`` under ``archive=NAME``."""
    writer = records.select("archive", "record").write.option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.partitionBy("archive").text(
        path, compression=compression, lineSep=_RECORD_END
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record in the WARC files under ``path``. Contents are hashed map-side and then discarded.

    The columns are ``archive``, ``offset`` and ``length`` (in uncompressed bytes), ``record_id``, ``target_uri``,
    ``digest``, and ``intact``: whether the block matches the hexadecimal SHA-256 declared in its header, or null if
    none is declared. The archive name is the file's relative path, or the value of its ``archive=NAME`` partition.

    Files are split at every line that starts with the WARC magic string, not by Content-Length. This lets uncompressed
    files be read in parallel and keeps a corrupt length from hiding later records, but a block containing such a line
    is read as two records. A corrupt compressed file is read up to the point where decompression fails.
    """
    options = {
        "lineSep": _RECORD_DELIMITER,
        "recursiveFileLookup": True,
        "ignoreCorruptFiles": True,
    }
    records = spark.read.options(**options).text(path)
    records = checkpoint(
        records.select(
            _extract_archive_name(
                F.col("_metadata.file_path"), HadoopPath(spark, path).depth()
            ).alias("archive"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("serial"),
            (F.octet_length("value").cast("long") + len(_RECORD_DELIMITER)).alias(
                "stride"
            ),
            *_parse_record_columns(F.col("value")),
        )
    )

    file_window = Window.partitionBy("archive")
    splits = records.groupBy("archive", "split").agg(F.sum("stride").alias("size"))
    splits = splits.select(
        "archive",
        "split",
        (F.sum("size").over(file_window.orderBy("split")) - F.col("size")).alias(
            "before"
        ),
        (F.sum("size").over(file_window) - len(_RECORD_DELIMITER)).alias("file_size"),
    )
    split_window = Window.partitionBy("archive", "split").orderBy("serial")
    next_offset = F.col("before") + F.sum("stride").over(split_window) - len(_MAGIC)
    offset = F.greatest(next_offset - F.col("stride"), F.lit(0))
    length = F.least(next_offset, "file_size") - offset
    return records.join(splits, ["archive", "split"]).select(
        "archive",
        offset.alias("offset"),
        length.alias("length"),
        "record_id",
        "target_uri",
        "digest",
        "intact",
    )


def _extract_archive_name(path: Column, root_depth: int) -> Column:
    relative_path = F.regexp_replace(
        path, rf"^[^:]+:(//[^/]*)?(/[^/]+){{{root_depth}}}/", ""
    )
    return F.regexp_replace(relative_path, r"^archive=([^/]+)/[^/]+$", "$1")


def _parse_record_columns(raw_record: Column) -> list[Column]:
    header = F.substring_index(raw_record, _RECORD_END, 1)
    record_bytes = raw_record.cast("binary")

    def extract_field(name: str, value_pattern: str = r"[^\r\n]*") -> Column:
        return F.nullif(
            F.regexp_extract(
                header, rf"\n(?i:{name}):[ \t]*({value_pattern})\r?(\n|$)", 1
            ),
            F.lit(""),
        )

    declared_digest = F.substring_index(
        F.lower(extract_field("WARC-Block-Digest", r"sha256:\p{XDigit}{64}")), ":", -1
    )
    declared_length = F.zeroifnull(extract_field("Content-Length").try_cast("int"))
    block = F.substring(
        record_bytes, F.octet_length(header) + len(_RECORD_END) + 1, declared_length
    )
    # A file's first and last records retain part of the delimiter. Strip it so the digest is independent of position.
    prefix_length = F.when(raw_record.startswith(_MAGIC), len(_MAGIC)).otherwise(0)
    stripped_record = F.substring(
        record_bytes,
        prefix_length + 1,
        F.octet_length(raw_record)
        - prefix_length
        - raw_record.endswith("\n").cast("int"),
    )
    return [
        extract_field("WARC-Record-ID").alias("record_id"),
        extract_field("WARC-Target-URI").alias("target_uri"),
        F.sha2(stripped_record, 256).alias("digest"),
        (F.sha2(block, 256) == declared_digest).alias("intact"),
    ]
