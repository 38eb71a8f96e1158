"""CSV I/O: a lossless export format and line-level validation of incoming extracts."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from dimhistory.files import Folder
from dimhistory.functions.columns import all_of, column, columns
from dimhistory.functions.csv_fields import (
    unquote_field,
    split_record,
    parse_typed_value,
)
from dimhistory.operators.skew import broadcast_if_small
from dimhistory.runtime import stored, materialize_with_weight

RECORD = "record"

HEADER = "HEADER"
BAD_HEADER = "BAD_HEADER"
MALFORMED = "MALFORMED"
BAD_ID = "BAD_ID"
BAD_VALUE = "BAD_VALUE"

# Quotes are escaped by doubling and whitespace is preserved. Null is written as an empty field,
# and the empty string as two quotes.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_LINE_END = "\n"


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a directory of CSV part files that ``read_export`` can read back losslessly.

    Output is staged and renamed into place once complete. An existing directory at ``path`` is
    not deleted, but moved to the hidden sibling ``_<name>.superseded-<id>``.
    """
    parent, name = posixpath.split(path.rstrip("/"))
    folder = Folder(df.sparkSession, parent or ".")
    run_id = uuid4().hex
    writer = df.write.options(**_LOSSLESS_CSV_OPTIONS)
    writer.csv(
        folder / f"_{name}.new-{run_id}", header=header, lineSep=_EXPORT_LINE_END
    )
    if folder.exists(name):
        folder.rename(name, f"_{name}.superseded-{run_id}")
    folder.rename(f"_{name}.new-{run_id}", name)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    header: bool = True,
    line_end: str | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read well-formed CSV files, failing fast on a malformed record or mismatched header.

    Without a ``schema``, column names come from the header and all columns are strings. Without a
    header, fields are mapped by position. ``line_end`` is auto-detected if omitted. With
    ``multi_line``, values may span lines, but each file is read by a single task, which suits
    directories of part files.
    """
    # Spark reads quoted empty strings as null by default. A unique nullValue sentinel prevents this.
    reader = spark.read.options(
        **_LOSSLESS_CSV_OPTIONS, nullValue=uuid4().hex, enforceSchema=False
    )
    return reader.csv(
        path,
        schema,
        header=header,
        multiLine=multi_line,
        mode="FAILFAST",
        lineSep=line_end,
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read ``write_csv`` output, using its known line separator to preserve embedded line breaks."""
    return read_csv(spark, path, schema, line_end=_EXPORT_LINE_END)


@dataclass(frozen=True)
class CsvLayout:
    """The expected format of a CSV extract with one record per line.

    Attributes:
        schema: The fields, in order. A header must match their names exactly.
        keys: The key fields, which must not be empty.
        line_end: The line separator. Defaults to any of CR, LF and CRLF.
    """

    schema: StructType
    keys: Sequence[str]
    line_end: str | None = None

    @property
    def header(self) -> str:
        return ",".join(self.schema.names)


class FileOrigin:
    """Maps physical files to the delivered source files. The default is the identity mapping."""

    def restore(self, raw_lines: DataFrame) -> DataFrame:
        """Restore ``file``, ``first_line`` and ``line`` to their values in the original delivery."""
        return raw_lines

    def named(self, df: DataFrame) -> DataFrame:
        """Map the restored ``file`` to its user-facing name."""
        return df


def scan_lines(
    reader: DataFrameReader | DataStreamReader, path: str, layout: CsvLayout
) -> DataFrame:
    """Read the lines of all files under ``path``, each with its file path and block offset.

    ``first_line`` is the line number at which the physical file starts.
    """
    raw_lines = reader.text(path, lineSep=layout.line_end, recursiveFileLookup=True)
    return raw_lines.selectExpr(
        "_metadata.file_path AS file",
        "1L AS first_line",
        "_metadata.file_block_start AS block",
        "value AS line",
    )


def parse_and_validate_lines(
    raw_lines: DataFrame, layout: CsvLayout, has_header: Column
) -> DataFrame:
    """Parse raw lines once, assign each a ``line_no`` and apply ``validate_lines``.

    Large files are read in parallel, one block per task. Lines are numbered within their block
    and only the per-block summary is sorted, so no file has to go through a single task.
    """
    indexed_lines = raw_lines.withColumn("place", F.monotonically_increasing_id())
    parsed_lines = stored(parse_lines(indexed_lines, layout))
    block_keys = ["file", "first_line", "block"]
    physical_window = Window.partitionBy("file", "first_line").orderBy("block")
    source_window = Window.partitionBy("file").orderBy("first_line", "block")
    blocks = (
        parsed_lines.groupBy(block_keys)
        .agg(
            F.count("*").alias("lines"),
            F.min("place").alias("start"),
            F.min_by("is_header", "place").alias("header_ok"),
        )
        .withColumn(
            "header_ok",
            F.first(F.expr("header_ok AND first_line = 1")).over(source_window),
        )
        .withColumn(
            "shift",
            F.sum("lines").over(physical_window) - F.expr("lines + start - first_line"),
        )
    )
    numbered_lines = parsed_lines.join(
        broadcast_if_small(*materialize_with_weight(blocks)), block_keys
    ).selectExpr(
        "file", "place + shift AS line_no", "line", "header_ok", "reason", RECORD
    )
    return validate_lines(numbered_lines, has_header)


def parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Parse each line into a typed ``RECORD``, a nullable reject ``reason`` and an ``is_header`` flag.

    ``MALFORMED`` means invalid quoting or the wrong field count. ``BAD_ID`` means that a key is
    empty or fails type conversion, and ``BAD_VALUE`` that a non-key field fails type conversion.
    """
    fields = column("__fields")
    raw_values = {
        name: unquote_field(F.get(fields, i))
        for i, name in enumerate(layout.schema.names)
    }
    typed_values = {
        f.name: parse_typed_value(column("__text", f.name), f.dataType)
        for f in layout.schema
    }
    keys_valid = all_of(typed_values[name].isNotNull() for name in layout.keys)
    attributes_valid = all_of(
        typed_values[field.name].isNotNull() | column("__text", field.name).isNull()
        for field in layout.schema
        if field.name not in layout.keys and field.dataType.typeName() != "string"
    )
    reason = (
        F.when(~F.array_size(fields).eqNullSafe(len(raw_values)), MALFORMED)
        .when(~keys_valid, BAD_ID)
        .when(~attributes_valid, BAD_VALUE)
    )

    def evaluate_once(expr: Column) -> Column:
        # A generator blocks predicate pushdown, so downstream filters cannot re-evaluate the expression.
        return F.explode_outer(F.array(expr))

    def build_struct(exprs: dict[str, Column]) -> Column:
        return F.struct(*(expr.alias(name) for name, expr in exprs.items()))

    return (
        lines.withColumn("__fields", evaluate_once(split_record(column("line"))))
        .withColumn("__text", evaluate_once(build_struct(raw_values)))
        .select(
            *columns(lines.columns),
            reason.alias("reason"),
            build_struct(typed_values).alias(RECORD),
        )
        .withColumn("is_header", column("line") == layout.header)
    )


def validate_lines(parsed_lines: DataFrame, has_header: Column) -> DataFrame:
    """Apply header validation to set the final ``reason``. Requires ``line_no`` and ``header_ok``.

    ``HEADER`` marks a valid header. ``BAD_HEADER`` marks every line of a file with an invalid one.
    """
    reason = (
        F.when(has_header & ~column("header_ok"), BAD_HEADER)
        .when(has_header & (column("line_no") == 1), HEADER)
        .otherwise(column("reason"))
    )
    return parsed_lines.withColumn("reason", reason).drop("header_ok", "is_header")


def get_valid_records(validated_lines: DataFrame) -> DataFrame:
    """Return the typed records of the data lines that passed validation."""
    return validated_lines.where("reason IS NULL").select(f"{RECORD}.*")


def get_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their position and ``reason``."""
    return validated_lines.where(column("reason") != HEADER).drop(RECORD)
