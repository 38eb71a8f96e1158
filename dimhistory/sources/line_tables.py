"""CSV files stored as a table of raw lines, with columns ``line_no`` (1-based) and ``line``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, quoted
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import run_concurrently, get_shuffle_partitions
from dimhistory.sources.csv_files import CsvLayout, FileOrigin

_MIN_LINES_PER_PART = 10_000
_MAX_LINES_PER_PART = 2_000_000

# Escape what cannot round-trip through a text file: line endings, and the BOM that readers strip.
_ESCAPE_CHAR = "\N{ESCAPE}"
_ESCAPE_CODES = {
    _ESCAPE_CHAR: "e",
    "\r": "r",
    "\n": "n",
    "\N{ZERO WIDTH NO-BREAK SPACE}": "b",
}


def with_header_check(
    lines: DataFrame, file: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Add ``header_ok``: whether line 1 of each file, keyed by ``file``, is the expected header."""
    valid_headers = lines.where(
        (column("line_no") == 1) & (column("line") == layout.header)
    )
    valid_headers = valid_headers.select(
        *columns(file), F.lit(True).alias("header_ok")
    ).distinct()
    return join_lookup(lines, valid_headers, file, "left", ["line_no"]).fillna(
        {"header_ok": False}
    )


def detect_header_drift(
    lines: DataFrame, file: Sequence[str], layout: CsvLayout
) -> DataFrame:
    """Classify each file's header as ``OK``, ``REORDERED`` or ``DRIFTED`` and list differences."""
    expected = F.lit(layout.schema.names)
    actual = column("names")
    header = F.max(F.when(column("line_no") == 1, column("line")))
    status = (
        F.when(actual == expected, "OK")
        .when(F.sort_array(actual) == F.sort_array(expected), "REORDERED")
        .otherwise("DRIFTED")
    )
    unexpected = F.filter(actual, lambda name: ~F.array_contains(expected, name))
    return (
        lines.groupBy(columns(file))
        .agg(
            F.coalesce(F.split(header, ","), F.array()).alias("names"),
            F.count_if(column("line_no") != 1).alias("data_lines"),
        )
        .select(
            *columns(file),
            status.alias("status"),
            F.array_join(F.array_except(expected, actual), ",").alias(
                "missing_columns"
            ),
            F.array_join(unexpected, ",").alias("extra_columns"),
            "data_lines",
        )
    )


@dataclass(frozen=True)
class LineFileLayout(FileOrigin):
    """Writes a table of lines as text files and maps the lines read back to their source rows.

    Each output file is written by a single task, so large files are split into parts of
    consecutive lines. A part's path encodes its first line number and a hash of each ``file``
    column. This is transparent when reading through this origin: each line's original text, number
    and file name are restored, and a header check applies to all parts of its file.
    """

    path: str
    file: Sequence[str]

    def write(self, lines: DataFrame, layout: CsvLayout) -> None:
        """Write the files under ``path``, with a lookup table of file names alongside it."""
        file_names = lines.select(columns(self.file)).distinct()
        run_concurrently(
            lines.sparkSession,
            lambda: self._write_parts(lines, layout),
            lambda: file_names.write.parquet(self._names_path),
        )

    def _write_parts(self, lines: DataFrame, layout: CsvLayout) -> None:
        line_no, text = column("line_no"), column("line")
        for char, code in _ESCAPE_CODES.items():
            text = F.replace(text, F.lit(char), F.lit(_ESCAPE_CHAR + code))
        bucket = F.floor(line_no / _fair_part_size(lines)).alias("share")
        bucket_window = Window.partitionBy(*columns(self.file), "share").orderBy(
            "line_no"
        )
        is_part_start = ~F.lag(line_no).over(bucket_window).eqNullSafe(line_no - 1)
        (
            lines.select(*columns(self.file), bucket, "line_no", text.alias("line"))
            .withColumn("first_line", F.when(is_part_start, line_no))
            .withColumn("first_line", F.last("first_line", True).over(bucket_window))
            .select(*self._digests(), "first_line", "line_no", "line")
            .sortWithinPartitions(*columns(self.file), "first_line", "line_no")
            .drop("line_no")
            .write.partitionBy(*self.file, "first_line")
            .option("maxRecordsPerFile", 0)
            .text(self.path, lineSep=layout.line_end or "\n")
        )

    def restore(self, scanned_df: DataFrame) -> DataFrame:
        text = column("line")
        for char, code in reversed(_ESCAPE_CODES.items()):
            text = F.replace(text, F.lit(_ESCAPE_CHAR + code), F.lit(char))

        def get_partition_value(name: str) -> Column:
            return F.substring_index(F.substring_index("file", f"/{name}=", -1), "/", 1)

        return scanned_df.withColumns(
            {
                "file": F.struct(
                    *(get_partition_value(name).alias(name) for name in self.file)
                ),
                "first_line": get_partition_value("first_line").cast("long"),
                "line": text,
            }
        )

    def named(self, rows: DataFrame) -> DataFrame:
        """Look up the original file key columns and set ``file`` to their slash-joined values."""
        schema = ", ".join(f"{quoted(name)} string" for name in self.file)
        file_names = rows.sparkSession.read.schema(schema).parquet(self._names_path)
        joined_df = rows.join(
            file_names.withColumn("file", F.struct(*self._digests())), "file"
        )
        return joined_df.withColumn("file", F.concat_ws("/", *columns(self.file)))

    def has(self, name: str, value: str) -> Column:
        """Return a predicate for restored lines whose file key column ``name`` equals ``value``."""
        return column("file", name) == F.sha2(F.lit(value), 256)

    @property
    def _names_path(self) -> str:
        return f"{self.path}.names"

    def _digests(self) -> list[Column]:
        return [F.sha2(column(name), 256).alias(name) for name in self.file]


def _fair_part_size(lines: DataFrame) -> int:
    """Return half the average lines per shuffle partition, clamped to the part size limits."""
    num_partitions = get_shuffle_partitions(lines.sparkSession)
    return min(
        max(lines.count() // (2 * num_partitions), _MIN_LINES_PER_PART),
        _MAX_LINES_PER_PART,
    )
