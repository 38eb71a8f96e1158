"""Ingest CSV extracts and export history tables to CSV."""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.errors import RejectedRows
from dimhistory.functions.columns import columns, alias_columns
from dimhistory.runtime import run_concurrently, observe_metrics, materialize_if_mutable
from dimhistory.sources import csv_files
from dimhistory.sources.csv_files import CsvLayout, FileOrigin
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.tables import Table
from dimhistory.spec import DimensionSpec


class Snapshot(NamedTuple):
    """Source data for a load. If ``incomplete``, missing keys are not treated as deletes."""

    rows: DataFrame
    bad_lines: int = 0
    incomplete: bool = False


@dataclass(frozen=True)
class CsvExtract:
    """A full extract of a source table, stored as a CSV file or a directory of CSV files.

    Attributes:
        quarantine: Table for invalid lines. If unset, any invalid line fails the job before
            anything is written.
        strict: Whether a malformed key fails the job before any write, even with a quarantine.
        closes_despite_bad_lines: Whether a load may close keys missing from the valid lines when
            lines or files were rejected. By default, such an extract is treated as partial.
    """

    spark: SparkSession
    path: str
    layout: CsvLayout
    has_header: bool = True
    quarantine: FolderTable | None = None
    strict: bool = False
    closes_despite_bad_lines: bool = False
    origin: FileOrigin = field(default_factory=FileOrigin)

    def read(self) -> DataFrame:
        """Return valid lines as typed rows. To load them, pass the extract itself to the loader."""
        return self.snapshot().rows

    def snapshot(self, is_first_load: bool = False) -> Snapshot:
        parsed_df = self._judge()
        return self._snapshot(
            csv_files.get_valid_records(parsed_df), self._set_aside(parsed_df)
        )

    def land(self, source_table: Table) -> Snapshot:
        """Overwrite ``source_table`` with the valid records and read it back as a snapshot."""
        parsed_df = self._judge()
        valid_df = csv_files.get_valid_records(parsed_df)
        bad_line_count, _ = run_concurrently(
            self.spark,
            lambda: self._set_aside(parsed_df),
            lambda: source_table.overwrite(valid_df),
        )
        return self._snapshot(source_table.read(), bad_line_count)

    def _snapshot(self, df: DataFrame, bad_line_count: int) -> Snapshot:
        return Snapshot(
            df, bad_line_count, bad_line_count > 0 and not self.closes_despite_bad_lines
        )

    def _judge(self) -> DataFrame:
        lines_df = self.origin.restore(
            csv_files.scan_lines(self.spark.read, self.path, self.layout)
        )
        parsed_df = csv_files.parse_and_validate_lines(
            lines_df, self.layout, F.lit(self.has_header)
        )
        rejected_df = csv_files.get_rejected_lines(parsed_df)
        if self.quarantine is None:
            self._refuse_any(rejected_df)
        elif self.strict:
            self._refuse_any(rejected_df.where(F.col("reason") == csv_files.BAD_ID))
        return parsed_df

    def _refuse_any(self, rejected_df: DataFrame) -> None:
        if bad_line := self.origin.named(rejected_df).first():
            raise RejectedRows(
                f"{bad_line.reason} in line {bad_line.line_no} of {bad_line.file}"
            )

    def _set_aside(self, parsed_df: DataFrame) -> int:
        if self.quarantine is None:
            return 0
        rejected_df = self.origin.named(csv_files.get_rejected_lines(parsed_df))
        rejected_df, observation = observe_metrics(rejected_df, lines=F.count("*"))
        self.quarantine.put(self.path, rejected_df)
        return observation.get["lines"]


@dataclass(frozen=True)
class SeededTable:
    """A source table that the initial load populates from a CSV ``seed`` and then reads back.

    For later loads, the system that owns the table is responsible for refreshing it.
    """

    table: Table
    seed: CsvExtract

    def snapshot(self, is_first_load: bool) -> Snapshot:
        snapshot = (
            self.seed.land(self.table) if is_first_load else Snapshot(self.table.read())
        )
        return snapshot._replace(rows=materialize_if_mutable(snapshot.rows))


def export_history(
    history_df: DataFrame,
    spec: DimensionSpec,
    path: str,
    output_spec: DimensionSpec | None = None,
) -> DataFrame:
    """Overwrite ``path`` with the history as CSV part files and read them back.

    Source columns come first, followed by metadata columns, named per ``output_spec`` if given.
    """
    export_df = history_df.select(
        *columns(spec.source_columns(history_df)),
        *alias_columns(spec.metadata, (output_spec or spec).metadata),
    )
    csv_files.write_csv(export_df, path)
    return csv_files.read_export(history_df.sparkSession, path, export_df.schema)
