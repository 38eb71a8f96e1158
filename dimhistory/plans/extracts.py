"""Jobs that ingest CSV extracts and export the history as CSV."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimhistory.functions.columns import cast_columns
from dimhistory.functions.csv_fields import unquote_field, split_record
from dimhistory.jobs.ingest import export_history
from dimhistory.plans.workforce import (
    EMPLOYEE_SPEC,
    EXPORT_SPEC,
    EXTRACT_LAYOUT,
    FIRST_DELIVERY,
    SOURCE_TABLE,
    Workspace,
    read_history,
    read_table,
)
from dimhistory.sources import csv_files, line_tables


def ingest_csv_snapshot(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Ingest the extract with headers into the typed source table, quarantining invalid lines.

    If ``strict``, a malformed id fails the job before either table is written.
    """
    workspace = Workspace(spark)
    return (
        replace(workspace.extract(data_dir), strict=strict)
        .land(workspace.table(SOURCE_TABLE))
        .rows
    )


def ingest_headerless_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the headerless extract by column position, excluding invalid lines."""
    return Workspace(spark).extract(data_dir, "update").read()


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every invalid line with its file name, line number and rejection reason."""
    lines = read_table(spark, data_dir, "employee_csv_lines")
    header_checked = line_tables.with_header_check(
        lines, ["delivery", "file_name"], EXTRACT_LAYOUT
    )
    parsed = csv_files.parse_lines(header_checked, EXTRACT_LAYOUT)
    validated = csv_files.validate_lines(parsed, F.col("delivery") == FIRST_DELIVERY)
    rejected = csv_files.get_rejected_lines(validated).select(
        "file_name", "line_no", "line", "reason"
    )
    return Workspace(spark).store("rejected_lines", rejected)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's missing and unexpected columns to detect schema drift before a load."""
    lines = read_table(spark, data_dir, "employee_csv_lines")
    with_headers = lines.where(F.col("delivery") == FIRST_DELIVERY)
    return line_tables.detect_header_drift(with_headers, ["file_name"], EXTRACT_LAYOUT)


def export_history_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as CSV using the export column names, then read it back."""
    path = Workspace(spark).path("export")
    return export_history(
        read_history(spark, data_dir), EMPLOYEE_SPEC, path, EXPORT_SPEC
    )


def employees_through_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the source table through CSV, returning string columns named from the header."""
    path = Workspace(spark).path("employees")
    csv_files.write_csv(read_table(spark, data_dir, "employees"), path)
    return csv_files.read_export(spark, path)


def line_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first field of each CSV line as a string and as an integer (non-strict cast)."""
    first_field = unquote_field(F.get(split_record(F.col("line")), 0))
    lines = read_table(spark, data_dir, "employee_csv_lines")
    raw_ids = lines.select("file_name", "line_no", first_field.alias("id_text"))
    return cast_columns(
        raw_ids.withColumn("id", F.col("id_text")), {"id": "bigint"}, strict=False
    )
