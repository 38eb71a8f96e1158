"""Tests for folder, CSV, database and warehouse sources."""

import csv
from dataclasses import replace
from datetime import date
from itertools import product
from unittest.mock import MagicMock, patch

import pytest
from pyspark.sql.types import StructType

from dimhistory import FolderTable, RejectedRows
from dimhistory.jobs.ingest import CsvExtract
from dimhistory.plans import extracts_sql, streams, streams_sql
from dimhistory.plans.workforce import Workspace
from dimhistory.runtime import create_small_dataframe
from dimhistory.sources import csv_files, line_tables
from dimhistory.sources.csv_files import CsvLayout
from dimhistory.sources.tables import StagedTable
from dimhistory.sources.warehouse import get_warehouse_dataset
from tests.support import bag, run_sql, override_setting

# Synthetic strings that CSV writers and readers often mishandle.
LINE_BREAKS = ["\r", "a\r\nb", "\n"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " a ",
    "\\",
    "\\N",
    '"',
    '""',
    'a\\"',
    ",",
    "#",
    "\0",
    "é😀",
    *LINE_BREAKS,
]


@pytest.fixture
def layout(spark):
    return CsvLayout(StructType.fromDDL("id long, name string, since date"), ["id"])


def test_folder_table_self_overwrite_does_not_affect_existing_reader(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    assert not table.exists()
    table.overwrite(spark.range(3))
    original_df = table.read()
    table.stage(table.read().selectExpr("id + 10 AS id"))
    assert bag(FolderTable(spark, str(tmp_path)).read()) == bag(spark.range(3))
    table.publish()
    assert (bag(original_df), bag(table.read())) == (
        bag(spark.range(3)),
        bag(spark.range(10, 13)),
    )


def test_publish_ignores_truncated_draft_commit(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    for commit_number in range(1, 12):
        table.stage_parts(StructType(), {}, number=commit_number)
        table.publish()
    # Simulate a writer crash by leaving a truncated draft commit.
    (tmp_path / "commits" / "0000000012.draft").write_text('{"number": 12, "par')
    reopened_table = FolderTable(spark, str(tmp_path))
    reopened_table.publish()
    assert reopened_table.commit.notes == {"number": 11}


def test_csv_export_round_trips_and_is_readable_by_stdlib_csv(spark, tmp_path):
    rows = list(product(EDGE_CASE_STRINGS, [1], EDGE_CASE_STRINGS))
    path = str(tmp_path / "export")
    df = create_small_dataframe(spark, rows, "a string, n int, b string")
    csv_files.write_csv(spark.range(5), path)
    csv_files.write_csv(df, path)
    assert bag(csv_files.read_export(spark, path, df.schema)) == bag(rows)
    assert len(list(tmp_path.glob("_export.superseded-*"))) == 1

    records = []
    for part_path in (tmp_path / "export").glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += [record.values() for record in csv.DictReader(csv_file)]
    assert bag(records) == bag([(a or "", "1", b or "") for a, _, b in rows])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_read_csv_handles_lf_and_crlf_line_endings(spark, tmp_path, line_end):
    (tmp_path / "rows.csv").write_bytes(
        line_end.join(["id,role", "1,Cook", '2,"a,b"', ""]).encode()
    )
    rows = [row.asDict() for row in csv_files.read_csv(spark, str(tmp_path)).collect()]
    assert rows == [{"id": "1", "role": "Cook"}, {"id": "2", "role": "a,b"}]


def test_read_csv_without_header_maps_columns_by_position(spark, tmp_path):
    (tmp_path / "rows.csv").write_bytes(b"10,Ana\r\n2,Bo\r\n")
    df = csv_files.read_csv(spark, str(tmp_path), "id int, name string", header=False)
    assert bag(df) == bag([(10, "Ana"), (2, "Bo")])


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path, layout):
    # Synthetic input with a few deliberately invalid lines.
    invalid_lines = {1: layout.header, 150: layout.header, 151: "", 299: "5,x,someday"}
    lines = [
        invalid_lines.get(line_no, f"{line_no},x,2024-01-01")
        for line_no in range(1, 301)
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    quarantine = FolderTable(spark, f"{tmp_path}/quarantine")
    with override_setting(spark, "spark.sql.files.maxPartitionBytes", "500"):
        valid_df = CsvExtract(
            spark, f"{tmp_path}/in.csv", layout, quarantine=quarantine
        ).read()
    expected = [
        (line_no, "x", date(2024, 1, 1))
        for line_no in range(1, 301)
        if line_no not in invalid_lines
    ]
    assert bag(valid_df) == bag(expected)
    reasons = dict(quarantine.read().select("line_no", "reason").collect())
    assert reasons == {150: "BAD_ID", 151: "MALFORMED", 299: "BAD_VALUE"}


def test_land_overwrites_table_unless_strict_validation_fails(spark, tmp_path, layout):
    csv_path = tmp_path / "in.csv"
    source_table = FolderTable(spark, f"{tmp_path}/source")
    extract = CsvExtract(spark, str(csv_path), layout)
    for key in (1, 2):
        csv_path.write_text(f"{layout.header}\n{key},,\n")
        extract.land(source_table)
    csv_path.write_text(f"{layout.header}\n3,,\n12.0,,\n")
    quarantine = FolderTable(spark, f"{tmp_path}/quarantine")
    for strict_extract in (
        extract,
        replace(extract, quarantine=quarantine, strict=True),
    ):
        with pytest.raises(RejectedRows, match="BAD_ID in line 3"):
            strict_extract.land(source_table)
    assert not quarantine.exists()
    assert source_table.read().collect() == [(2, None, None)]


def test_multipart_files_are_validated_as_whole_files(spark, awkward_tables):
    with patch.object(line_tables, "_fair_part_size", return_value=16):
        summary_df = streams.stream_csv_ingest(spark, awkward_tables)
    assert bag(summary_df) == bag(
        run_sql(awkward_tables, streams_sql.STREAM_CSV_INGEST).fetchall()
    )


@pytest.mark.parametrize("part_size", [7, 10_000])
def test_quarantine_records_source_file_and_line_number(
    spark, awkward_tables, part_size
):
    with patch.object(line_tables, "_fair_part_size", return_value=part_size):
        extract = Workspace(spark).extract(awkward_tables)
    valid_df = extract.read()
    assert bag(valid_df) == bag(
        run_sql(awkward_tables, extracts_sql.INGEST_CSV_SNAPSHOT).fetchall()
    )
    rejected_sql = f"""SELECT file_name, line_no, line, reason FROM ({extracts_sql.VALIDATED_LINES})
                   WHERE delivery = 'initial' AND reason <> 'HEADER'"""
    quarantined_df = extract.quarantine.read().select(
        "file", "line_no", "line", "reason"
    )
    assert bag(quarantined_df) == bag(run_sql(awkward_tables, rejected_sql).fetchall())


def test_publish_retries_copy_that_duplicates_rows(spark, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/target")
    df = spark.range(3)
    copy_attempts = iter([df.union(df), df])
    original_overwrite = target.overwrite
    table = StagedTable(target, FolderTable(spark, f"{tmp_path}/staging"))
    table.stage(df)
    with patch.object(
        target, "overwrite", lambda _: original_overwrite(next(copy_attempts))
    ):
        table.publish()
    assert bag(table.read()) == bag(df)
    assert not list((tmp_path / "staging").rglob("*.parquet"))


def test_recovery_from_crash_after_copy_preserves_target_rows(spark, tmp_path):
    target = FolderTable(spark, f"{tmp_path}/target")
    table = StagedTable(target, FolderTable(spark, f"{tmp_path}/staging"))
    table.stage(spark.range(3))
    with patch.object(table.staging, "publish", side_effect=OSError), pytest.raises(
        OSError
    ):
        table.publish()
    StagedTable(target, FolderTable(spark, f"{tmp_path}/staging")).publish()
    assert bag(target.read()) == bag(spark.range(3))


def test_bigquery_connector_receives_expected_options():
    # The project, dataset and bucket are placeholders; no connector is loaded.
    spark, df = MagicMock(), MagicMock()
    dataset = get_warehouse_dataset(
        spark, "bigquery", "example", "hr", "gs://example-bucket/staging"
    )
    table_options = {"parentProject": "example", "table": "example.hr.staff"}

    dataset.table("staff").read()
    spark.read.format.assert_called_with("bigquery")
    spark.read.format().options.assert_called_with(**table_options)

    dataset.table("staff").overwrite(df)
    df.write.format().options.assert_called_with(
        **table_options, temporaryGcsBucket="example-bucket"
    )
    df.write.format().options().mode.assert_called_with("overwrite")

    dataset.list_tables()
    spark.read.format().options.assert_called_with(
        parentProject="example",
        query="SELECT table_name FROM `example.hr.INFORMATION_SCHEMA.TABLES`",
        viewsEnabled="true",
        materializationDataset="hr",
    )
