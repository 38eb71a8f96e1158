"""Streaming ingestion of CSV files from a drop folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dimhistory.functions.columns import column
from dimhistory.runtime import run_concurrently
from dimhistory.sources import csv_files
from dimhistory.sources.csv_files import (
    BAD_HEADER,
    HEADER,
    RECORD,
    CsvLayout,
    FileOrigin,
)
from dimhistory.streaming.runner import StreamRunConfig
from dimhistory.streaming.sinks import AppendOnlyTable


@dataclass(frozen=True)
class CsvIngestStream:
    """Ingests every valid line exactly once and writes an audit record for each file.

    Attributes:
        has_header: Predicate on ``file`` that is true if the file starts with a header.
        landing: Sink for the typed rows.
        quarantine: Sink for the rejected lines, with their position and rejection reason.
        account: Audit table with one row per file: loaded and rejected line counts, whether the
            whole file was rejected (``refused``), and the min and max loaded value of each key.
    """

    layout: CsvLayout
    has_header: Column
    landing: AppendOnlyTable
    quarantine: AppendOnlyTable
    account: AppendOnlyTable
    origin: FileOrigin = field(default_factory=FileOrigin)

    def start(
        self, spark: SparkSession, folder: str, run_config: StreamRunConfig
    ) -> StreamingQuery:
        return run_config.start(
            csv_files.scan_lines(spark.readStream, folder, self.layout), self.on_batch
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Ingest a micro-batch, which always contains whole files."""
        parsed_df = csv_files.parse_and_validate_lines(
            self.origin.restore(batch_df), self.layout, self.has_header
        )
        with_file_names = self.origin.named
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.landing.append(
                csv_files.get_valid_records(parsed_df), batch_id
            ),
            lambda: self.quarantine.append(
                with_file_names(csv_files.get_rejected_lines(parsed_df)), batch_id
            ),
            lambda: self.account.append(
                with_file_names(self._account(parsed_df)), batch_id
            ),
        )

    def _account(self, parsed_df: DataFrame) -> DataFrame:
        is_valid = column("reason").isNull()
        key_bounds = [
            agg_func(F.when(is_valid, column(RECORD, key))).alias(f"{prefix}_{key}")
            for key in self.layout.keys
            for prefix, agg_func in (("min", F.min), ("max", F.max))
        ]
        return parsed_df.groupBy("file").agg(
            F.count_if(is_valid).alias("loaded_lines"),
            F.count_if(column("reason") != HEADER).alias("rejected_lines"),
            F.bool_or(column("reason").eqNullSafe(BAD_HEADER)).alias("refused"),
            *key_bounds,
        )
