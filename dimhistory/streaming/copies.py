"""Stream deduplication, regardless of how often or how late a row is redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import columns


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row in the micro-batch where it first arrives. Requires update mode.

    On a stream, ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an
    aggregation combines them map-side. ``current_timestamp`` is fixed per micro-batch and reused
    on replay, so a row is new if and only if all its occurrences have the same batch timestamp.
    """
    return (
        stream_df.withColumn("__batch_time", F.current_timestamp())
        .groupBy(columns(stream_df.columns))
        .agg((F.min("__batch_time") == F.max("__batch_time")).alias("__is_new"))
        .where("__is_new")
        .drop("__is_new")
    )
