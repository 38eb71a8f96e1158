"""Helpers for selecting document ids and texts and for generating row identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.runtime import stored


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing null with the empty string."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def select_ids_and_texts(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    """Select ``doc_id``, ``extra_columns`` and ``text`` in that order, replacing malformed UTF-8."""
    text = F.make_valid_utf8(text_or_empty(text_column))
    return docs.select(
        column(id_column).alias("doc_id"), *extra_columns, text.alias("text")
    )


def row_key(id_column: str, *content: Column) -> Column:
    """Build a 128-bit key that identifies a row even if its id is null or not unique."""
    return F.struct(
        F.xxhash64(column(id_column)).alias("id"), F.xxhash64(*content).alias("content")
    )


def materialize_with_serials(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``serial`` per row, for salting identical rows.

    Materializing the serials ensures that a retried task sends each row to the same partition.
    """
    return stored(df.withColumn("serial", F.monotonically_increasing_id()))
