"""Column profiling to detect source data quality issues before they reach the history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column


def profile_columns(df: DataFrame, by: str) -> DataFrame:
    """Return exact null, empty, padded and distinct counts per column and value of ``by``.

    Values are cast to strings and pre-aggregated by value before the counts are summed, so the
    table is scanned once and even large groups are distributed across all tasks.
    """
    name_value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            column(name).cast("string").alias("__value"),
        )
        for name in df.columns
        if name != by
    ]
    value = column("__value")
    occurrences = column("__rows")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    return (
        df.select(column(by), F.inline(F.array(*name_value_pairs)))
        .groupBy(column(by), "column_name", value)
        .agg(F.count("*").alias("__rows"))
        .groupBy(column(by), "column_name")
        .agg(
            F.sum(occurrences).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_values"),
            count_rows_where(value == "").alias("empty_values"),
            count_rows_where(value.startswith(" ") | value.endswith(" ")).alias(
                "padded_values"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).cast("long").alias("max_length"),
        )
    )
