"""Tests for column, fingerprint and timestamp helpers."""

from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from dimhistory.functions import times
from dimhistory.functions.columns import add_suffix, cast_columns, strip_suffix
from dimhistory.functions.comparison import safe_fingerprint
from dimhistory.functions.spelling import sort_letters
from dimhistory.runtime import create_small_dataframe
from tests.support import override_setting


def evaluate_expression(spark, expression, inputs):
    df = create_small_dataframe(spark, [(text,) for text in inputs], "text string")
    return [value for (value,) in df.select(expression).collect()]


def test_strip_suffix_removes_only_trailing_match(spark):
    df = create_small_dataframe(spark, [], "credit_history string, a_history_b string")
    assert strip_suffix(add_suffix(df, "_history"), "_history").columns == df.columns


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_cast_strictness_is_independent_of_ansi_mode(spark, ansi):
    df = create_small_dataframe(spark, [("2",), (None,), ("x",)], "id string")
    with override_setting(spark, "spark.sql.ansi.enabled", ansi):
        assert cast_columns(df, {"id": "int"}, strict=False).collect() == [
            (2,),
            (None,),
            (None,),
        ]
        assert cast_columns(df.limit(2), {"id": "int"}).collect() == [(2,), (None,)]
        with pytest.raises(SparkRuntimeException, match="id is not a valid int: x"):
            cast_columns(df, {"id": "int"}).collect()


@pytest.mark.parametrize(
    "values",
    [
        ["NULL", "''", "'-'", "'0:'", "'null'"],
        [
            "NULL",
            "array()",
            "array(NULL)",
            "array('')",
            "array('a, b')",
            "array('a', 'b')",
        ],
        ["NULL", "named_struct('a', int(NULL))", "named_struct('a', 1)"],
        ["NULL", "map()", "map('a', 'b')", "map('b', 'a')", "map('a', NULL)"],
        ["TIMESTAMP '2024-01-01 00:00:00'", "TIMESTAMP '2024-01-01 00:00:00.000001'"],
        ["X'FE'", "X'FF'"],
    ],
    ids=["text", "array", "struct", "map", "timestamp", "binary"],
)
def test_safe_fingerprints_match_only_for_equal_rows(spark, values):
    pairs = ", ".join(f"({a}, {b})" for a in values for b in values * 2)
    df = spark.sql(f"SELECT * FROM VALUES {pairs} AS rows(a, b)")
    assert (
        len(set(df.select(safe_fingerprint(df, ["a", "b"])).collect()))
        == len(values) ** 2
    )


def test_parse_time_accepts_only_valid_timestamps_in_canonical_format(spark):
    # Synthetic malformed values typical of hand-written loaders.
    malformed = [
        "2023-02-29 00:00:00",
        "2024-01-01",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00:00\n",
    ]
    inputs = ["2024-02-29 23:59:59", None, *malformed]
    parsed = evaluate_expression(spark, times.parse_time(F.col("text")), inputs)
    assert parsed == [datetime(2024, 2, 29, 23, 59, 59), *[None] * 5]


def test_timestamps_are_normalised_to_utc_seconds():
    inputs = (
        date(2024, 1, 1),
        "2024-01-01",
        "2024-01-01T02:00:00.9+02:00",
        datetime(2024, 1, 1),
    )
    assert set(map(times.moment_text, inputs)) == {"2024-01-01 00:00:00"}


def test_counts_preceding_timestamps(spark):
    months = times.month_starts(date(2023, 11, 5), date(2024, 3, 1))
    dates = ["2023-11-01", "2024-01-15", "2024-03-01"]
    inputs = ["", *map(times.moment_text, dates), times.OPEN_END]
    assert evaluate_expression(
        spark, times.count_times_before("text", months), inputs
    ) == [0, 0, 3, 4, 5]
    assert evaluate_expression(
        spark, times.count_times_before("text", months, True), inputs
    ) == [0, 1, 3, 5, 5]


def test_sort_letters_normalises_spelling_variants(spark):
    spellings = ["Zoë", " ZOË ", "Zoe\N{COMBINING DIAERESIS}", "Zëo", "--", None]
    assert (
        evaluate_expression(spark, sort_letters(F.col("text")), spellings)
        == ["eoz"] * 4 + [None] * 2
    )
