"""Test that the scaling primitives return exact results and balance rows across partitions."""

from unittest.mock import MagicMock

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dimhistory.operators import ordered, skew
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.ordered import SkewAwareWindow
from dimhistory.plans import (
    extracts,
    extracts_sql,
    lookups,
    merges,
    merges_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
)
from dimhistory.runtime import (
    create_scratch_dir,
    get_shared_dir,
    create_small_dataframe,
    materialize_with_weight,
)
from tests.support import bag, get_physical_plan, run_sql, override_setting

NUM_ROWS = 90_000
NUM_PARTITIONS = 16


@pytest.fixture
def skewed(spark):
    """Yield skewed data (one third key 0, one third null keys) with AQE and auto-broadcast disabled."""
    with (
        override_setting(spark, "spark.sql.shuffle.partitions", str(NUM_PARTITIONS)),
        override_setting(spark, "spark.sql.adaptive.enabled", "false"),
        override_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield spark.range(NUM_ROWS).selectExpr(
            "id",
            "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 1000 + 1 END AS key",
            "string(nullif(hash(id) % 50, 7)) AS time",
            "if(id % 4001 < 3, hash(id), NULL) AS rare",
        )


def get_max_partition_fraction(df):
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].value_counts()
    )
    return max(partition_sizes.field("counts").to_pylist()) / NUM_ROWS


def assert_same_rows(actual, expected):
    actual, expected = (
        df.toArrow().sort_by("id").to_pydict() for df in (actual, expected)
    )
    assert actual == expected


def test_skew_aware_scans_match_native_windows_and_distribute_hot_keys(skewed):
    id_col, sparse_col = F.col("id"), F.col("rare")
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "previous": (ordered.lag_value(id_col), F.lag(id_col).over(window)),
        "following": (ordered.lead_value(id_col), F.lead(id_col).over(window)),
        "latest": (
            ordered.last_non_null(sparse_col),
            F.last(sparse_col, True).over(window),
        ),
        "count": (
            ordered.running_count(sparse_col > 0),
            F.count_if(sparse_col > 0).over(window),
        ),
        "max": (
            ordered.preceding_max(sparse_col),
            F.max(sparse_col).over(preceding_window),
        ),
        "min": (
            ordered.preceding_min(sparse_col),
            F.min(sparse_col).over(preceding_window),
        ),
        "sum": (
            ordered.overall(F.sum, sparse_col),
            F.sum(sparse_col).over(Window.partitionBy("key")),
        ),
    }
    skew_window = SkewAwareWindow.balanced(skewed, ["key"], ["time", "id"])
    actual = skew_window.scan({name: scan for name, (scan, _) in cases.items()}).frame
    expected = skewed.withColumns(
        {name: native_expr for name, (_, native_expr) in cases.items()}
    )
    assert_same_rows(actual, expected)
    assert get_max_partition_fraction(actual) < 0.15


def test_chained_scans_of_hot_keys_keep_plan_size_bounded(skewed):
    window = Window.partitionBy("key").orderBy("id")
    skew_window = SkewAwareWindow.balanced(skewed, ["key"], ["id"])
    expected = skewed
    value = F.col("id")
    for name in ("first", "second", "third"):
        skew_window = skew_window.scan({name: ordered.running_count(value % 2 == 0)})
        expected = expected.withColumn(name, F.count_if(value % 2 == 0).over(window))
        value = F.col(name)
        plan = get_physical_plan(skew_window.frame)
        assert (plan.count(") Range"), plan.count(") Scan ExistingRDD")) == (1, 2)
        assert count_shuffles(skew_window.frame) <= 4
    assert_same_rows(skew_window.frame, expected)
    assert get_max_partition_fraction(skew_window.frame) < 0.15


@pytest.mark.parametrize(
    "first, second",
    [
        ("collate(if(id % 2 = 0, 'a', 'A') || key, 'UTF8_LCASE')", "0"),
        ("if(id < 30, NULL, key)", "if(id < 30, key, NULL)"),
        ("if(id % 2 = 0, double(key), -double(key))", "0"),
    ],
    ids=["equal in either case", "same hash as a hot key", "signed zeros"],
)
def test_hot_key_splitting_preserves_key_grouping(skewed, first, second):
    keyed_df = skewed.selectExpr("id", f"{first} AS first", f"{second} AS second")
    skew_window = SkewAwareWindow.balanced(keyed_df, ["first", "second"], ["id"])
    actual = skew_window.scan({"n": ordered.running_count()}).frame
    native_expr = F.count("*").over(Window.partitionBy("first", "second").orderBy("id"))
    assert_same_rows(actual, keyed_df.withColumn("n", native_expr))
    assert get_max_partition_fraction(actual) < 0.15


def test_broadcast_threshold_accounts_for_key_size(spark):
    with override_setting(spark, skew.MAX_BROADCAST_ROWS_SETTING, "100"):
        for length, is_broadcastable in ((10, True), (10_000, False)):
            keys = spark.range(50).selectExpr(
                f"struct(repeat('x', {length}) || id) AS key"
            )
            assert (
                skew.can_broadcast(*materialize_with_weight(keys)) == is_broadcastable
            )


def test_salted_join_matches_native_join_and_distributes_hot_keys(spark, skewed):
    lookup = spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value")
    joined_df = skew.join_lookup(skewed, lookup, ["key"], "left", ["id"])
    assert_same_rows(joined_df, skewed.join(lookup, "key", "left"))
    assert get_max_partition_fraction(joined_df) < 0.15


def test_hot_key_broadcast_size_is_bounded_by_partition_count(skewed):
    scaled_df = skewed.selectExpr(
        "key", "explode(sequence(id * 10, id * 10 + 9)) AS id"
    )
    for df in (skewed, scaled_df):
        hot_keys = skew.find_hot_keys(df, ["key"], ["id"]).table.collect()
        assert {row.key for row in hot_keys} == {0, None}
        assert (
            sum(len(row[skew.SPLIT_POINTS]) for row in hot_keys)
            <= skew._SLICES_PER_PARTITION * NUM_PARTITIONS
        )
    assert skew.find_hot_keys(skewed.where("key > 0"), ["key"], ["id"]) is None


def test_row_numbering_matches_global_window_and_stays_distributed(skewed):
    order_by = ["key", "time", "id"]
    numbered_df = add_row_numbers(skewed, order_by, "n", after=2**40)
    global_row_number = F.row_number().over(Window.orderBy(order_by)) + F.lit(2**40)
    assert_same_rows(numbered_df, skewed.withColumn("n", global_row_number))
    assert get_max_partition_fraction(numbered_df) < 0.15


def test_repeat_rows_is_exact_for_large_counts(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1), ("b", 100_000), ("c", 250_001)], "row string, n long"
    )
    assert bag(skew.repeat_rows(counts_df, "n").groupBy("row").count()) == bag(
        counts_df
    )


@pytest.mark.parametrize(
    "plan, sql",
    [
        (merges.merge_snapshot, merges_sql.MERGE_SNAPSHOT),
        (upkeep.snapshot_rejects, upkeep_sql.SNAPSHOT_REJECTS),
        (extracts.ingest_csv_snapshot, extracts_sql.INGEST_CSV_SNAPSHOT),
        (reports.monthly_headcount, reports_sql.MONTHLY_HEADCOUNT),
        (streams.stream_change_history, streams_sql.STREAM_CHANGE_HISTORY),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_sql_with_zero_broadcast_threshold(
    spark, awkward_tables, eager_splitting, plan, sql
):
    with override_setting(spark, skew.MAX_BROADCAST_ROWS_SETTING, "0"):
        assert bag(plan(spark, awkward_tables)) == bag(
            run_sql(awkward_tables, sql).fetchall()
        )


def count_shuffles(df):
    return get_physical_plan(df).count(") Exchange")


def test_change_detection_shuffles_each_side_once_and_skips_closed_versions(
    spark, small_tables
):
    changes = merges.detect_changes(spark, small_tables)
    assert count_shuffles(changes) == 2
    assert "EqualTo(flag,true)" in get_physical_plan(changes)


def test_state_as_of_pushes_down_date_filter(spark, small_tables):
    state = lookups.state_as_of(spark, small_tables)
    assert "LessThanOrEqual(effective_date" in get_physical_plan(state)


def test_timelines_shuffle_once_and_prune_unused_columns(spark, small_tables):
    spells = reports.employment_spells(spark, small_tables)
    assert count_shuffles(spells) == 1
    assert "first_name" not in get_physical_plan(spells)


def test_scratch_dir_uses_session_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").startswith(get_shared_dir(spark))
    assert get_shared_dir(spark) == spark.conf.get(
        "spark.checkpoint.dir", get_shared_dir(spark)
    )


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
