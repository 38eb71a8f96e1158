"""Test shuffle volume for lookups and loads, and consistent edge-case handling across code paths.

All people, companies and malformed rows here are synthetic test data.
"""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

import pytest

from dimhistory import FolderHistory, FolderTable, Loader
from dimhistory.operators.backlog import plan_backlog, with_load_time
from dimhistory.operators.facts import STATUS, VERSION, VersionLookup
from dimhistory.operators.merge import plan_merge
from dimhistory.operators.skew import MAX_BROADCAST_ROWS_SETTING, MIN_HOT_ROWS_SETTING
from dimhistory.operators.versions import create_empty_history
from dimhistory.runtime import create_small_dataframe, stored
from dimhistory.spec import FactSpec
from tests.support import (
    OPEN_END,
    HISTORY_SCHEMA,
    SNAPSHOT_SCHEMA,
    SPEC,
    T0,
    T1,
    T2,
    T3,
    bag,
    get_physical_plan,
    override_setting,
)

NUM_KEYS = 4000
FACT_SPEC = FactSpec("entry", ["member"], "time")


@dataclass
class ShuffleMetrics:
    written: int = 0
    read: int = 0
    largest_task: int = 0
    bytes: int = 0


@contextmanager
def shuffled_rows(spark):
    """Collect shuffle read and write metrics for the Spark jobs run inside the block."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = ShuffleMetrics()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = jvm_sc.statusStore().taskList(stage_id, 0, 1000)
        for index in range(tasks.size()):
            task_metrics = tasks.apply(index).taskMetrics().get()
            records_read = task_metrics.shuffleReadMetrics().recordsRead()
            metrics.written += task_metrics.shuffleWriteMetrics().recordsWritten()
            metrics.bytes += task_metrics.shuffleWriteMetrics().bytesWritten()
            metrics.read += records_read
            metrics.largest_task = max(metrics.largest_task, records_read)


@pytest.fixture
def many_tasks(spark):
    with (
        override_setting(spark, MIN_HOT_ROWS_SETTING, "500"),
        override_setting(spark, "spark.sql.shuffle.partitions", "16"),
        override_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
    ):
        yield


@pytest.fixture
def loader(spark, tmp_path):
    target = FolderHistory(spark, f"{tmp_path}/history", SPEC)
    return Loader(target, FolderTable(spark, f"{tmp_path}/quarantine"))


def make_snapshot(spark, num_rows=NUM_KEYS):
    return spark.range(num_rows).selectExpr(
        "id",
        "'name ' || id AS name",
        "'company ' || id % 7 AS company",
        "'role' AS role",
    )


def make_open_history(spark):
    return make_snapshot(spark).selectExpr(
        "*",
        "id + 1 AS sk_id",
        f"'{T0}' AS effective_date",
        f"'{OPEN_END}' AS expiration_date",
        "true AS flag",
    )


@pytest.mark.parametrize(
    "nested", [[], [(1, "", "Elm", "", NUM_KEYS + 1, T1, T3, False)]]
)
def test_lookup_shuffles_facts_without_reshuffling_history(spark, nested):
    history = make_open_history(spark).union(
        create_small_dataframe(spark, nested, HISTORY_SCHEMA)
    )
    lookup = VersionLookup.of(history, SPEC, ["company"])
    facts = spark.range(100).selectExpr(
        "id AS entry", "id AS member", f"timestamp_ntz '{T2}' AS time"
    )
    with shuffled_rows(spark) as metrics:
        joined_df = lookup.during(T2, T2).attach(facts, FACT_SPEC)
        actual = dict(joined_df.select("member", f"{VERSION}.company").collect())
    companies = {key: f"company {key % 7}" for key in range(100)}
    assert actual == companies | {row[0]: row[2] for row in nested}
    assert metrics.written < NUM_KEYS / 10
    pruned_join_df = lookup.for_keys_of(facts, FACT_SPEC, weight=100).attach(
        facts, FACT_SPEC
    )
    assert get_physical_plan(pruned_join_df).count(") Exchange") == 1


@pytest.mark.parametrize("key", ["{}", "collate(string({}), 'UTF8_LCASE')"])
def test_lookup_distributes_hot_key_facts_across_tasks(spark, many_tasks, key):
    history = make_open_history(spark).selectExpr(
        f"{key.format('id')} AS id", "company", *SPEC.metadata
    )
    member_expr = key.format("if(id % 2 = 0, 0, id)")
    facts = spark.range(NUM_KEYS).selectExpr(
        "id AS entry", f"{member_expr} AS member", f"timestamp_ntz '{T2}' AS time"
    )
    with shuffled_rows(spark) as metrics:
        joined_df = VersionLookup.of(history, SPEC, ["company"]).attach(
            facts, FACT_SPEC
        )
        assert bag(joined_df.select(STATUS)) == {("MATCHED",): NUM_KEYS}
    assert metrics.largest_task < NUM_KEYS / 4


@pytest.mark.parametrize(
    "hot_rows, later_partitions, key_type",
    [
        ("20000", "4", "long"),
        ("8", "4", "long"),
        ("20000", "3", "long"),
        ("20000", "4", "int"),
    ],
)
def test_lookup_handles_edge_case_rows(spark, hot_rows, later_partitions, key_type):
    versions = [
        (1, "", "Acme", "", 1, T0, OPEN_END, True),
        (1, "", "Elm", "", 2, T1, T2, False),
        *[(2, "", None, "", 3, T1, OPEN_END, True)] * 2,
        (3, "", "Oak", "", 4, None, OPEN_END, None),
    ]
    expected = [
        (1, 1, T0, 1, "MATCHED"),
        (2, 1, T1, 2, "MATCHED"),
        (3, 1, T2, 1, "MATCHED"),
        (4, 2, T0, None, "NO_VERSION"),
        (5, 2, T1, 3, "MATCHED"),
        (6, 3, T1, None, "NO_VERSION"),
        (7, 4, T1, None, "UNKNOWN_ID"),
        (8, None, T1, None, "INCOMPLETE"),
        (9, 1, None, None, "INCOMPLETE"),
    ]
    entries = [row[:3] for row in expected] * 3
    facts = create_small_dataframe(
        spark, entries, f"entry long, member {key_type}, time string"
    )
    lookup = VersionLookup.of(
        create_small_dataframe(spark, versions, HISTORY_SCHEMA), SPEC, ["company"]
    )
    with (
        override_setting(spark, MIN_HOT_ROWS_SETTING, hot_rows),
        override_setting(spark, "spark.sql.shuffle.partitions", later_partitions),
    ):
        actual = lookup.attach(facts, FACT_SPEC).select(
            *facts.columns, f"{VERSION}.sk_id", STATUS
        )
        assert bag(actual) == bag(expected)
        assert lookup.attach(facts.limit(0), FACT_SPEC).isEmpty()


def make_snapshot_series(spark, snapshot, load_times):
    days_df = create_small_dataframe(
        spark, [(load_time,) for load_time in load_times], "day string"
    )
    return with_load_time(snapshot.crossJoin(days_df), "day", SPEC)


def test_backlog_uses_single_shuffle_write_and_read(spark):
    history = stored(make_open_history(spark))
    backlog_df = stored(
        make_snapshot_series(spark, make_snapshot(spark, NUM_KEYS + 10), [T1, T2])
    )
    with shuffled_rows(spark) as metrics:
        counts = plan_backlog(history, backlog_df, SPEC, [T1, T2]).counts
    assert (counts.inserted, counts.changed) == (10, 10)
    assert max(metrics.written, metrics.read) < 3.1 * NUM_KEYS


def test_key_hot_only_across_snapshots_does_not_skew_tasks(spark, many_tasks):
    load_times = [f"2024-06-{day:02d} 00:00:00" for day in range(1, 21)]
    conflicts_df = make_snapshot(spark, 200).selectExpr(
        "0L AS id", "name", "company", "role"
    )
    with shuffled_rows(spark) as metrics:
        backlog_df = make_snapshot_series(spark, conflicts_df, load_times)
        counts = plan_backlog(
            make_open_history(spark), backlog_df, SPEC, load_times
        ).counts
    assert (counts.rejected, counts.deleted) == (20, NUM_KEYS - 1)
    assert metrics.largest_task < NUM_KEYS / 4


@pytest.mark.parametrize("hot_rows", ["20000", "8"])
def test_splice_handles_edge_case_rows(spark, loader, hot_rows):
    records_by_day = {
        T0: [(1, "Acme"), (2, None), (3, "Acme"), (4, "Acme")],
        T1: [
            (1, "Elm"),
            (1, None),
            (2, None),
            (3, "Elm"),
            (3, "Oak"),
            (4, ""),
            (None, "Elm"),
        ],
        T2: [(1, "Acme"), (2, "Elm"), (4, ""), (None, "Elm")],
    }
    rows = [
        (day, key, None, company, "")
        for day, records in records_by_day.items()
        for key, company in records
    ]
    snapshots = create_small_dataframe(
        spark, rows * 5, f"day string, {SNAPSHOT_SCHEMA}"
    )
    with override_setting(spark, MIN_HOT_ROWS_SETTING, hot_rows):
        for load_time in (T0, T2, T1):
            loader.splice(snapshots, "day", load_time)
    assert bag(loader.target.read().drop("name", "role", "flag")) == bag(
        [
            (1, "Acme", 1, T0, OPEN_END),
            (2, None, 2, T0, T2),
            (2, "Elm", 5, T2, OPEN_END),
            (3, "Acme", 3, T0, T2),
            (4, "Acme", 4, T0, T1),
            (4, "", 7, T1, OPEN_END),
        ]
    )
    rejected_df = loader.quarantine.read([T1]).select("id", "__copies", "__fault")
    assert bag(rejected_df) == {
        (1, 5, "CONFLICT"): 2,
        (3, 5, "CONFLICT"): 2,
        (None, 5, "NULL_KEY"): 1,
    }


@pytest.mark.parametrize(
    "earlier", [[], [(T0, 5), (T1, 0)]], ids=["first", "after all have left"]
)
def test_insert_only_load_shuffles_rows_once(spark, loader, many_tasks, earlier):
    for load_time, num_rows in earlier:
        loader.load(make_snapshot(spark, num_rows), load_time)
    conflicts_df = (
        make_snapshot(spark)
        .where("id % 100 = 0")
        .selectExpr("id", "'' AS name", "company", "role")
    )
    snapshot = stored(make_snapshot(spark).union(conflicts_df))
    max_surrogate_key = loader.marks().highest_key
    with override_setting(spark, MAX_BROADCAST_ROWS_SETTING, "100"), shuffled_rows(
        spark
    ) as metrics:
        loader.load(snapshot, T2)
    expected = enumerate(
        (key for key in range(NUM_KEYS) if key % 100), max_surrogate_key + 1
    )
    assert bag(loader.target.live().select("sk_id", "id")) == bag(expected)
    assert max(metrics.written, metrics.read) < 1.3 * NUM_KEYS


def test_merge_shuffle_bytes_stay_close_to_repartition_baseline(spark):
    history = stored(make_open_history(spark).limit(1))
    snapshot = stored(make_snapshot(spark))
    with shuffled_rows(spark) as baseline_metrics:
        snapshot.repartition("id").collect()
    with shuffled_rows(spark) as merge_metrics:
        assert plan_merge(history, snapshot, SPEC, T1).counts.inserted == NUM_KEYS - 1
    assert merge_metrics.bytes < 1.1 * baseline_metrics.bytes


@pytest.mark.parametrize("name", ["name", "map('name', name)"])
def test_duplicates_conflicts_and_null_keys_do_not_skew_merge_tasks(
    spark, many_tasks, name
):
    skewed_df = make_snapshot(spark, 3 * NUM_KEYS).selectExpr(
        "nullif(id % 3, 2) AS id",
        "if(id % 3 = 0, NULL, name) AS name",
        "'' AS company",
        "role",
    )
    source_df = skewed_df.union(make_snapshot(spark).where("id > 1"))
    snapshot = stored(source_df.selectExpr("id", f"{name} AS name", "company", "role"))
    history = create_empty_history(snapshot, SPEC)
    for load_time, expected_inserts in ((T0, NUM_KEYS - 1), (T1, 0)):
        with shuffled_rows(spark) as metrics:
            revision = plan_merge(history, snapshot, SPEC, load_time)
        counts = revision.counts
        history = stored(revision.history())
        assert (counts.changed, counts.rejected, counts.null_keys) == (
            expected_inserts,
            1,
            1,
        )
        assert metrics.largest_task < NUM_KEYS / 4
    assert bag(history.select("sk_id", "id")) == bag(
        enumerate([0, *range(2, NUM_KEYS)], 1)
    )
