"""Spark runtime utilities: session setup, shared scratch space and reliable checkpoints.

Nothing here uses executor-local storage, so jobs tolerate executor loss.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dimhistory.files import Folder
from dimhistory.functions.columns import estimate_variable_width_bytes

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Observed metrics arrive through this queue, which must not overflow in a large job.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
}

_PASSES_PER_TABLE = 4
_NARROW_ROW_BYTES = 256


def build_session(
    app_name: str = "dimhistory", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session with checkpoint cleanup. ``settings`` override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It then gets a folder under ``hadoop.tmp.dir``
    on its default file system, which is removed when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        tmp_dir = sc._jsc.hadoopConfiguration().get("hadoop.tmp.dir")
        shared_dir = _new_folder(Folder(spark, tmp_dir), "dimhistory")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty subdirectory of the shared directory, deleted on application exit."""
    return _new_folder(Folder(spark, get_shared_dir(spark)), prefix)


def _new_folder(parent: Folder, prefix: str) -> str:
    name = f"{prefix}-{uuid.uuid4().hex}"
    parent.make(name)
    parent.remove_at_exit(name)
    return parent / name


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed by the first action on the returned DataFrame."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_columns), observation


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def partitioned_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``, preserving the output partitioning for downstream plans to reuse.

    AQE is disabled for the checkpoint because adaptive plans do not propagate their partitioning.
    """
    with session_settings(rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        return checkpoint(rows)


def get_hash_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count if the physical plan is hash-partitioned, otherwise ``None``."""
    partitioning = rows._jdf.queryExecution().sparkPlan().outputPartitioning()
    is_hash_partitioned = partitioning.getClass().getSimpleName() == "HashPartitioning"
    return partitioning.numPartitions() if is_hash_partitioned else None


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    Unlike ``checkpoint``, this gives readers column pruning and accurate size statistics.
    """
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_if_mutable(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if its contents could change between actions.

    File sources need no copy because their listing is fixed when they are opened. Databases,
    connectors, and nondeterministic or time-dependent expressions must be materialized.
    """
    plan = rows._jdf.queryExecution().analyzed()
    leaves = plan.collectLeaves()
    patterns = getattr(
        rows.sparkSession._jvm, "org.apache.spark.sql.catalyst.trees.TreePattern"
    )
    volatile_patterns = patterns.CURRENT_LIKE(), patterns.PLAN_EXPRESSION()
    is_repeatable = plan.deterministic() and not any(
        map(plan.containsPattern, volatile_patterns)
    )
    if is_repeatable and all(
        _is_immutable_source(leaves.apply(index)) for index in range(leaves.size())
    ):
        return rows
    return stored(rows)


def _is_immutable_source(leaf: Any) -> bool:
    match leaf.nodeName():
        case "LogicalRelation":
            return leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        case "LogicalRDD":
            return leaf.rdd().isCheckpointed()
        case name:
            return name in ("LocalRelation", "OneRowRelation", "Range")


def row_weight(rows: DataFrame) -> Column:
    """Estimate each row's memory footprint in narrow-row units: one, plus more for long values."""
    return 1 + F.floor(estimate_variable_width_bytes(rows.schema) / _NARROW_ROW_BYTES)


def materialize_with_weight(
    rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = checkpoint
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and compute the total row weight in the same pass.

    The weight bounds both the row count and the size in bytes.
    """
    rows, observation = observe_metrics(rows, weight=F.sum(row_weight(rows)))
    return materialize(rows), observation.get["weight"] or 0


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and compute the row count in the same pass."""
    rows, observation = observe_metrics(rows, rows=F.count("*"))
    return checkpoint(rows), observation.get["rows"]


def end_pass(rows: DataFrame, number: int) -> DataFrame:
    """Truncate the lineage after pass ``number`` of an iterative algorithm.

    A checkpoint inherits the size estimate of its plan, and self-joins multiply that estimate
    until query planning stalls. Writing to Parquet every few passes resets it to the actual size.
    """
    return checkpoint(rows) if (number + 1) % _PASSES_PER_TABLE else stored(rows)


def create_small_dataframe(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job log, that has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    column_values = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(column_values), struct_type)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle task slots."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
