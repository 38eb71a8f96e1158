"""Maintenance jobs that modify a stored history outside the regular loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.errors import SchemaMismatch
from dimhistory.functions.columns import (
    all_of,
    column,
    columns,
    pack_struct,
    project_like,
)
from dimhistory.functions.times import OPEN_END, TimeLike, moment_text
from dimhistory.operators import timeline, versions
from dimhistory.operators.facts import build_placeholder_versions
from dimhistory.operators.merge import apply_type1_updates
from dimhistory.operators.retraction import REMOVED, REPLACED_BY, withdraw
from dimhistory.operators.screening import get_valid_rows
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.timeline import FIRST_VERSION, LAST_VERSION, RUN_KEY
from dimhistory.runtime import (
    checkpoint,
    run_concurrently,
    materialize_if_mutable,
    materialize_with_weight,
)
from dimhistory.sources.folder import FolderTable
from dimhistory.sources.histories import FolderHistory, TableHistory
from dimhistory.sources.tables import Table
from dimhistory.spec import DimensionSpec, FactSpec

ARCHIVE_YEAR = "archive_year"

# Key in a history's notes that stores the paths of its archives.
_ARCHIVES = "archives"


class ErasureResult(NamedTuple):
    """The keys that were erased, and the superseded folders that may still hold their values."""

    keys: DataFrame
    left_to_delete: list[str]


def upsert_versions(
    target: TableHistory, delta: DataFrame, load_time: TimeLike
) -> None:
    """Upsert the delta of a load by surrogate key. Idempotent.

    Closed versions are immutable, so delta rows that are neither live nor above the highest key
    have already been applied. A ``FolderHistory`` therefore need not read its closed versions.
    """
    target.publish()
    live = target.live()
    key = target.spec.surrogate_key
    existing = live.select(column(key), pack_struct(live.columns).alias("__stored"))
    updates = delta.select(column(key), pack_struct(live.columns).alias("__changed"))
    upserted = (
        existing.join(updates, [key], "full")
        .where(
            column("__stored").isNotNull() | (column(key) > target.marks().highest_key)
        )
        .select(F.coalesce("__changed", "__stored").alias("__row"))
    )
    target.stage_live(upserted.select("__row.*"), (moment_text(load_time),))
    target.publish()


def roll_back(target: FolderHistory, as_of: TimeLike) -> None:
    """Roll back all loads after ``as_of``. Their surrogate keys are not reused."""
    target.publish()
    retained_loads = [load for load in target.loads if load <= moment_text(as_of)]
    target.rewrite(
        versions.roll_back(target.read(), target.spec, as_of), retained_loads
    )


def retract_load(
    target: FolderHistory, load_time: TimeLike, removed_table: FolderTable
) -> None:
    """Remove one load from the history while keeping all later loads. Idempotent.

    Removed versions are written to ``removed_table`` with their ``replaced_by`` surrogate key,
    if any, so that facts can be re-keyed. Their own keys are not reused.
    """
    target.publish()
    timestamp = moment_text(load_time)
    if timestamp not in target.loads:
        return
    next_load = min(
        (load for load in target.loads if load > timestamp), default=OPEN_END
    )
    history = target.read()
    result = withdraw(history, target.spec, timestamp, next_load)
    removed = (
        result.where(REMOVED)
        .drop(REMOVED)
        .withColumnRenamed(REPLACED_BY, "replaced_by")
    )
    removed_table.put(timestamp, removed)
    retained = project_like(result.where(~column(REMOVED)), history)
    target.rewrite(retained, [load for load in target.loads if load != timestamp])


def add_placeholders(
    target: TableHistory,
    facts: DataFrame,
    fact_spec: FactSpec,
    default_start: TimeLike,
    inferred_table: FolderTable,
) -> DataFrame:
    """Insert and return a placeholder version for each fact key missing from the dimension.

    Keys with archived versions are not considered missing. Placeholders are tracked in
    ``inferred_table`` until they are completed.
    """
    target.publish()
    spec = target.spec
    max_key = target.marks().highest_key
    live = target.live()
    placeholders = build_placeholder_versions(
        facts, fact_spec, _read_with_archives(target), spec, default_start, max_key
    )
    inferred_table.put(
        f"from-{inferred_table.commit.number}",
        placeholders.select(columns(_version_key_columns(spec))),
    )
    target.stage_live(live.unionByName(project_like(placeholders, live)))
    target.publish()
    return placeholders


def complete_placeholders(
    target: TableHistory, snapshot: DataFrame, inferred_table: FolderTable
) -> None:
    """Populate the open placeholders in ``inferred_table`` whose keys appear in the snapshot.

    Run this before merging the snapshot. Otherwise the merge closes the placeholder and opens a
    new version, leaving the facts that reference the placeholder permanently without attributes.
    """
    target.publish()
    if not inferred_table.exists():
        return
    spec = target.spec
    live = target.live()
    snapshot = materialize_if_mutable(snapshot)
    inferred_keys = inferred_table.read().distinct().withColumn("__listed", F.lit(True))
    flagged = live.join(inferred_keys, _version_key_columns(spec), "left")
    all_attributes_null = all_of(
        column(name).isNull() for name in spec.attributes(live)
    )
    is_pending = (
        column("__listed").isNotNull() & column(spec.current_flag) & all_attributes_null
    )
    type1_spec = replace(spec, tracked=(), overwritten=spec.attributes(live))
    completed = apply_type1_updates(
        flagged.where(is_pending), snapshot, type1_spec, like=inferred_keys
    )
    target.stage_live(
        project_like(flagged.where(~is_pending).unionByName(completed), live)
    )
    target.publish()
    valid_rows = get_valid_rows(snapshot, spec.keys)
    inferred_table.overwrite(
        inferred_table.read().join(valid_rows, list(spec.keys), "anti")
    )


def _version_key_columns(spec: DimensionSpec) -> list[str]:
    """Return the columns that identify a version.

    The surrogate key is not enough: an interrupted run may have recorded it without committing it.
    """
    return [*spec.keys, spec.surrogate_key, spec.valid_from]


def _get_archives(target: TableHistory) -> list[FolderTable]:
    """Return the history's existing archive tables."""
    spark = target.table.journal.spark
    tables = (FolderTable(spark, path) for path in target.notes.get(_ARCHIVES, []))
    return [table for table in tables if table.exists()]


def _read_with_archives(target: TableHistory) -> DataFrame:
    """Read all versions, including archived ones."""
    history = target.read()
    for archive in _get_archives(target):
        history = history.unionByName(
            archive.read().drop(ARCHIVE_YEAR), allowMissingColumns=True
        )
    return history


def archive_closed(
    target: TableHistory, archive: FolderTable, cutoff: TimeLike
) -> None:
    """Move versions that ended before ``cutoff`` to an archive partitioned by end year.

    The version with the highest surrogate key is retained, so keys generated from the live
    table's maximum stay unique. The live table is replaced only after the archive is published,
    and retrying a run that failed in between does not archive duplicates. The archive path is
    recorded in the history's notes so that the erasure and placeholder jobs include it.
    """
    target.publish()
    if archive.path not in (archive_paths := target.notes.get(_ARCHIVES, [])):
        target.stage_unchanged(
            target.live(), **{_ARCHIVES: [*archive_paths, archive.path]}
        )
        target.publish()
    spec, history = target.spec, target.read()
    key = column(spec.surrogate_key)
    valid_to = column(spec.valid_to)
    max_key = history.agg(versions.highest_key(spec)).first()[0]
    should_archive = (
        ~column(spec.current_flag) & (valid_to < spec.at(cutoff)) & (key != max_key)
    )

    to_archive = history.where(should_archive).withColumn(
        ARCHIVE_YEAR, F.left(valid_to.cast("string"), F.lit(4))
    )
    if archive.exists():
        to_archive = project_like(
            to_archive.join(archive.read(), [spec.surrogate_key], "anti"), to_archive
        )
    _write_partitioned_by_year(archive, to_archive, archive.commit.parts)
    target.replace(history.where(~should_archive))


def _write_partitioned_by_year(
    archive: FolderTable, df: DataFrame, retained_parts: Mapping[str, str]
) -> None:
    year = column(ARCHIVE_YEAR)
    folders_by_year = archive.write_split(
        df, F.when(year.rlike("[0-9]{4}"), year).otherwise("undated")
    )
    new_parts = {
        f"{year}-{archive.commit.number + 1}": folder
        for year, folder in folders_by_year.items()
    }
    archive.stage_parts(df.schema, {**retained_parts, **new_parts})
    archive.publish()


def erase_departed_keys(
    target: FolderHistory,
    source: DataFrame,
    pii_columns: Sequence[str],
    cutoff: TimeLike,
) -> ErasureResult:
    """Set ``pii_columns`` to null in all versions of the keys deleted before ``cutoff``.

    Archived versions are included. Keys that are open or have reappeared in ``source`` are
    skipped. Superseded copies written by this run are deleted. Paths of those from earlier runs
    are returned, and the erasure is complete only once the storage owner has deleted them too.
    """
    target.publish()
    spec = target.spec
    history = _read_with_archives(target)
    archives = _get_archives(target)
    if missing_columns := [name for name in pii_columns if name not in history.columns]:
        raise SchemaMismatch(f"the history has no columns {missing_columns} to erase")
    keys = columns(spec.keys)
    is_recent = column(spec.current_flag) | (column(spec.valid_to) >= spec.at(cutoff))
    keys_to_erase, weight = materialize_with_weight(
        history.select(*keys, is_recent.alias("__spared"))
        .union(source.select(*keys, F.lit(True)))
        .groupBy(keys)
        .agg(F.bool_or("__spared").alias("__spared"))
        .where("NOT __spared")
        .select(keys)
    )

    def nullify_pii(df: DataFrame) -> DataFrame:
        erasure_flags = keys_to_erase.withColumn("__erased", F.lit(True))
        flagged = join_lookup(
            df, erasure_flags, spec.keys, "left", [spec.surrogate_key], weight=weight
        )
        present_columns = [name for name in pii_columns if name in df.columns]
        replacements = {
            name: F.when(column("__erased").isNull(), column(name))
            for name in present_columns
        }
        return project_like(flagged.withColumns(replacements), df)

    for archive in archives:
        _write_partitioned_by_year(archive, nullify_pii(archive.read()), {})
    target.replace(nullify_pii(target.read()))
    tables = [target.table, *archives]
    for table in tables:
        table.remove_own_superseded()
    return ErasureResult(
        keys_to_erase, [path for table in tables for path in table.superseded()]
    )


def compact(
    history: DataFrame,
    spec: DimensionSpec,
    retained_columns: Sequence[str],
    target: Table,
    key_map: Table,
) -> None:
    """Track only ``retained_columns``, merging consecutive versions that match on them.

    ``target`` gets one row per run of such versions, with the first version's surrogate key,
    the ``versions`` count and the final value of every other tracked column as
    ``last_<column>``. ``key_map`` maps each surrogate key in a run to its ``kept_key``, so that
    facts can be re-keyed to the new rows.
    """
    runs = timeline.label_runs(
        timeline.build_timeline(history, spec, spec.tracked),
        spec.surrogate_key,
        retained_columns,
    )
    required_columns = [*spec.keys, *spec.tracked, *spec.metadata, RUN_KEY]
    labelled = checkpoint(runs.frame.select(columns(required_columns)))
    compacted = timeline.collapse_runs(labelled, spec, spec.tracked).select(
        column(FIRST_VERSION, spec.surrogate_key),
        *columns(spec.keys),
        *(column(FIRST_VERSION, name) for name in retained_columns),
        *(
            column(LAST_VERSION, name).alias(f"last_{name}")
            for name in spec.tracked
            if name not in retained_columns
        ),
        column(FIRST_VERSION, spec.valid_from),
        column(LAST_VERSION, spec.valid_to),
        column(LAST_VERSION, spec.current_flag),
        "versions",
    )
    mapping = labelled.select(
        column(spec.surrogate_key), column(RUN_KEY).alias("kept_key")
    )
    spark = history.sparkSession
    run_concurrently(
        spark, lambda: target.overwrite(compacted), lambda: key_map.overwrite(mapping)
    )
