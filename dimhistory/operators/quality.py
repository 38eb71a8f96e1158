"""Data quality operators to audit, repair and convert unvalidated history tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import any_null, column, columns, pack_struct
from dimhistory.functions.times import parse_time
from dimhistory.operators.changes import BEFORE
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.ordered import (
    SkewAwareWindow,
    lead_value,
    preceding_max,
    overall,
    lag_value,
)
from dimhistory.operators.screening import (
    COPY_COUNT,
    REJECT_REASON,
    DUPLICATE,
    deduplicate_with_counts,
)
from dimhistory.operators.skew import repeat_rows
from dimhistory.operators.timeline import (
    CONTINUES_PREVIOUS,
    FIRST_VERSION,
    LAST_VERSION,
    collapse_runs,
    label_runs,
)
from dimhistory.operators.versions import has_nonempty_interval
from dimhistory.spec import DimensionSpec


def _has_invalid_timestamp(spec: DimensionSpec) -> Column:
    return (
        parse_time(column(spec.valid_from)).isNull()
        | parse_time(column(spec.valid_to)).isNull()
    )


def audit(history: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Return one row per ``history`` row and violated SCD Type 2 invariant, named in ``fault``.

    ``NULL_ID``, ``NULL_SK``, ``NULL_FLAG``: a null business key, surrogate key or current flag.
    ``SHARED_SK``: another row has the same surrogate key.
    ``SEVERAL_OPEN``: this row and another with the same key are both flagged as current.
    ``BAD_TIME``: a bound is not a valid timestamp, so the remaining checks are skipped.
    ``EMPTY_INTERVAL``: the start is not before the end.
    ``FLAG_MISMATCH``: the current flag disagrees with whether the row is open-ended.
    ``OVERLAP``: the validity interval overlaps that of another row with the same key.

    When sorted by start, a row overlaps another if and only if an earlier row ends after its start
    or the next row starts before its end, so no self-join is needed.
    """
    surrogate_key, start, end, is_current = columns(spec.metadata)
    copy_count = column(COPY_COUNT)
    has_key = ~any_null(spec.keys)
    has_invalid_time = column("__bad_time")
    flagged_df = (
        history.select(columns([*spec.keys, *spec.metadata]))
        .withColumn("__bad_time", _has_invalid_timestamp(spec))
        .withColumn("__sound", ~has_invalid_time & has_nonempty_interval(spec))
    )
    validity_cols = [spec.valid_from, spec.valid_to, spec.current_flag]
    by_key = SkewAwareWindow.balanced(
        deduplicate_with_counts(flagged_df),
        spec.keys,
        ["__sound", *validity_cols, spec.surrogate_key],
        like=flagged_df,
    ).scan(
        {
            "__reach": preceding_max(F.when(column("__sound"), end)),
            "__next": lead_value(pack_struct([spec.valid_from])),
            "__open": overall(F.sum, F.when(is_current, copy_count)),
        }
    )
    by_surrogate_key = SkewAwareWindow.balanced(
        by_key.frame,
        [spec.surrogate_key],
        [*spec.keys, *validity_cols],
        like=flagged_df,
    ).scan({"__holders": overall(F.sum, copy_count)})

    has_overlap = (column("__reach") > start) | (
        column("__next", spec.valid_from) < end
    )
    checks = {
        "NULL_ID": ~has_key,
        "NULL_SK": surrogate_key.isNull(),
        "NULL_FLAG": is_current.isNull(),
        "SHARED_SK": surrogate_key.isNotNull() & (column("__holders") > 1),
        "SEVERAL_OPEN": has_key & is_current & (column("__open") > 1),
        "BAD_TIME": has_invalid_time,
        "EMPTY_INTERVAL": ~has_invalid_time & ~has_nonempty_interval(spec),
        "FLAG_MISMATCH": ~has_invalid_time & (is_current != (end == spec.open_end)),
        "OVERLAP": has_key & column("__sound") & (has_overlap | (copy_count > 1)),
    }
    failed_checks = F.array(
        *(F.when(is_violated, name) for name, is_violated in checks.items())
    )
    violations = by_surrogate_key.frame.select(
        *columns(spec.keys),
        surrogate_key,
        start,
        end,
        F.explode(failed_checks).alias("fault"),
        copy_count,
    )
    return repeat_rows(violations.dropna(subset="fault"), COPY_COUNT)


def rebuild_history(
    history: DataFrame, spec: DimensionSpec, target: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Rebuild a corrupt history using the column names of ``target``.

    Rows with a null key or an unparseable or empty interval are dropped. Rows with the same key
    and start are deduplicated, keeping the greatest by surrogate key, end, tracked columns and
    then other columns. Each interval is truncated at the next start, and adjacent versions with
    equal tracked values are merged. Current flags are derived from the end times, and surrogate
    keys are reassigned in order of start and business key.

    Returns the repaired history, and the dropped rows with ``COPY_COUNT`` and ``REJECT_REASON``.
    """
    start = column(spec.valid_from)
    end = column(spec.valid_to)
    next_start = column("__next_start")
    attributes = spec.attributes(history)
    untracked = [name for name in attributes if name not in spec.tracked]
    reject_reason = (
        F.when(any_null(spec.keys), "NULL_ID")
        .when(_has_invalid_timestamp(spec), "BAD_TIME")
        .when(~has_nonempty_interval(spec), "EMPTY_INTERVAL")
    )
    valid_df = history.where(reject_reason.isNull())
    tiebreakers = [
        spec.surrogate_key,
        spec.valid_to,
        *spec.tracked,
        *untracked,
        spec.current_flag,
    ]
    ranked = SkewAwareWindow.balanced(
        deduplicate_with_counts(valid_df),
        spec.keys,
        [spec.valid_from, *tiebreakers],
        like=valid_df,
    ).scan({"__next_start": lead_value(start)})
    is_superseded = start.eqNullSafe(next_start)

    deduplicated = (
        ranked.where(~is_superseded)
        .with_columns({spec.valid_to: F.least(end, next_start)})
        .scan({BEFORE: lag_value(pack_struct([spec.valid_to, *spec.tracked]))})
        .with_columns(
            {CONTINUES_PREVIOUS: start.eqNullSafe(column(BEFORE, spec.valid_to))}
        )
    )
    runs = collapse_runs(
        label_runs(deduplicated, spec.valid_from, spec.tracked).frame, spec, attributes
    )
    versions = runs.select(
        *columns(spec.keys),
        *(column(FIRST_VERSION, name) for name in attributes),
        column(FIRST_VERSION, spec.valid_from).alias(target.valid_from),
        column(LAST_VERSION, spec.valid_to).alias(target.valid_to),
        (column(LAST_VERSION, spec.valid_to) == spec.open_end).alias(
            target.current_flag
        ),
    )
    versions = add_row_numbers(
        versions, [target.valid_from, *spec.keys], target.surrogate_key
    )

    invalid_df = deduplicate_with_counts(
        history.where(reject_reason.isNotNull())
    ).withColumn(REJECT_REASON, reject_reason)
    duplicates = ranked.frame.select(
        *columns(history.columns),
        (column(COPY_COUNT) - F.when(is_superseded, 0).otherwise(1)).alias(COPY_COUNT),
        F.when(is_superseded, "SAME_START").otherwise(DUPLICATE).alias(REJECT_REASON),
    )
    repaired_df = versions.select(
        columns([*spec.source_columns(history), *target.metadata])
    )
    return repaired_df, invalid_df.unionByName(duplicates.where(column(COPY_COUNT) > 0))


def convert_validity(
    history: DataFrame, spec: DimensionSpec, target: DimensionSpec
) -> tuple[DataFrame, DataFrame]:
    """Rename columns to match ``target`` and cast bounds to timestamps, with null for an open end.

    Intervals and surrogate keys are not repaired. Returns the distinct converted rows, and the
    rows rejected for a null key, null flag or invalid timestamp with their ``REJECT_REASON``.
    """
    reject_reason = (
        F.when(any_null(spec.keys), "NULL_ID")
        .when(column(spec.current_flag).isNull(), "NULL_FLAG")
        .when(_has_invalid_timestamp(spec), "BAD_TIME")
    )

    def cast_bound(name: str) -> Column:
        return F.nullif(column(name), spec.open_end).try_cast("timestamp_ntz")

    converted_df = history.where(reject_reason.isNull()).select(
        *columns(spec.source_columns(history)),
        column(spec.surrogate_key).alias(target.surrogate_key),
        cast_bound(spec.valid_from).alias(target.valid_from),
        cast_bound(spec.valid_to).alias(target.valid_to),
        column(spec.current_flag).alias(target.current_flag),
    )
    return converted_df.distinct(), history.withColumn(
        REJECT_REASON, reject_reason
    ).dropna(subset=REJECT_REASON)
