"""Reports on dimension members over time: counts, transitions, survival and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, constant_array
from dimhistory.functions.times import (
    TimeLike,
    moment_text,
    count_times_before,
    parse_time,
)
from dimhistory.operators.changes import AFTER, BEFORE, get_states_at
from dimhistory.operators.intervals import resolve_overlaps
from dimhistory.operators.ordered import SkewAwareWindow, overall
from dimhistory.operators.timeline import (
    CONTINUED_BY_NEXT,
    CONTINUES_PREVIOUS,
    equals_previous,
    spells,
    build_timeline,
)
from dimhistory.runtime import checkpoint, checkpoint_with_count
from dimhistory.spec import DimensionSpec


def count_members_over_time(
    history: DataFrame,
    spec: DimensionSpec,
    timestamps: Sequence[TimeLike],
    by: str,
    kind_col: str,
) -> DataFrame:
    """Count ``members`` and their distinct ``kinds`` per value of ``by`` at each timestamp.

    To avoid exploding a version to every timestamp it spans, each version emits +1 at its first
    timestamp and -1 after its last. A running sum of these deltas gives the count per group.
    """
    timestamps = sorted(map(moment_text, timestamps))
    intervals = resolve_overlaps(
        history.select(columns([*spec.keys, by, kind_col, *spec.metadata])), spec
    )
    group_cols = columns([by, kind_col])
    timestamp = F.get(constant_array(timestamps, "string"), "__index")
    # A group has at most one delta per timestamp, so every window partition is small.
    window = Window.partitionBy(group_cols).orderBy("__index")
    return (
        intervals.select(
            *group_cols,
            count_times_before(spec.valid_from, timestamps).alias("__in"),
            count_times_before(spec.valid_to, timestamps).alias("__out"),
        )
        .where("__in < __out")
        .select(
            *group_cols, F.expr("stack(2, __in, 1, __out, -1) AS (__index, __step)")
        )
        .groupBy(*group_cols, "__index")
        .agg(F.sum("__step").alias("__step"))
        .withColumns(
            {
                "__members": F.sum("__step").over(window),
                "__until": F.lead("__index").over(window),
            }
        )
        .where("__members > 0")
        .withColumn("__index", F.expr("explode(sequence(__index, __until - 1))"))
        .groupBy("__index", column(by))
        .agg(
            F.sum("__members").alias("members"),
            F.count(column(kind_col)).alias("kinds"),
        )
        .select(timestamp.alias("moment"), column(by), "members", "kinds")
    )


def count_monthly_movements(
    history: DataFrame, spec: DimensionSpec, by: str, kind_col: str
) -> DataFrame:
    """Count member movements per ``year_month`` and value of ``by``.

    The counts cover members that ``joined`` or ``departed`` the dimension, ``moved_in`` from or
    ``moved_out`` to another group, or stayed in their group and had their ``kind_changed``.
    """
    is_contiguous = column(CONTINUES_PREVIOUS)
    same_group = equals_previous(history, by)
    kind_changed = ~equals_previous(history, kind_col)
    departed = ~column(spec.current_flag) & ~column(CONTINUED_BY_NEXT)
    movements = {
        "joined": (~is_contiguous, spec.valid_from, column(by)),
        "moved_in": (is_contiguous & ~same_group, spec.valid_from, column(by)),
        "moved_out": (is_contiguous & ~same_group, spec.valid_from, column(BEFORE, by)),
        "kind_changed": (
            is_contiguous & same_group & kind_changed,
            spec.valid_from,
            column(by),
        ),
        "departed": (departed, spec.valid_to, column(by)),
    }
    candidates = [
        F.struct(
            F.when(condition, name).alias("__movement"),
            F.substring(column(time_col).cast("string"), 1, len("yyyy-MM")).alias(
                "year_month"
            ),
            group.alias(by),
        )
        for name, (condition, time_col, group) in movements.items()
    ]
    return (
        build_timeline(history, spec, [by, kind_col])
        .frame.select(F.inline(F.array(*candidates)))
        .dropna(subset="__movement")
        .groupBy("year_month", column(by))
        .agg(
            *(
                F.count_if(column("__movement") == name).alias(name)
                for name in movements
            )
        )
    )


def count_transitions(history: DataFrame, spec: DimensionSpec, by: str) -> DataFrame:
    """Count direct transitions (``moves``) per ``origin`` and ``destination`` value of ``by``.

    ``movers`` counts distinct keys, and ``share`` is the fraction of all moves out of the origin.
    """
    origin = column(BEFORE, by)
    destination = column(by)
    transitions = (
        build_timeline(history, spec, [by])
        .frame.where(column(CONTINUES_PREVIOUS) & (origin != destination))
        .groupBy(
            *columns(spec.keys),
            origin.alias("origin"),
            destination.alias("destination"),
        )
        .agg(F.count("*").alias("moves"))
        .groupBy("origin", "destination")
        .agg(F.sum("moves").alias("moves"), F.count("*").alias("movers"))
    )
    return _with_share(transitions)


def _with_share(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``share`` of its origin's ``moves``, allowing for skewed origins."""
    transitions, row_count = checkpoint_with_count(transitions)
    origin_window = SkewAwareWindow.balanced(
        transitions, ["origin"], ["destination"], largest_key=row_count
    )
    with_totals = origin_window.scan({"share": overall(F.sum, column("moves"))}).frame
    return with_totals.withColumn("share", column("moves") / column("share"))


def compute_survival_curves(
    history: DataFrame, spec: DimensionSpec, by: str, until: TimeLike
) -> DataFrame:
    """Compute Kaplan-Meier curves of spell length in days, grouped by the initial value of ``by``.

    Spells that are still open are right-censored at ``until``. Each group has one row per spell
    length with at least one departure.
    """
    end_time = F.when(column("is_open"), spec.at(until)).otherwise(column("ended"))
    tenure_days = F.datediff(
        parse_time(end_time).cast("date"), parse_time(column("started")).cast("date")
    )
    # After aggregation a group has at most one row per day, regardless of its member count.
    window = Window.partitionBy(column(by))
    conditional_survival = 1 - column("departures") / column("at_risk")
    return (
        spells(history, spec, [by])
        .select(column(by), tenure_days.cast("long").alias("tenure_days"), "is_open")
        .where("tenure_days >= 0")
        .groupBy(column(by), "tenure_days")
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(~column("is_open")).alias("departures"),
        )
        .withColumn(
            "at_risk", F.sum("at_risk").over(window.orderBy(F.desc("tenure_days")))
        )
        .where("departures > 0")
        .withColumn(
            "survival",
            F.product(conditional_survival).over(window.orderBy("tenure_days")),
        )
    )


def forecast_member_counts(
    history: DataFrame,
    spec: DimensionSpec,
    by: str,
    since: TimeLike,
    until: TimeLike,
    periods: int,
) -> DataFrame:
    """Forecast the expected ``members`` per value of ``by`` for each ``period`` after ``until``.

    This is a Markov projection: each period applies the transition probabilities and new member
    counts observed from ``since`` to ``until``. A null value counts as absence. The sparse
    transition matrix stays a DataFrame, so the cardinality of ``by`` is not limited.
    """
    pruned_history = history.select(columns([*spec.keys, by, *spec.metadata]))
    states = get_states_at(pruned_history, spec, since, until)
    transition_cols = column(BEFORE, by).alias("origin"), column(AFTER, by).alias(
        "destination"
    )
    transitions = _with_share(
        states.groupBy(*transition_cols).agg(F.count("*").alias("moves"))
    )
    transitions = transitions.dropna(subset="destination")
    # Store each value's constants (initial and new member counts) in an extra self-transition row.
    constants = transitions.groupBy("destination").agg(
        column("destination").alias("origin"),
        F.expr("sum(moves) AS present"),
        F.expr("sum(if(origin IS NULL, moves, 0)) AS newcomers"),
    )
    transition_matrix = checkpoint(
        constants.unionByName(transitions, allowMissingColumns=True)
    )

    # Each iteration advances all periods computed so far by one, which keeps the query plan linear.
    member_counts = transition_matrix.dropna(subset="present").selectExpr(
        "origin", "present AS __0"
    )
    period_aggs = []
    for period in range(1, periods + 1):
        period_aggs.append(
            F.expr(f"sum(coalesce(newcomers, share * __{period - 1})) AS __{period}")
        )
        by_destination = member_counts.join(transition_matrix, "origin").groupBy(
            column("destination").alias("origin")
        )
        member_counts = by_destination.agg(F.expr("max(present) AS __0"), *period_aggs)
    period_counts = F.array(*(f"__{period}" for period in range(periods + 1)))
    exploded_counts = F.posexplode(period_counts).alias("period", "members")
    forecast = member_counts.select(column("origin").alias(by), exploded_counts)
    return forecast.where("period > 0")
