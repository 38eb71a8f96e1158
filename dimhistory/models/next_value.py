"""Predict an attribute's next value from members' historical transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns
from dimhistory.functions.spelling import normalize_text
from dimhistory.functions.times import TimeLike
from dimhistory.operators.changes import BEFORE
from dimhistory.operators.ordered import lag_value
from dimhistory.operators.skew import join_lookup
from dimhistory.operators.timeline import CONTINUES_PREVIOUS, build_timeline
from dimhistory.runtime import checkpoint
from dimhistory.spec import DimensionSpec

# Pseudocount of misses added to every context, so a specific context needs enough support to win.
_CONFIDENCE_SMOOTHING = 10


def predict_next_values(
    history: DataFrame, spec: DimensionSpec, column_name: str, cutoff: TimeLike
) -> DataFrame:
    """Train on transitions of ``column_name`` before ``cutoff`` and predict the remaining ones.

    The model is a variable-order Markov chain. Each transition has four contexts: the previous
    two values, the previous value, the normalized previous value, and the empty context. Each
    context predicts its most frequent next value, and the most confident prediction is selected.

    Returns each transition from ``cutoff`` onward with its ``old_value``, ``new_value`` and
    ``predicted_value``.
    """
    transitions = checkpoint(_extract_transitions(history, spec, column_name))
    is_training = column(spec.valid_from) < spec.at(cutoff)
    predictions = _fit_context_predictions(
        _explode_contexts(transitions.where(is_training))
    )

    scoring_df = _explode_contexts(transitions.where(~is_training))
    candidates = join_lookup(
        scoring_df, predictions, ["__context"], "left", [spec.surrogate_key]
    )
    # A transition always changes the value, so predict the old value only as a last resort.
    priority = F.struct(
        column("__proposal") != column("old_value"), "__record", "__proposal"
    )
    group_cols = columns([spec.surrogate_key, *spec.keys, "old_value", "new_value"])
    return candidates.groupBy(group_cols).agg(
        F.max_by("__proposal", priority).alias("predicted_value")
    )


def _extract_transitions(
    history: DataFrame, spec: DimensionSpec, column_name: str
) -> DataFrame:
    old = column(BEFORE, column_name)
    new = column(column_name)
    return (
        build_timeline(history, spec, [column_name])
        .where(column(CONTINUES_PREVIOUS) & (old != new))
        .scan({"__older": lag_value(old)})
        .frame.select(
            *columns([spec.surrogate_key, *spec.keys, spec.valid_from, "__older"]),
            old.alias("old_value"),
            new.alias("new_value"),
        )
    )


def _explode_contexts(transitions: DataFrame) -> DataFrame:
    old = column("old_value")
    contexts = [
        [column("__older"), old],
        [old],
        [normalize_text(old.cast("string"))],
        [],
    ]
    hashes = [
        F.xxhash64(F.lit(level), *context) for level, context in enumerate(contexts)
    ]
    return transitions.withColumn("__context", F.explode(F.array(*hashes)))


def _fit_context_predictions(train_df: DataFrame) -> DataFrame:
    return (
        train_df.groupBy("__context", "new_value")
        .count()
        .groupBy("__context")
        .agg(
            F.min_by("new_value", F.struct(-column("count"), "new_value")).alias(
                "__proposal"
            ),
            (F.max("count") / (F.sum("count") + _CONFIDENCE_SMOOTHING)).alias(
                "__record"
            ),
        )
    )
