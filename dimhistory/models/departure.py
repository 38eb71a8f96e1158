"""Churn prediction: estimate which members are likely to leave the dimension."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column, columns, pack_struct
from dimhistory.functions.spelling import normalize_text
from dimhistory.functions.times import TimeLike, parse_time
from dimhistory.models.logistic import fit_and_score
from dimhistory.operators.versions import roll_back
from dimhistory.runtime import checkpoint
from dimhistory.spec import DimensionSpec

_NUM_HASHED_FEATURES = 2**14
_PRIOR_STRENGTH = 20.0
_MAX_ITERATIONS = 20
_NUMERIC_FEATURES = ["__tenure", "__settled", "__versions", "__returned"]


def predict_departure_scores(
    history: DataFrame, spec: DimensionSpec, cutoffs: Sequence[TimeLike]
) -> DataFrame:
    """Predict a departure ``score`` for each key active at the last cutoff.

    The score is the probability that the key is absent one period later. Cutoffs must be
    ascending and one period apart. Each earlier cutoff provides training examples: the keys
    active then, labelled by whether they were absent at the next. The history is first rolled
    back to the last cutoff to prevent data leakage from later versions or end dates.

    Features are tenure, time since the last change, the number of versions, earlier absences,
    and the tracked values and their words, which are hashed so that no vocabulary is needed.
    """
    history_at_cutoff = roll_back(history, spec, cutoffs[-1])
    examples = checkpoint(
        _with_features(_build_examples(history_at_cutoff, spec, cutoffs), spec)
    )
    is_latest = column("__cutoff") == spec.at(cutoffs[-1])
    scored = fit_and_score(
        examples.where(~is_latest),
        examples.where(is_latest),
        _PRIOR_STRENGTH,
        maxIter=_MAX_ITERATIONS,
    )
    return scored.select(*columns(spec.keys), "score")


def _build_examples(
    history: DataFrame, spec: DimensionSpec, cutoffs: Sequence[TimeLike]
) -> DataFrame:
    """Build one row per cutoff and active key, with features computed as of that cutoff."""
    periods = [
        F.struct(
            spec.at(cutoff).alias("__cutoff"), spec.at(label_time).alias("__outcome")
        )
        for cutoff, label_time in pairwise([*cutoffs, cutoffs[-1]])
    ]
    rank, start, end, _ = columns(spec.metadata)
    cutoff = column("__cutoff")
    label_time = column("__outcome")
    has_started = start <= cutoff

    def days_between(first: Column, last: Column) -> Column:
        return F.when(
            has_started,
            F.greatest(F.datediff(parse_time(last), parse_time(first)), F.lit(0)),
        )

    return (
        history.select("*", F.inline(F.array(*periods)))
        .withColumns(
            {
                "__age": days_between(start, cutoff),
                "__held": days_between(start, F.least(end, cutoff)),
            }
        )
        .groupBy(*columns(spec.keys), cutoff)
        .agg(
            F.max_by(
                pack_struct(spec.tracked), F.when(has_started & (cutoff < end), rank)
            ).alias("__values"),
            (~F.bool_or((start <= label_time) & (label_time < end))).alias("label"),
            F.log1p(F.max("__age")).alias("__tenure"),
            F.log1p(F.min("__age")).alias("__settled"),
            F.log1p(F.count("__age")).alias("__versions"),
            (F.sum("__held") < F.max("__age")).alias("__returned"),
        )
        .where(column("__values").isNotNull())
    )


def _with_features(examples: DataFrame, spec: DimensionSpec) -> DataFrame:
    def extract_terms(name: str) -> Column:
        value = F.coalesce(
            normalize_text(column("__values", name).cast("string")), F.lit("")
        )
        value_and_words = F.array_union(F.array(value), F.split(value, " "))
        return F.transform(
            value_and_words, lambda term: F.concat(F.lit(f"{name}="), term)
        )

    empty_terms = F.array().cast("array<string>")
    examples = examples.withColumn(
        "__terms", F.concat(empty_terms, *map(extract_terms, spec.tracked))
    )
    hashing_tf = HashingTF(
        inputCol="__terms", outputCol="__hashed", numFeatures=_NUM_HASHED_FEATURES
    )
    assembler = VectorAssembler(
        inputCols=[*_NUMERIC_FEATURES, "__hashed"], outputCol="features"
    )
    features = column("features").alias("features", metadata={"ml_attr": {}})
    assembled = assembler.transform(hashing_tf.transform(examples))
    return assembled.select(*columns(spec.keys), "__cutoff", "label", features)
