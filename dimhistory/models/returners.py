"""Record linkage for members who left and returned under a new business key."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import all_of, column, pack_struct
from dimhistory.functions.spelling import normalize_text, sort_letters
from dimhistory.functions.times import TimeLike, parse_time
from dimhistory.models.logistic import fit_and_score
from dimhistory.operators.ordered import SkewAwareWindow, last_non_null, overall
from dimhistory.runtime import checkpoint
from dimhistory.spec import DimensionSpec

_PRIOR_STRENGTH = 0.1
_MAX_ITERATIONS = 30
_SCORE_BINS = 100


@dataclass(frozen=True)
class ReturningMemberMatcher:
    """Links each new key to the departed key, if any, that most likely was the same member.

    A candidate is scored on which columns match between its last version and the new key's first
    version, the frequency of the new key's names, and the time gap between the two. The weights
    have a monotonicity constraint: more matching columns or a shorter gap never lowers the score.

    This makes the search exact without comparing all pairs. Among departed keys that match a new
    key on a given set of columns, the most recent can only be outscored by one that matches on
    more columns. It is therefore enough to look up the latest departure for each blocking rule,
    i.e. each set of columns that includes a name column.

    Attributes:
        names: Columns that identify a member, compared ignoring case, accents and letter order.
            The dimension must have a single key column.
        context: Columns that support a match but are not sufficient on their own.
        learn_from_names: Whether to also treat a match on all name columns as a confirmed link.
            The score then estimates name agreement, not the probability of being the same member.
    """

    spec: DimensionSpec
    names: Sequence[str]
    context: Sequence[str]
    learn_from_names: bool = False

    def match(
        self, history: DataFrame, confirmed_links: DataFrame, since: TimeLike
    ) -> DataFrame:
        """Return each ``key`` first seen at or after ``since``, with its ``old_key`` and ``score``.

        Earlier keys form the training set. ``confirmed_links`` holds the known links among them,
        as ``old_key`` and ``key``. It may be incomplete, because the score threshold for reporting
        a match is also learned, by maximizing F1 on the training set. If no candidate is
        confirmed, there are no positive examples and no matches are reported.
        """
        members = checkpoint(self._members(history))
        candidates = self._labelled(self._candidates(members), confirmed_links)
        is_new = column("arrived") >= self.spec.at(since)
        num_features = len(self._evidence())
        scored = fit_and_score(
            candidates.where(~is_new),
            candidates,
            _PRIOR_STRENGTH,
            maxIter=_MAX_ITERATIONS,
            lowerBoundsOnCoefficients=Matrices.dense(
                1, num_features, [0.0] * num_features
            ),
        )
        best = checkpoint(
            scored.groupBy("key", "arrived")
            .agg(F.max(pack_struct(["score", "old_key", "label"])).alias("best"))
            .select("key", "arrived", "best.*")
        )
        matches = best.where(
            is_new & (column("score") >= _find_best_threshold(best.where(~is_new)))
        )
        new_keys = members.where(is_new).select("key")
        return new_keys.join(matches, "key", "left").select("key", "old_key", "score")

    @property
    def _compared(self) -> list[str]:
        return [*self.names, *self.context]

    def _members(self, history: DataFrame) -> DataFrame:
        """Return each key's ``arrived`` and ``left`` times, with its column hashes at both."""
        spec = self.spec
        (key,) = spec.keys
        version = pack_struct([*self._compared, spec.valid_from, spec.valid_to])
        order = pack_struct([spec.valid_from, spec.surrogate_key])

        def hash_columns(version_col: str) -> Column:
            normalized = {n: sort_letters(column(version_col, n)) for n in self.names}
            normalized |= {
                n: normalize_text(column(version_col, n).cast("string"))
                for n in self.context
            }
            null_hash = F.xxhash64(F.lit(None))
            return F.struct(
                *(
                    F.nullif(F.xxhash64(col), null_hash).alias(n)
                    for n, col in normalized.items()
                )
            )

        return (
            history.groupBy(column(key).alias("key"))
            .agg(
                F.min_by(version, order).alias("first"),
                F.max_by(version, order).alias("last"),
            )
            .select(
                "key",
                column("first", spec.valid_from).alias("arrived"),
                column("last", spec.valid_to).alias("left"),
                hash_columns("first").alias("on_arrival"),
                hash_columns("last").alias("on_leaving"),
            )
        )

    def _candidates(self, members: DataFrame) -> DataFrame:
        """Pair each arriving key with the latest prior departure (``leaver``) in each block."""
        blocking_rules = [
            rule
            for size in range(1, len(self._compared) + 1)
            for rule in combinations(self._compared, size)
            if set(rule) & set(self.names)
        ]

        def build_block_key(index: int, rule: Sequence[str]) -> Column:
            values = [column("digests", name) for name in rule]
            all_non_null = all_of(value.isNotNull() for value in values)
            return F.when(all_non_null, F.xxhash64(F.lit(index), *values))

        arrivals = members.selectExpr(
            "key", "arrived AS time", "true AS arrives", "on_arrival"
        )
        departures = members.where(column("left") < self.spec.open_end)
        departures = departures.selectExpr("key", "`left`", "false", "on_leaving")
        block_keys = F.array(
            *(build_block_key(index, rule) for index, rule in enumerate(blocking_rules))
        )
        events = (
            arrivals.union(departures)
            .withColumnRenamed("on_arrival", "digests")
            .select("*", F.posexplode(block_keys).alias("pattern", "block"))
            .dropna(subset="block")
        )
        departure = F.when(~column("arrives"), pack_struct(["key", "time", "digests"]))
        windowed = SkewAwareWindow.balanced(
            events, ["block"], ["time", "arrives", "key"]
        ).scan({"leaver": last_non_null(departure), "crowd": overall(F.sum, F.lit(1))})
        name_frequencies = [
            F.max(
                F.when(
                    column("pattern") == blocking_rules.index((name,)), column("crowd")
                )
            ).alias(name)
            for name in self.names
        ]
        return (
            windowed.frame.where("arrives")
            .groupBy("key", column("time").alias("arrived"), "digests")
            .agg(
                F.collect_set("leaver").alias("leavers"),
                F.struct(*name_frequencies).alias("namesakes"),
            )
            .withColumn("leaver", F.explode("leavers"))
            .withColumn("old_key", column("leaver", "key"))
            .where("old_key != key")
        )

    def _labelled(self, candidates: DataFrame, confirmed_links: DataFrame) -> DataFrame:
        """Compute ``features`` and ``label`` for each candidate pair."""
        links = confirmed_links.select(
            "old_key", "key", F.lit(True).alias("label")
        ).distinct()
        features_df = candidates.select(
            "key",
            "old_key",
            "arrived",
            array_to_vector(F.array(*self._evidence())).alias("features"),
            all_of(map(_column_matches, self.names)).alias("same_names"),
        )
        joined = features_df.join(links, ["key", "old_key"], "left")
        label = column("label") | (column("same_names") & F.lit(self.learn_from_names))
        return checkpoint(joined.withColumn("label", F.coalesce(label, F.lit(False))))

    def _evidence(self) -> list[Column]:
        """Return a candidate's feature expressions, signed so that higher values favour a match."""
        agreements = [
            *map(_column_matches, self._compared),
            all_of(map(_column_matches, self.names)),
        ]
        gap_days = F.datediff(
            parse_time(column("arrived")), parse_time(column("leaver", "time"))
        )
        return [
            *(F.when(agreement, 1.0).otherwise(0.0) for agreement in agreements),
            *(
                -F.log1p(F.coalesce(column("namesakes", name), F.lit(0)))
                for name in self.names
            ),
            -F.log1p(F.greatest(gap_days, F.lit(0))),
        ]


def _column_matches(name: str) -> Column:
    return column("digests", name) == column("leaver", "digests", name)


def _find_best_threshold(predictions: DataFrame) -> float:
    """Return the ``score`` threshold that maximizes F1 against ``label``.

    For calibrated scores, the optimal threshold is half the maximum achievable F1 (Lipton, Elkan
    and Narayanaswamy, 2014). F1 is computed from a histogram of the scores.
    """
    bins = predictions.groupBy(F.floor(column("score") * _SCORE_BINS))
    histogram = sorted(
        bins.agg(F.count("*"), F.count_if("label")).collect(), reverse=True
    )
    predicted_positives = accumulate(count for _, count, _ in histogram)
    true_positives = list(accumulate(positives for _, _, positives in histogram))
    best_f1 = max(
        (
            2 * tp / (count + true_positives[-1])
            for count, tp in zip(predicted_positives, true_positives)
        ),
        default=0,
    )
    return best_f1 / 2 if best_f1 else math.inf
