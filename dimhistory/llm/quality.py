"""Score document quality with pairwise ranking, and filter at a quantile of the corpus scores.

``QualityRanker`` learns a Bradley-Terry strength from pairwise document preferences.
``QualityFilter`` rejects documents whose strength is below a corpus-wide quantile. Scoring uses
only the text, which is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.llm.bradley_terry import StrengthModel
from dimhistory.llm.documents import text_or_empty
from dimhistory.llm.quality_features import FEATURES, build_feature_matrix
from dimhistory.llm.texts import iter_block_slices, map_blocks
from dimhistory.llm.workers import distribute_library
from dimhistory.operators.numbering import add_row_numbers
from dimhistory.operators.skew import join_lookup
from dimhistory.runtime import stored, materialize_with_weight

# Quantiles are computed from a histogram with this many bins per unit of strength.
_BINS_PER_UNIT = 64


def pairs_from_labels(
    labels_df: DataFrame, opponents: int = 4, seed: int = 0
) -> DataFrame:
    """Build (``winner``, ``loser``) preference pairs from ``doc_id`` and a ``label`` of 1 or 0.

    Each majority-class document is paired round-robin with up to ``opponents`` minority-class ones,
    so the pair count is linear in the label count. Null and conflicting labels are dropped.
    """
    consensus_df = _get_consensus_labels(labels_df).withColumn(
        "lot", F.xxhash64("doc_id", F.lit(seed))
    )
    numbered_df = add_row_numbers(consensus_df, ["good", "lot", "doc_id"], "place")
    class_counts = dict(numbered_df.groupBy("good").count().collect())
    majority_is_good = class_counts.get(True, 0) >= class_counts.get(False, 0)
    minority_count = max(class_counts.get(not majority_is_good, 0), 1)
    majority_column, minority_column = (
        ("winner", "loser") if majority_is_good else ("loser", "winner")
    )
    start_index = column("place") * min(opponents, minority_count)
    majority_df = numbered_df.where(column("good") == majority_is_good).select(
        column("doc_id").alias(majority_column),
        F.explode(
            F.sequence(start_index, start_index + min(opponents, minority_count) - 1)
        ).alias("turn"),
    )
    minority_df = numbered_df.where(column("good") != majority_is_good).select(
        column("doc_id").alias(minority_column), "place"
    )
    pairs_df = majority_df.join(
        minority_df, column("turn") % minority_count == column("place") % minority_count
    )
    return pairs_df.select("winner", "loser")


@dataclass(frozen=True)
class QualityRanker:
    """Assigns a strength to each full text. Null text counts as empty, and identical texts tie."""

    model: StrengthModel
    id_column: str = "doc_id"
    text_column: str = "text"

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        pairs_df: DataFrame,
        *,
        max_pairs: int = 20_000,
        penalty: float = 0.1,
        id_column: str = "doc_id",
        text_column: str = "text",
    ) -> QualityRanker:
        """Fit on pairs of ``winner`` and ``loser`` ids, which must match the id type in ``docs``.

        Pairs are deduplicated, and those with a null or unknown id are ignored. For duplicate ids,
        the lexicographically smallest feature vector is used. With no pairs, all strengths are 0.

        Args:
            max_pairs: The maximum number of training pairs, sampled by hash. Only these pairs and
                their documents' features are collected to the driver.
            penalty: The L2 regularisation weight.
        """
        hashed_ids = [F.xxhash64(side).alias(side) for side in ("winner", "loser")]
        hashed_pairs_df = (
            pairs_df.dropna(subset=["winner", "loser"]).select(hashed_ids).distinct()
        )
        sample_df = _sample_pairs(hashed_pairs_df, max_pairs)
        sample_keys_df = F.broadcast(
            sample_df.select(F.explode(F.array("winner", "loser")).alias("key"))
        )
        text = F.make_valid_utf8(text_or_empty(text_column)).alias("text")
        texts_df = docs.select(F.xxhash64(column(id_column)).alias("key"), text)
        features_df = map_blocks(
            texts_df.join(sample_keys_df, "key", "semi"),
            lambda block: [build_feature_matrix(block).tolist()],
            "features array<double>",
        )
        examples = features_df.groupBy("key").agg(F.min("features").alias("features"))
        examples = examples.toArrow().sort_by("key")
        features = examples["features"].combine_chunks().flatten().to_numpy()

        index_by_key = {
            key: index for index, key in enumerate(examples["key"].to_pylist())
        }
        index_pairs = [
            (index_by_key[a], index_by_key[b])
            for a, b in sample_df.collect()
            if a in index_by_key and b in index_by_key
        ]
        winners, losers = np.array(sorted(index_pairs), int).reshape(-1, 2).T
        model = StrengthModel.fit(
            features.reshape(-1, len(FEATURES)), winners, losers, penalty
        )
        return cls(model, id_column, text_column)

    def strengths(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``strength`` for every row, regardless of its id or other columns."""
        return docs.select(column(self.id_column).alias("doc_id"), self.strength(docs))

    def strength(self, docs: DataFrame) -> Column:
        """Return a column expression that computes the strength of each text in ``docs``."""
        distribute_library(docs.sparkSession)
        model = self.model

        def score(texts: pa.Array) -> pa.Array:
            block_strengths = [
                model.strengths(build_feature_matrix(texts[block]))
                for block in iter_block_slices(texts)
            ]
            return pa.array(np.concatenate(block_strengths))

        score_udf = F.arrow_udf(score, "double")
        return score_udf(F.make_valid_utf8(text_or_empty(self.text_column))).alias(
            "strength"
        )


@dataclass(frozen=True)
class QualityFilter:
    """Filters at a corpus strength quantile. Tied documents are accepted or rejected together.

    Attributes:
        quantile: The fraction of the corpus below the threshold.
        threshold: The minimum accepted strength.
        cutoff: The score assigned to a document at the threshold.
    """

    ranker: QualityRanker
    quantile: float
    threshold: float
    cutoff: float = 0.5

    @classmethod
    def at_quantile(
        cls,
        ranker: QualityRanker,
        strengths_df: DataFrame,
        quantile: float,
        cutoff: float = 0.5,
    ) -> QualityFilter:
        """Build a filter that rejects as many rows as ties allow, up to the fraction ``quantile``."""
        histogram_df = strengths_df.groupBy(_strength_bin()).count()
        thresholds, (counts_below,) = _get_candidate_thresholds(histogram_df)
        fractions_below = counts_below / max(counts_below[-1], 1)
        index = np.searchsorted(fractions_below, max(quantile, 0), side="right") - 1
        return cls(
            ranker, float(fractions_below[index]), float(thresholds[index]), cutoff
        )

    def scores(self, strengths_df: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, and an ``accepted`` flag for scores at or above the cutoff.

        The score is the probability of being preferred over a fixed reference document.
        """
        odds = F.exp(self.threshold - column("strength")) * (1 - self.cutoff)
        score = self.cutoff / (self.cutoff + odds)
        return strengths_df.withColumns(
            {"score": score, "accepted": score >= self.cutoff}
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the accepted rows, preserving duplicates and all columns."""
        return docs.where(self.ranker.strength(docs) >= self.threshold)


def best_quantile(
    strengths_df: DataFrame, labels_df: DataFrame, cutoff: float = 0.5
) -> float:
    """Return the rejection rate that minimises cost over all labels, or 0 if there are none.

    Accepting a bad document costs ``cutoff`` and rejecting a good one costs ``1 - cutoff``, so the
    threshold falls where a document is good with probability ``cutoff``. Among equal-cost
    thresholds, prefer rejecting nothing; otherwise use the one closest to their midpoint.
    """
    joined_df = join_lookup(
        strengths_df, _get_consensus_labels(labels_df), ["doc_id"], "left", ["strength"]
    )
    is_good = column("good")
    histogram_df = joined_df.groupBy(_strength_bin()).agg(
        F.count("*"), F.count_if(is_good), F.count_if(~is_good)
    )
    thresholds, (counts_below, good_below, bad_below) = _get_candidate_thresholds(
        histogram_df
    )
    costs = (1 - cutoff) * good_below - cutoff * bad_below
    best_indices = np.flatnonzero(costs == costs.min())
    if best_indices[0] == 0:
        return 0.0
    midpoint = thresholds[best_indices[[0, -1]]].mean()
    return float(
        counts_below[best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]]
        / counts_below[-1]
    )


def _sample_pairs(pairs_df: DataFrame, sample_size: int) -> DataFrame:
    """Sample the pairs with the lowest hashes, sorting only about ``2 * sample_size`` of them."""
    pairs_df, num_pairs = materialize_with_weight(pairs_df, stored)
    pair_hash = F.xxhash64(*pairs_df.columns)
    candidates_df = pairs_df.where(
        (pair_hash / 2.0**64 + 0.5) * num_pairs < 2 * sample_size + 100
    )
    return stored(candidates_df.orderBy(pair_hash).limit(sample_size))


def _get_consensus_labels(labels_df: DataFrame) -> DataFrame:
    label = column("label").cast("int")
    valid_df = labels_df.where(column("doc_id").isNotNull() & label.isin(0, 1))
    consensus = F.when(F.min(label) == F.max(label), F.min(label) == 1)
    return valid_df.groupBy("doc_id").agg(consensus.alias("good")).dropna()


def _strength_bin() -> Column:
    return F.floor(column("strength") * _BINS_PER_UNIT)


def _get_candidate_thresholds(histogram_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return thresholds before, between and after the bins, and the cumulative counts below each.

    The model bounds the strengths, so the number of bins is bounded regardless of corpus size.
    """
    rows = sorted(map(tuple, histogram_df.collect()))
    bins, *counts = np.array(rows, np.int64).reshape(-1, len(histogram_df.columns)).T
    midpoints = (bins[:-1] + 1 + bins[1:]) / 2 / _BINS_PER_UNIT
    lower = bins[:1] / _BINS_PER_UNIT - 1
    upper = bins.max(initial=0) / _BINS_PER_UNIT + 1
    return np.hstack([lower, midpoints, upper]), np.pad(
        np.cumsum(counts, axis=1), [(0, 0), (1, 0)]
    )
