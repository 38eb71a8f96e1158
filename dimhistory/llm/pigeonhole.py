"""Plan a Hamming distance search using the general pigeonhole principle (Qin et al., 2018).

Split the 64 bits into m partitions and give each a threshold of at least -1. If the thresholds sum
to d - m + 1, two codes within distance d are within the threshold in at least one partition.
Thresholds are chosen per code: -1 skips a partition where the code has many neighbours, at the
cost of more probes in another. Grouping correlated bits makes this trade-off worthwhile.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimhistory.functions.columns import column
from dimhistory.llm.workers import batch_by_size, distribute_library

BITS = 64

BitPositions = tuple[int, ...]

# Each probe shuffles one row, which costs about as much as verifying this many candidates.
_PROBE_COST = 16
_HISTOGRAM_BITS = 11
_PROBES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class Partition:
    """A subset of bit positions, with statistics for estimating neighbour counts on those bits.

    Attributes:
        histograms: For each bit slice, the fraction of all codes at each distance (column)
            from each value (row). Slices are assumed to be independent.
    """

    bits: BitPositions
    histograms: dict[BitPositions, np.ndarray]

    @property
    def mask(self) -> int:
        return _build_bitmask(self.bits)

    def share_within(self, codes: np.ndarray, max_distance: int) -> np.ndarray:
        """Estimate, per code, the fraction of codes within each distance from 0 to ``max_distance``."""
        fractions = np.zeros((len(codes), max_distance + 1))
        fractions[:, 0] = 1
        for bits, histogram in self.histograms.items():
            slice_fractions = histogram[_extract_bits(codes, bits)]
            for distance in reversed(range(max_distance + 1)):
                fractions[:, distance] = (
                    fractions[:, : distance + 1] * slice_fractions[:, distance::-1]
                ).sum(axis=1)
        return fractions.cumsum(axis=1)


@dataclass(frozen=True)
class ProbePlan:
    """Bit partitions fitted to ``count`` codes. The plan has a fixed size of under 1 MB."""

    partitions: Sequence[Partition]
    count: int
    max_distance: int
    bucket_limit: int

    @classmethod
    def fit(
        cls,
        codes_df: DataFrame,
        num_codes: int,
        num_partitions: int,
        max_distance: int,
        bucket_limit: int,
    ) -> ProbePlan:
        """Fit ``num_partitions`` bit partitions using statistics over the entire ``code`` column."""
        groups = group_correlated_bits(
            _compute_bit_correlations(codes_df, num_codes), num_partitions
        )
        slices_by_group = [_split_bits(bits) for bits in groups]
        frequencies = _compute_value_frequencies(
            codes_df, num_codes, [bits for slices in slices_by_group for bits in slices]
        )
        partitions = [
            Partition(
                bits,
                {
                    bit_slice: _build_distance_histogram(
                        frequencies[bit_slice], max_distance
                    )
                    for bit_slice in slices
                },
            )
            for bits, slices in zip(groups, slices_by_group, strict=True)
        ]
        return cls(partitions, num_codes, max_distance, bucket_limit)

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Return the thresholds that minimise search cost, indexed by partition and code."""
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(self.partitions), len(codes), self.max_distance + 2))
        for cost, partition in zip(costs, self.partitions, strict=True):
            candidate_counts = self.count * partition.share_within(
                codes, self.max_distance
            )
            # A single task verifies each bucket, so penalise candidates in buckets over the limit.
            skew_penalty = np.maximum(1, candidate_counts[:, :1] / self.bucket_limit)
            probe_counts = np.array(
                [hamming_ball_size(len(partition.bits), radius) for radius in radii],
                float,
            )
            cost[:, 1:] = _PROBE_COST * probe_counts + candidate_counts * skew_penalty
        return allocate_units(costs) - 1

    def probes(self, codes: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield the ``code``, ``part`` and ``bucket`` of every probe, in batches of bounded size."""
        for partition_index, thresholds in enumerate(self.thresholds(codes)):
            partition = self.partitions[partition_index]
            for radius in np.unique(thresholds[thresholds >= 0]).tolist():
                flip_masks = _build_flip_masks(partition.bits, radius)
                query_codes = codes[thresholds == radius]
                for batch in batch_by_size(
                    np.full(len(query_codes), len(flip_masks)), _PROBES_PER_BATCH
                ):
                    buckets = (
                        (query_codes[batch] & partition.mask)[:, None] ^ flip_masks
                    ).ravel()
                    yield pa.record_batch(
                        {
                            "code": np.repeat(query_codes[batch], len(flip_masks)),
                            "part": np.full(len(buckets), partition_index, np.int32),
                            "bucket": buckets,
                        }
                    )


def allocate_units(costs: np.ndarray) -> np.ndarray:
    """Allocate each code's budget across partitions at minimum cost, using dynamic programming.

    ``costs[p, c, u]`` is the cost of allocating u units to partition p for code c. The largest u
    is the total budget. A partition's threshold is its allocation minus one.
    """
    code_indices = np.arange(costs.shape[1])
    budget = costs.shape[2] - 1
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            cost[:, : units + 1] + min_costs[:, units::-1]
            for units in range(budget + 1)
        ]
        choices.append(np.stack([option.argmin(axis=1) for option in options], axis=1))
        min_costs = np.stack([option.min(axis=1) for option in options], axis=1)
    remaining = np.full(len(code_indices), budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[code_indices, remaining])
        remaining = remaining - allocations[-1]
    return np.stack([remaining, *reversed(allocations)])


def group_correlated_bits(
    correlations: np.ndarray, num_partitions: int
) -> list[BitPositions]:
    """Build evenly sized partitions by greedily adding the bit most correlated with each group."""
    abs_correlations = np.abs(correlations)
    unassigned, groups = list(range(BITS)), []
    for width in _split_evenly(BITS, num_partitions):
        bits: list[int] = []
        for _ in range(width):
            bits.append(
                unassigned.pop(
                    abs_correlations[np.ix_(unassigned, bits or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(tuple(bits))
    return groups


def choose_partition_count(num_codes: int, max_distance: int) -> int:
    """Return the cheapest partition count for uniform codes. More codes favour fewer partitions."""

    def estimate_cost(num_partitions: int) -> float:
        bucket_size = num_codes / 2 ** (BITS / num_partitions)
        return num_partitions * _PROBE_COST + estimate_probe_count(
            num_partitions, max_distance
        ) * (_PROBE_COST + bucket_size)

    return min(range(1, max_distance + 2), key=estimate_cost)


def estimate_probe_count(num_partitions: int, max_distance: int) -> int:
    """Estimate the number of probes per code when thresholds are split as evenly as possible."""
    return sum(
        hamming_ball_size(BITS // num_partitions, n - 1)
        for n in _split_evenly(max_distance + 1, num_partitions)
    )


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _compute_bit_correlations(codes_df: DataFrame, num_codes: int) -> np.ndarray:
    def count_bit_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cooccurrence = np.zeros((BITS, BITS))
        for batch in batches:
            bits = (batch["code"].to_numpy()[:, None] >> np.arange(BITS) & 1).astype(
                float
            )
            cooccurrence += bits.T @ bits
        yield pa.record_batch(
            {"cell": np.arange(BITS * BITS), "both": cooccurrence.ravel()}
        )

    distribute_library(codes_df.sparkSession)
    partial_counts_df = codes_df.select("code").mapInArrow(
        count_bit_pairs, "cell long, both double"
    )
    cooccurrence = np.zeros((BITS, BITS))
    for cell, total in partial_counts_df.groupBy("cell").sum("both").collect():
        cooccurrence.flat[cell] = total / num_codes
    covariance = cooccurrence - np.outer(
        cooccurrence.diagonal(), cooccurrence.diagonal()
    )
    stddev = np.sqrt(np.maximum(covariance.diagonal(), 1e-12))
    return covariance / np.outer(stddev, stddev)


def _compute_value_frequencies(
    codes_df: DataFrame, num_codes: int, slices: Sequence[BitPositions]
) -> dict[BitPositions, np.ndarray]:
    """Compute the relative frequency of each value in each bit slice."""
    masked = F.array(
        *(column("code").bitwiseAND(_build_bitmask(bits)) for bits in slices)
    )
    values_df = codes_df.select(F.posexplode(masked).alias("slice", "value"))
    slice_indices, values, counts = np.array(
        values_df.groupBy("slice", "value").count().collect()
    ).T
    frequencies = {}
    for slice_index, bits in enumerate(slices):
        in_slice = slice_indices == slice_index
        frequencies[bits] = (
            np.bincount(
                _extract_bits(values[in_slice], bits), counts[in_slice], 1 << len(bits)
            )
            / num_codes
        )
    return frequencies


def _build_distance_histogram(frequencies: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(frequencies))
    histogram = np.zeros((len(frequencies), max_distance + 1))
    for flip_mask in range(len(frequencies)):
        if flip_mask.bit_count() <= max_distance:
            histogram[:, flip_mask.bit_count()] += frequencies[values ^ flip_mask]
    return histogram


@cache
def _build_flip_masks(bits: BitPositions, radius: int) -> np.ndarray:
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.fromiter(map(_build_bitmask, subsets), np.int64)


def _split_bits(bits: BitPositions) -> list[BitPositions]:
    slices = np.array_split(bits, math.ceil(len(bits) / _HISTOGRAM_BITS))
    return [tuple(bit_slice.tolist()) for bit_slice in slices]


def _split_evenly(total: int, num_parts: int) -> list[int]:
    return [(total + part) // num_parts for part in range(num_parts)]


def _extract_bits(codes: np.ndarray, bits: BitPositions) -> np.ndarray:
    return sum((codes >> bit & 1) << position for position, bit in enumerate(bits))


def _build_bitmask(bits: BitPositions) -> int:
    """Return a signed 64-bit integer with the given bits set."""
    return sum(-(1 << bit) if bit == BITS - 1 else 1 << bit for bit in bits)
