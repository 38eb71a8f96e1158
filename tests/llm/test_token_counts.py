import math
import random
from fractions import Fraction

import pytest

from dimhistory.llm import LengthHistogram
from dimhistory.runtime import create_small_dataframe
from tests.support import bag

RAW_LENGTHS = [
    *(int(random.Random(n).paretovariate(0.7) * 40) for n in range(395)),
    None,
    0,
    256,
    256,
    10**9,
]
SORTED_LENGTHS = sorted(length or 0 for length in RAW_LENGTHS)


@pytest.fixture(scope="module")
def histogram(spark):
    rows = [(length, "x", "y") for length in RAW_LENGTHS]
    return LengthHistogram.of(
        create_small_dataframe(
            spark, rows, "n_tokens long, documents string, band string"
        )
    )


def test_computes_suffix_sums_for_each_length(histogram):
    def compute_expected_row(length):
        suffix = [other for other in SORTED_LENGTHS if other >= length]
        cumulative_fraction = sum(other <= length for other in SORTED_LENGTHS) / len(
            SORTED_LENGTHS
        )
        retained_tokens = sum(min(other, length) for other in SORTED_LENGTHS)
        totals = len(SORTED_LENGTHS), sum(SORTED_LENGTHS)
        return (
            length,
            SORTED_LENGTHS.count(length),
            len(suffix),
            sum(suffix),
            cumulative_fraction,
            retained_tokens,
            *totals,
        )

    assert bag(histogram.table) == bag(map(compute_expected_row, set(SORTED_LENGTHS)))
    assert bag(histogram.totals()) == bag([(400, sum(SORTED_LENGTHS), 10**9)])


def test_quantiles_are_exact(histogram):
    probabilities = [0.0, 0.07, 0.5, 0.55, 0.999, 1.0]
    ranks = [max(math.ceil(Fraction(str(p)) * 400), 1) for p in probabilities]
    expected = [
        (p, SORTED_LENGTHS[rank - 1])
        for p, rank in zip(probabilities, ranks, strict=True)
    ]
    assert bag(histogram.quantiles(probabilities)) == bag(expected)


def test_computes_truncation_stats_for_arbitrary_context_limits(histogram):
    def compute_expected_row(limit):
        retained_tokens = sum(min(length, limit) for length in SORTED_LENGTHS)
        return (
            limit,
            retained_tokens,
            sum(SORTED_LENGTHS) - retained_tokens,
            sum(length > limit for length in SORTED_LENGTHS),
        )

    limits = [*range(0, 600, 7), 256, 2048, 10**9, 10**10]
    assert bag(histogram.truncated(limits)) == bag(map(compute_expected_row, limits))


def test_empty_input_returns_empty_result(spark):
    empty_histogram = LengthHistogram.of(
        create_small_dataframe(spark, [], "n_tokens long")
    )
    results = [
        empty_histogram.table,
        empty_histogram.totals(),
        empty_histogram.quantiles([0.5]),
        empty_histogram.truncated([8]),
    ]
    assert all(result.isEmpty() for result in results)
