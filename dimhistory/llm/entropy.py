"""Detection of random-looking substrings using Shannon entropy over a sliding window."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

# Sums of c log c use fixed-point integers to avoid floating-point drift over long strings.
_FIXED_POINT_SCALE = 1 << 40


def find_high_entropy_spans(
    data: bytes, window_size: int, min_entropy: float
) -> Iterator[tuple[int, int]]:
    """Yield (start, end) for each run of overlapping windows with at least ``min_entropy`` bits/byte.

    The entropy of w bytes with counts c is ``log w - sum(c log c) / w``. Each step updates two
    counts, so it takes constant time regardless of the window size.
    """
    term_deltas = _entropy_term_deltas(window_size)
    max_total = round(
        (math.log2(window_size) - min_entropy) * window_size * _FIXED_POINT_SCALE
    )
    counts, total = [0] * 0x100, 0
    start = end = 0
    for window_end, byte in enumerate(data, 1):
        total += term_deltas[counts[byte]]
        counts[byte] += 1
        if window_end < window_size:
            continue
        if total <= max_total:
            if window_end - window_size > end:
                if end:
                    yield start, end
                start = window_end - window_size
            end = window_end
        outgoing_byte = data[window_end - window_size]
        counts[outgoing_byte] -= 1
        total -= term_deltas[counts[outgoing_byte]]
    if end:
        yield start, end


@cache
def _entropy_term_deltas(window_size: int) -> list[int]:
    """Return the increase in c log c when a count goes from c to c + 1, indexed by c."""
    terms = [
        0,
        *(
            round(count * math.log2(count) * _FIXED_POINT_SCALE)
            for count in range(1, window_size + 1)
        ),
    ]
    return [terms[count + 1] - terms[count] for count in range(window_size)]
