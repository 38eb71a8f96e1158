"""All keys, tokens and passwords in this file are fake test data."""

import math
import random
import re
import string
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm import SecretScanner
from dimhistory.llm.entropy import find_high_entropy_spans
from dimhistory.llm.secret_scan import CHARACTER_CLASSES
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_documents,
    to_string_array,
    with_conflicting_columns,
)
from tests.support import bag

SCANNER = SecretScanner()
HIGH_ENTROPY_TOKEN = "q7Xv2LmZ9pRt4KcW8nYb3HsJ6dFg"
TEXT_FRAGMENTS = [
    "token",
    "Secret",
    "API_KEY",
    "paſswd",
    "=",
    " : ",
    '"',
    "AKIA",
    "A1B2C3",
    "deadbeef" * 2,
    "é",
]


def spans(text: str) -> list[tuple[str, int, int]]:
    return SCANNER.find(to_string_array(text))[0]


def compute_expected_pattern_matches(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        matches += [
            (kind, *m.span())
            for m in re.finditer(pattern, text)
            if len(m[0]) >= min_length
        ]
    return sorted(matches, key=lambda span: span[1])


def compute_entropy(data) -> float:
    return -sum(
        n / len(data) * math.log2(n / len(data)) for n in Counter(data).values()
    )


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("abcde", max_size=40),
    window=st.integers(2, 8),
    bits=st.sampled_from([0.9, 1.7]),
)
def test_incremental_entropy_matches_per_window_computation(text, window, bits):
    mask = [" "] * len(text)
    for start in range(len(text) - window + 1):
        if compute_entropy(text[start : start + window]) >= bits:
            mask[start : start + window] = "x" * window
    expected = [match.span() for match in re.finditer("x+", "".join(mask))]
    assert list(find_high_entropy_spans(text.encode(), window, bits)) == expected


@settings(max_examples=400, deadline=None)
@given(text=st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_patterns_return_leftmost_matches_meeting_min_length(text):
    assert [
        span for span in spans(text) if "entropy" not in span[0]
    ] == compute_expected_pattern_matches(text)


def test_match_below_min_length_still_consumes_input():
    assert spans("token=secret = abcdefgh") == []
    assert spans("𝒳 token = example12") == [("assign", 2, 19)]


@pytest.mark.parametrize("kind", CHARACTER_CLASSES, ids=lambda kind: kind.kind)
def test_detects_random_keys_with_high_recall(kind):
    rng = random.Random(1)
    alphabet = re.findall(f"[{kind.alphabet}]", string.printable)
    keys = ["".join(rng.choices(alphabet, k=kind.window + 8)) for _ in range(1000)]
    assert (
        sum(compute_entropy(key[: kind.window]) >= kind.min_bits for key in keys) > 950
    )
    assert sum(map(bool, SCANNER.find(to_string_array(*keys)))) > 950


def test_sliding_window_detects_key_inside_low_entropy_string():
    ((kind, start, end),) = spans(f"é {'z' * 500}{HIGH_ENTROPY_TOKEN}{'z' * 500}")
    assert kind == "entropy_base64" and 490 < start <= 502 and 530 <= end < 542


@pytest.mark.parametrize(
    "text",
    [
        "Donaudampfschifffahrtsgesellschaftskapitaenswitwe",
        "AbstractSingletonProxyFactoryBeanWithQuickJumps",
        "/usr/local/lib/python3/site-packages/quickly_jumping/v2",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3a4b5c",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        f"sha384-{HIGH_ENTROPY_TOKEN}",
        f"checksum: {HIGH_ENTROPY_TOKEN}",
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
    ],
)
def test_allowlists_suppress_false_positives(text):
    assert spans(text) == []
    assert SecretScanner(allowed_strings=(), allowed_contexts=()).find(
        to_string_array(text)
    ) != [[]]


@pytest.mark.parametrize("piece", ["a", "Ab", "ab-", "a1", "-", "token ", "0f3-"])
def test_scans_long_repetitive_input_in_linear_time(piece):
    assert all("entropy" not in kind for kind, *_ in spans(piece * 60_000 + "+Q1Q"))


def test_scan_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} {HIGH_ENTROPY_TOKEN}", None)]
    actual = SCANNER.scan(
        with_conflicting_columns(make_documents(spark, rows))
    ).collect()
    expected_span = ("entropy_base64", len(LONG_TEXT) + 1, len(LONG_TEXT) + 29)
    expected = [(doc_id, *[expected_span] * (doc_id == 9)) for doc_id, *_ in rows]
    assert bag((row.doc_id, *map(tuple, row.secrets)) for row in actual) == bag(
        expected
    )
    assert SCANNER.scan(make_documents(spark, [])).isEmpty()
