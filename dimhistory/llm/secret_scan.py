"""Secret detection in text, using known patterns and entropy thresholds per character class."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from dimhistory.llm.documents import select_ids_and_texts
from dimhistory.llm.entropy import find_high_entropy_spans
from dimhistory.llm.texts import map_blocks


class SecretPattern(NamedTuple):
    """A regex for one kind of secret. Its last group must match at least ``min_length`` characters.

    The pattern must be valid in both ``re`` and RE2, which is used to prefilter the texts.
    """

    kind: str
    pattern: str
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An alphabet and its entropy threshold, in bits per character over ``window`` characters."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Ordered from smallest alphabet to largest. Over 98% of random windows reach their threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 32, 3.2),
    CharacterClass("entropy_upper", "0-9A-Z", 20, 3.4),
    CharacterClass("entropy_lower", "0-9a-z", 24, 3.6),
    CharacterClass("entropy_base64", r"0-9A-Za-z+/_\-", 24, 3.8),
)

_WORD_PATTERN = "(?:[A-Z]?[a-z]{2,}+|[A-Z]{3,}+)"

# Allowlist of high-entropy strings that are not secrets. A pattern must match the whole candidate.
ALLOWED_STRINGS = (
    # Words, identifiers and paths, with at most a few digits between separators.
    rf"[/_+-]*+(?:(?:{_WORD_PATTERN}++|[A-Za-z]{{0,2}}+)[0-9]{{0,8}}+(?:[/_+-]++|$))++",
    r"(?:[A-Z]?[a-z]{3,}+[0-9]{0,4}+){1,2}+",
    # UUIDs, including at the end of a path.
    r"(?:.*[/_-])?[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    # Placeholders and sequential characters.
    r"(?i:.*(?:example|placeholder|changeme|redacted|xxxxxx|abcdefgh|01234567|12345678).*)",
    # Subresource integrity values.
    r"sha(?:256|384|512)-.*",
)

# Prefixes that mark a public digest or embedded file. A match must end where the candidate starts.
ALLOWED_CONTEXTS = (
    r"(?i:\b(?:sha-?(?:1|224|256|384|512)|md5|checksum|digest|commit|etag))[\s:=\"']{1,4}",
    r"\b(?:image|font|audio|video)/[\w.+-]+;base64,",
)
_CONTEXT_LENGTH = 48


@dataclass(frozen=True)
class SecretScanner:
    """Scans full texts for secrets without a shuffle. The secret values are not returned.

    Candidates are long runs of characters from any class, excluding those on the allowlists. Each
    class reports the high-entropy spans in the candidates, except spans fully covered by earlier
    findings. Matches of the patterns in ``shapes`` are leftmost and do not overlap within a kind;
    the allowlists do not apply to them.
    """

    shapes: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed_strings: Sequence[str] = ALLOWED_STRINGS
    allowed_contexts: Sequence[str] = ALLOWED_CONTEXTS

    def scan(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end)`` structs.

        Offsets are zero-based, in code points, and end-exclusive. Secrets are sorted by start, then
        by rule order. Null and empty texts have no secrets. Null and duplicate ids pass through,
        other columns are ignored, and empty input produces an empty result.
        """
        schema = "secrets array<struct<kind: string, start: long, end: long>>"
        texts_df = select_ids_and_texts(docs, id_column, text_column)
        return map_blocks(texts_df, lambda block: [self.find(block)], schema)

    def find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        """Return the ``(kind, start, end)`` findings for each text in a block."""
        findings: list[list[tuple[str, int, int]]] = [[] for _ in range(len(texts))]
        for pattern_rule in self.shapes:
            for row_index, matches in _matches(texts, pattern_rule.pattern):
                valid_matches = (
                    m
                    for m in matches
                    if len(m[m.lastindex or 0]) >= pattern_rule.min_length
                )
                findings[row_index] += [
                    (pattern_rule.kind, *match.span()) for match in valid_matches
                ]
        if self.classes:
            alphabet = "|".join(
                f"[{char_class.alphabet}]" for char_class in self.classes
            )
            min_window = min(char_class.window for char_class in self.classes)
            for row_index, candidates in _matches(
                texts, f"(?:{alphabet}){{{min_window},}}"
            ):
                filtered_candidates = [
                    candidate for candidate in candidates if not self._allows(candidate)
                ]
                if filtered_candidates:
                    findings[row_index] += list(
                        self._random_spans(filtered_candidates, findings[row_index])
                    )
        rule_order = {
            rule.kind: i for i, rule in enumerate([*self.shapes, *self.classes])
        }
        return [
            sorted(spans, key=lambda span: (span[1], rule_order[span[0]]))
            for spans in findings
        ]

    def _allows(self, candidate: re.Match) -> bool:
        start = candidate.start()
        prefix = candidate.string[max(start - _CONTEXT_LENGTH, 0) : start]
        return any(
            re.fullmatch(pattern, candidate[0]) for pattern in self.allowed_strings
        ) or any(
            re.search(rf"(?:{pattern})\Z", prefix) for pattern in self.allowed_contexts
        )

    def _random_spans(
        self,
        candidates: Sequence[re.Match],
        existing_findings: Sequence[tuple[str, int, int]],
    ) -> Iterator[tuple[str, int, int]]:
        text = candidates[0].string
        covered = np.zeros(len(text), bool)
        for _, start, end in existing_findings:
            covered[start:end] = True
        for kind, alphabet, window, min_bits in self.classes:
            regex = re.compile(f"[{alphabet}]{{{window},}}")
            for match in (
                m
                for candidate in candidates
                for m in regex.finditer(text, *candidate.span())
            ):
                for span in find_high_entropy_spans(
                    match[0].encode("ascii"), window, min_bits
                ):
                    start, end = (match.start() + offset for offset in span)
                    if not covered[start:end].all():
                        covered[start:end] = True
                        yield kind, start, end


def _matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, Iterator[re.Match]]]:
    """Yield the row index and matches for each text that contains the pattern."""
    regex = re.compile(pattern, re.ASCII)
    for row_index in np.flatnonzero(pc.match_substring_regex(texts, pattern)).tolist():
        yield row_index, regex.finditer(texts[row_index].as_py())
