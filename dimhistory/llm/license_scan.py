"""Detect license statements in text using prioritized regex rules and a keyword prefilter."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dimhistory.llm.documents import select_ids_and_texts
from dimhistory.llm.license_rules import RULES, Rule
from dimhistory.llm.texts import as_bytes, map_blocks

_WORD_BYTES = {
    *string.ascii_letters.encode(),
    *string.digits.encode(),
    *range(0x80, 0x100),
}
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(0x100)
).lower()
_PHRASE_CONFIDENCE = 0.8

_DETECTION_SCHEMA = (
    "struct<label: string, first_word: long, end_word: long, start: long, end: long,"
    " confidence: double, is_phrase: boolean>"
)


class _Match(NamedTuple):
    """A matched word span. ``number`` is the rule index; lower indices take priority."""

    number: int
    first_word: int
    end_word: int


@dataclass(frozen=True)
class LicenseScanner:
    """Detects license statements in full documents without a shuffle.

    Text is tokenized into words: runs of digits, lowercased ASCII letters and non-ASCII characters.
    Punctuation, comment markers and line breaks therefore do not affect matching. A rule only runs
    on texts that contain one of its keywords. A match nested in a longer one is suppressed, such as
    "General Public License" in "Lesser General Public License". For identical or partially
    overlapping spans, the earlier rule takes priority.

    Attributes:
        phrases: Mapping of literal phrases to labels. Every occurrence is reported; phrase
            matches are never suppressed and do not suppress other matches.
    """

    rules: Sequence[Rule] = RULES
    phrases: Mapping[str, str] = field(default_factory=dict)

    def scan(
        self, docs_df: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and the detected ``licenses`` (in text order) per row.

        Each detection has a ``label``, ``confidence``, ``is_phrase``, and zero-based, end-exclusive
        offsets in both words (``first_word``, ``end_word``) and code points (``start``, ``end``).
        Null or empty texts have no detections. Null and duplicate ids are preserved, other columns
        are ignored, and empty input produces an empty result.
        """

        def scan_batch(texts: pa.Array) -> list[tuple]:
            return list(zip(*map(self.find, as_bytes(texts)), strict=True))

        schema = f"n_words long, licenses array<{_DETECTION_SCHEMA}>"
        return map_blocks(
            select_ids_and_texts(docs_df, id_column, text_column), scan_batch, schema
        )

    def find(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and detections for a UTF-8 text, in the format of ``scan``."""
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = normalized.split()
        candidate_indices = set().union(
            *(self._gates[word] for word in self._keywords.intersection(words))
        )
        matches = (
            list(self._matches(sorted(candidate_indices), words))
            if candidate_indices
            else []
        )
        if not matches:
            return len(words), []

        phrase_matches = [match for match in matches if match.number >= len(self.rules)]
        rule_matches = [match for match in matches if match.number < len(self.rules)]
        resolved_matches = phrase_matches + _resolve_overlaps(rule_matches, len(words))
        starts, ends = _find_word_spans(normalized)
        detections = []
        for rule_index, first_word, end_word in sorted(
            resolved_matches, key=lambda match: (match.first_word, match.number)
        ):
            rule = self._all_rules[rule_index]
            if rule.label:
                span = (
                    first_word,
                    end_word,
                    int(starts[first_word]),
                    int(ends[end_word - 1]),
                )
                detections.append(
                    (rule.label, *span, rule.confidence, rule_index >= len(self.rules))
                )
        return len(words), detections

    def _matches(
        self, rule_indices: Sequence[int], words: list[bytes]
    ) -> Iterator[_Match]:
        padded_text = b" %s " % b" ".join(words)
        for rule_index in rule_indices:
            offset = word_index = 0
            while match := self._patterns[rule_index].search(padded_text, offset):
                word_index += padded_text.count(b" ", offset, match.start())
                yield _Match(rule_index, word_index, word_index + match[0].count(b" "))
                offset = match.start() + 1
                word_index = word_index + 1

    @cached_property
    def _all_rules(self) -> list[Rule]:
        rules = list(self.rules)
        for phrase, label in self.phrases.items():
            words = [
                word.decode()
                for word in phrase.encode().translate(_NORMALIZATION_TABLE).split()
            ]
            rules.append(
                Rule(label, max(words, key=len), " ".join(words), _PHRASE_CONFIDENCE)
            )
        return rules

    @cached_property
    def _patterns(self) -> list[re.Pattern]:
        return [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in self._all_rules
        ]

    @cached_property
    def _gates(self) -> dict[bytes, list[int]]:
        rule_indices_by_keyword: dict[bytes, list[int]] = {}
        for rule_index, rule in enumerate(self._all_rules):
            for keyword in rule.keywords.encode().split():
                rule_indices_by_keyword.setdefault(keyword, []).append(rule_index)
        return rule_indices_by_keyword

    @cached_property
    def _keywords(self) -> frozenset[bytes]:
        return frozenset(self._gates)


def _resolve_overlaps(matches: list[_Match], word_count: int) -> list[_Match]:
    """Drop nested matches, then drop any that overlap a higher-priority match."""
    outermost, max_end_word = [], 0
    for match in sorted(matches, key=lambda m: (m.first_word, -m.end_word, m.number)):
        if match.end_word > max_end_word:
            outermost.append(match)
            max_end_word = match.end_word
    resolved_matches = []
    is_covered = np.zeros(word_count, bool)
    for match in sorted(outermost):
        if not is_covered[match.first_word : match.end_word].any():
            is_covered[match.first_word : match.end_word] = True
            resolved_matches.append(match)
    return resolved_matches


def _find_word_spans(normalized: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each word, in code points."""
    content = np.frombuffer(normalized, np.uint8)
    in_word = content[(content & 0xC0) != 0x80] != ord(" ")
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]
