"""Features that distinguish prose from low-quality text in any language with space-delimited words."""

from __future__ import annotations

import math
import string
from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa

from dimhistory.llm.texts import as_bytes, iter_word_batches

# Non-ASCII characters are counted by their UTF-8 leading byte.
_CHARACTER_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "blanks": b" \t",
    "line_breaks": b"\n\r",
    "stops": b".,;:",
    "exclamations": b"!?",
    "quotes_and_dashes": b"\"'()-",
    "markup": b"<>[]{}|\\/=_",
    "symbols": b"#$%&*+@^`~",
    "beyond_ascii": bytes(range(0xC0, 0x100)),
}
_CLASS_OF_BYTE = np.array(
    [
        [byte in members for byte in range(0x100)]
        for members in _CHARACTER_CLASSES.values()
    ],
    int,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_SHORT_WORD_LENGTH = 3

FEATURES = (
    *_CHARACTER_CLASSES,
    "log_characters",
    "log_word_length",
    "log_longest_word",
    "short_words",
    "repeated_words",
    "commonest_word",
    "repeated_word_pairs",
    "log_words_per_line",
    "repeated_lines",
    "finished_lines",
)


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` for each full text. Empty text produces all zeros."""
    return np.array([_extract_features(text) for text in as_bytes(texts)]).reshape(
        -1, len(FEATURES)
    )


def _extract_features(text: bytes) -> list[float]:
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=0x100)
    num_chars = len(text) - int(byte_counts[0x80:0xC0].sum())
    word_ids, word_lengths = _encode_word_ids(text)
    word_counts = np.bincount(word_ids)
    bigrams = np.sort(word_ids[:-1] * len(word_lengths) + word_ids[1:])
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    num_words = max(len(word_ids), 1)
    num_lines = max(len(lines), 1)
    return [
        *(_CLASS_OF_BYTE @ byte_counts / max(num_chars, 1)),
        math.log1p(num_chars),
        math.log1p(word_lengths @ word_counts / num_words),
        math.log1p(word_lengths.max(initial=0)),
        word_counts[word_lengths <= _SHORT_WORD_LENGTH].sum() / num_words,
        (len(word_ids) - len(word_counts)) / num_words,
        (word_counts.max(initial=1) - 1) / num_words,
        np.count_nonzero(bigrams[:-1] == bigrams[1:]) / num_words,
        math.log1p(len(word_ids) / num_lines),
        (len(lines) - len(set(lines))) / num_lines,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / num_lines,
    ]


def _encode_word_ids(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Encode words as integer ids to save memory. Return the ids and each distinct word's length."""
    vocabulary: dict[bytes, int] = defaultdict(count().__next__)
    word_ids = np.fromiter(
        map(vocabulary.__getitem__, chain.from_iterable(iter_word_batches(text))),
        np.int64,
    )
    return word_ids, np.fromiter(map(len, vocabulary), np.int64, len(vocabulary))
