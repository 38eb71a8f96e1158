r"""Vectorized pre-tokenization of a block of texts for byte-level BPE.

Word boundaries match those produced by the regex
``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``.
"""

from __future__ import annotations

import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# The characters with the Unicode property White_Space.
_WHITE_SPACE = r"[\t-\r\x{85}\p{Z}]"


def find_word_offsets(
    content: np.ndarray, offsets: np.ndarray, added_tokens: re.Pattern | None
) -> np.ndarray:
    """Return the byte offsets of word boundaries in concatenated UTF-8 texts.

    Each match of ``added_tokens`` is one word, and the text between matches is split independently.
    """
    text = str(content.data, "utf-8")
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    num_chars = len(code_points)
    char_offsets = np.append(np.flatnonzero((content & 0xC0) != 0x80), len(content))
    text_bounds = np.searchsorted(char_offsets, offsets).tolist()
    added_spans = []
    if added_tokens:
        added_spans = [
            match.span()
            for span in pairwise(text_bounds)
            for match in added_tokens.finditer(text, *span)
        ]

    is_boundary = np.zeros(num_chars + 1, bool)
    is_boundary[text_bounds + [bound for span in added_spans for bound in span]] = True
    char_classes = _classify_code_points(code_points)
    is_word_start = is_boundary.copy()
    is_word_start[1:num_chars] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word; attach it to the word if it is a space.
    is_space = char_classes == _SPACE
    last_spaces = np.flatnonzero(
        is_space[:-1] & ~is_space[1:] & ~is_boundary[1:num_chars]
    )
    is_word_start[last_spaces] = True
    is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:num_chars])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + step]]
            matches = matches[code_points[matches + step] == ord(letter)]
        is_word_start[matches + 1] = False
        is_word_start[matches + 1 + len(suffix)] = True

    for start, end in added_spans:
        is_word_start[start + 1 : end] = False
    return char_offsets[is_word_start]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
    lookup[code_points] = 1
    distinct = np.flatnonzero(lookup)
    characters = pa.array(map(chr, distinct.tolist()), pa.string())
    masks = (
        pc.utf8_is_alpha(characters),
        pc.utf8_is_numeric(characters),
        pc.match_substring_regex(characters, _WHITE_SPACE),
    )
    lookup[distinct] = np.select(
        list(map(np.asarray, masks)), [_LETTER, _NUMBER, _SPACE], _OTHER
    )
    return lookup[code_points]
