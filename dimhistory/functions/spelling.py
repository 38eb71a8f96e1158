"""Text normalization for typo-tolerant matching."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter) != letter
}


def normalize_text(text: Column) -> Column:
    """Normalize to lowercase words without accents or punctuation. Empty results become null."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    words = F.regexp_replace(
        F.regexp_replace(unaccented, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )
    return F.nullif(F.trim(words), F.lit(""))


def sort_letters(text: Column) -> Column:
    """Sort the characters of the normalized text so that matching ignores transpositions."""
    return F.ltrim(F.array_join(F.sort_array(F.split(normalize_text(text), "")), ""))
