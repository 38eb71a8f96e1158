"""Text corpus preparation for language models: filtering, deduplication, mixing and tokenization."""

from dimhistory.llm.bpe import BpeTokenizer
from dimhistory.llm.exact_dedup import ExactDedup
from dimhistory.llm.license_scan import LicenseScanner
from dimhistory.llm.mixing import SourceMix
from dimhistory.llm.quality import (
    QualityFilter,
    QualityRanker,
    best_quantile,
    pairs_from_labels,
)
from dimhistory.llm.search import top_inner_products
from dimhistory.llm.secret_scan import SecretScanner
from dimhistory.llm.simhash import SimHashDedup
from dimhistory.llm.token_counts import LengthHistogram

__all__ = [
    "BpeTokenizer",
    "ExactDedup",
    "LengthHistogram",
    "LicenseScanner",
    "QualityFilter",
    "QualityRanker",
    "SecretScanner",
    "SimHashDedup",
    "SourceMix",
    "best_quantile",
    "pairs_from_labels",
    "top_inner_products",
]
