"""Group rare spellings under more frequent words at edit distance 1."""

from subledger.llm.spelling.neighbours import SearchLimits
from subledger.llm.spelling.variants import (
    VariantRules,
    group_variants,
    spelling_variants,
    word_counts,
)

__all__ = [
    "SearchLimits",
    "VariantRules",
    "group_variants",
    "spelling_variants",
    "word_counts",
]
