"""Detect benchmark passages in a training corpus using a positional inverted index."""

from subledger.llm.decontamination.index import PositionalIndex, build_index, read_index
from subledger.llm.decontamination.search import (
    PhraseRules,
    drop_contaminated,
    find_contamination,
    find_matches,
)

__all__ = [
    "PhraseRules",
    "PositionalIndex",
    "build_index",
    "drop_contaminated",
    "find_contamination",
    "find_matches",
    "read_index",
]
