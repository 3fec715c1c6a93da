"""Exact substring deduplication: remove long repeated substrings from a corpus using suffix sorting."""

from subledger.llm.suffixes.dedup import PASSAGE_BYTES, remove_repeats, repeated_spans

__all__ = ["PASSAGE_BYTES", "remove_repeats", "repeated_spans"]
