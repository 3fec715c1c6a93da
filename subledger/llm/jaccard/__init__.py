"""An exact similarity self-join of documents on their word shingles."""

from subledger.llm.jaccard.join import drop_near_duplicates, jaccard_join

__all__ = ["drop_near_duplicates", "jaccard_join"]
