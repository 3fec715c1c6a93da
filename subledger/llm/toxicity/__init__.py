"""Toxic passage detection and document-level toxicity scoring."""

from subledger.llm.toxicity.model import ToxicityModel, score_toxicity
from subledger.llm.toxicity.training import fit_toxicity

__all__ = ["ToxicityModel", "fit_toxicity", "score_toxicity"]
