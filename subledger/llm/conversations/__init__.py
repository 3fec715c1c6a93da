"""Repair conversations so that user and assistant turns alternate after at most one system message."""

from subledger.llm.conversations.edits import EditCosts
from subledger.llm.conversations.repair import repair_conversations, repaired_turns
from subledger.llm.conversations.report import repair_report

__all__ = ["EditCosts", "repair_conversations", "repair_report", "repaired_turns"]
