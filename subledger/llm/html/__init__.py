"""Main-text extraction from web pages using per-host site style trees."""

from subledger.llm.html.extraction import extract_main_text
from subledger.llm.html.style_tree import StyleTree, site_style_trees

__all__ = ["StyleTree", "extract_main_text", "site_style_trees"]
