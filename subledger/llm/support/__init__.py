"""Shared utilities for corpus operators: Arrow slicing, tokenization, group tiling, link summaries and checkpoints."""
