"""Structured Streaming jobs. Their results are independent of micro-batch boundaries and restarts."""
