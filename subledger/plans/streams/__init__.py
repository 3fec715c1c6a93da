"""Queries that run a stream over all landed files and return its output table."""
