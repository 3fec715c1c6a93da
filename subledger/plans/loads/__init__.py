"""Queries that load landed data into typed tables."""
