"""Queries that build, maintain and read the transaction ledger."""
