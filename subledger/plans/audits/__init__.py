"""Queries that reconcile the feeds, the ledger and the events."""
