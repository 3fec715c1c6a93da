"""Batch jobs that keep tables up to date. Every job is safe to rerun after an interruption at any point."""
