"""Queries that fit a model and return its forecasts."""
