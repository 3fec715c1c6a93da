"""Forecasting and scoring models trained on lifecycle events."""
