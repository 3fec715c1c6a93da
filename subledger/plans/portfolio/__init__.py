"""Recurring revenue queries and the daily publication of all cohort reports."""
