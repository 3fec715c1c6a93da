"""Churn, refund, retention and subscriber behaviour queries."""
