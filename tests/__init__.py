"""Test suite for subledger."""
