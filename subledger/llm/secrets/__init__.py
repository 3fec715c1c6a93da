"""Detect credentials in prose, source code and configuration files."""

from subledger.llm.secrets.scan import BASE_KINDS, find_secrets, redact_secrets

__all__ = ["BASE_KINDS", "find_secrets", "redact_secrets"]
