"""Declared schemas, file readers, and parsers that turn landed payloads into typed rows."""
