"""Column expressions and shared event and transaction definitions."""
