"""SQL string helpers. The payment feeds use both null and the empty string for "unknown"."""

from collections.abc import Iterable

# "$" is escaped because Spark substitutes ${...} even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def quoted(text: str) -> str:
    """Return `text` as an escaped SQL string literal."""
    return f"'{text.translate(_ESCAPES)}'"


def sql_in(column: str, values: Iterable[str]) -> str:
    """Build a SQL IN predicate that matches `column` against `values`."""
    return f"{column} IN ({', '.join(map(quoted, values))})"


def first_non_empty(*columns: str, default: str | None = None) -> str:
    """Build a SQL expression for the first non-null, non-empty value in `columns`, falling back to `default`."""
    when_clauses = " ".join(f"WHEN {column} != '' THEN {column}" for column in columns)
    return (
        f"CASE {when_clauses} ELSE {'NULL' if default is None else quoted(default)} END"
    )
