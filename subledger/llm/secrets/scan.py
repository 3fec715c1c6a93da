"""Detect secrets by regex pattern and by the variable name they are assigned to."""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from subledger.llm.secrets.assignments import Constant, iter_assignments
from subledger.llm.secrets.names import score_name
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.text import masked, sanitize_text

# Patterns that are always reported: a keyword followed by a credential, an access key, and a long hex string.
# Each entry is (regex, minimum capture group length, score).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
        0.7,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16, 0.9),
    "hex": (r"([0-9a-f]{32,})", 32, 0.5),
}
BASE_KINDS = tuple(_SECRET_PATTERNS)
# Text that fails this prefilter cannot contain a secret pattern or an assignment.
_PREFILTER_PATTERN = "[:=(]|</|--|#define|ARG|ENV|setenv|AKIA|[0-9a-f]{32}"

_CODE_OR_PROSE_PATTERN = re.compile(r"(?:[^\W\d]|[.!?:-])+")
_CHARACTER_CLASSES = (
    str.islower,
    str.isupper,
    str.isdigit,
    lambda character: not character.isalnum(),
)
_MIN_SECRET_CHARS = 6

Span = tuple[str, int, int, float, str | None]
_SPANS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, score: double, name: string>>"


def find_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `secrets` column with the spans detected in each `text`, ordered by start offset and then by kind.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `score` from 0 to 1. The kinds
    `assign`, `access` and `hex` cover entire regex matches, leftmost and non-overlapping within a kind. The kind
    `literal` marks each literal that flows into a sensitive `name`, directly or through other constants, if the
    combined name and value score is at least `min_score`. Rows are scanned independently, null text yields no spans,
    and an empty input returns no rows.
    """
    return with_computed_columns(
        docs, partial(_scan_batch, min_score), _SPANS_SCHEMA, text=sanitize_text()
    )


def redact_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Like `find_secrets`, but also replace each detected span in `text` with `<SECRET>`.

    Overlapping spans merge into one placeholder. Offsets refer to the original text, and null text becomes empty.
    """
    return with_computed_columns(
        docs,
        partial(redact_slice, min_score),
        f"{_SPANS_SCHEMA}, text string",
        text=sanitize_text(),
    )


def redact_slice(min_score: float, batch: pa.RecordBatch) -> dict:
    """Return the `secrets` and redacted `text` columns for a record batch."""
    findings = _scan_batch(min_score, batch)
    replacements = (
        [(start, end, "<SECRET>") for _, start, end, *_ in spans]
        for spans in findings["secrets"]
    )
    return {
        **findings,
        "text": list(map(masked, batch["text"].to_pylist(), replacements)),
    }


def score_value(constant: Constant) -> float:
    """Score a candidate credential by entropy and character diversity. Placeholders and unquoted words score 0."""
    value = constant.value
    if len(value.outline) < _MIN_SECRET_CHARS or value.is_placeholder():
        return 0.0
    if not constant.quoted and _CODE_OR_PROSE_PATTERN.fullmatch(value.outline):
        return 0.0
    n_char_classes = sum(
        any(map(predicate, value.outline)) for predicate in _CHARACTER_CLASSES
    )
    return min(1.0, 0.2 * value.entropy() + 0.08 * n_char_classes)


def _scan_batch(min_score: float, batch: pa.RecordBatch) -> dict:
    candidate_mask = pc.match_substring_regex(
        batch["text"], _PREFILTER_PATTERN
    ).to_pylist()
    return {
        "secrets": [
            _scan(text.as_py(), min_score) if is_candidate else []
            for text, is_candidate in zip(batch["text"], candidate_mask)
        ]
    }


def _scan(text: str, min_score: float) -> list[Span]:
    return sorted(
        [*_find_by_pattern(text), *_find_by_variable_name(text, min_score)],
        key=lambda span: span[1],
    )


def _find_by_pattern(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length, score) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                yield kind, *match.span(), score, None


def _find_by_variable_name(text: str, min_score: float) -> Iterator[Span]:
    reported: set[Constant] = set()
    for name, constant in iter_assignments(text):
        if (name_score := score_name(name)) and (
            score := name_score * score_value(constant)
        ) >= min_score:
            stack = [constant]
            while stack:
                if (current := stack.pop()) not in reported:
                    reported.add(current)
                    stack += current.sources
                    yield from (
                        ("literal", start, end, round(score, 2), name)
                        for start, end in current.literals
                    )
