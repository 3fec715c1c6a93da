"""String summaries for secret scoring. Constants can double in size per assignment, so they are not materialized."""

import re
from collections import Counter
from dataclasses import dataclass, field
from math import ldexp, log2

_PLACEHOLDER_SYNTAX_PATTERN = re.compile(r"(?i)^(?:<.*>|[$#%]?[{(].*[})]s?|\$\w+)$")
_PLACEHOLDER_WORD_PATTERN = re.compile(
    r"(?i)change_?me|example|placeholder|redacted|<secret>|your[_ -]"
)
# Must exceed the length of every placeholder keyword and placeholder delimiter.
_EDGE_CHARS = 16
# Counts above 2 ** _SCALE_BITS are rescaled by that factor to prevent overflow.
_SCALE_BITS = 512


@dataclass(frozen=True)
class Value:
    """A compact string summary that supports concatenation.

    Each character occurs `counts[char] * 2 ** scale` times. `outline` holds the string's prefix and suffix with the
    deduplicated middle characters between them, which preserves its delimiters and character set.
    """

    outline: str = ""
    has_placeholder_word: bool = False
    counts: dict[str, float] = field(default_factory=dict)
    scale: int = 0

    @classmethod
    def of(cls, text: str) -> "Value":
        """Build a summary of `text`."""
        return cls(
            _condense_text(text),
            bool(_PLACEHOLDER_WORD_PATTERN.search(text)),
            Counter(text),
        )

    def __add__(self, other: "Value") -> "Value":
        if not (self.outline and other.outline):
            return self if self.outline else other
        scale, counts = max(self.scale, other.scale), Counter()
        for operand in (self, other):
            counts.update(
                {
                    char: ldexp(count, operand.scale - scale)
                    for char, count in operand.counts.items()
                }
            )
        if counts.total() > 2**_SCALE_BITS:
            counts = {
                char: ldexp(count, -_SCALE_BITS) for char, count in counts.items()
            }
            scale += _SCALE_BITS
        boundary_match = _PLACEHOLDER_WORD_PATTERN.search(
            self.outline[-_EDGE_CHARS:] + other.outline[:_EDGE_CHARS]
        )
        has_word = (
            self.has_placeholder_word
            or other.has_placeholder_word
            or bool(boundary_match)
        )
        return Value(
            _condense_text(self.outline + other.outline), has_word, counts, scale
        )

    def is_placeholder(self) -> bool:
        """Return whether the string contains a placeholder keyword or matches placeholder syntax."""
        return self.has_placeholder_word or bool(
            _PLACEHOLDER_SYNTAX_PATTERN.match(self.outline)
        )

    def entropy(self) -> float:
        """Return the Shannon entropy of the character distribution, in bits."""
        length = sum(self.counts.values())
        return -sum(
            prob * log2(prob)
            for count in self.counts.values()
            if (prob := count / length)
        )


def _condense_text(text: str) -> str:
    if len(text) <= 2 * _EDGE_CHARS:
        return text
    return (
        text[:_EDGE_CHARS]
        + "".join(dict.fromkeys(text[_EDGE_CHARS:-_EDGE_CHARS]))
        + text[-_EDGE_CHARS:]
    )
