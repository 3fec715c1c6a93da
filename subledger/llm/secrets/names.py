"""Score how likely a variable or key name is to refer to a credential."""

import re
from collections.abc import Iterator
from itertools import pairwise

# Confidence that a keyword (one word, or two adjacent words joined) indicates a credential.
_SENSITIVE_KEYWORD_SCORES = {
    **dict.fromkeys(
        [
            "password",
            "passwd",
            "passphrase",
            "secret",
            "apikey",
            "privatekey",
            "accesskey",
        ],
        1.0,
    ),
    **dict.fromkeys(
        [
            "token",
            "pwd",
            "credential",
            "credentials",
            "signingkey",
            "encryptionkey",
            "masterkey",
        ],
        0.9,
    ),
    **dict.fromkeys(["pass", "auth", "authorization", "bearer"], 0.7),
}
# Whole words only, to avoid false positives such as "compass" and "OLDPWD". Other keywords also match as suffixes.
_WHOLE_WORD_KEYWORDS = ("pass", "pwd", "auth", "authorization", "bearer")
# A name ending in one of these words holds metadata about a credential, not the credential itself.
_DESCRIPTIVE_WORDS = frozenset(
    "count dir endpoint env error expiry field file header hint id label length message method name path policy "
    "prompt size ttl type uri url user username".split()
)
_NAME_WORD_RE = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_KEYWORD_RE = re.compile(
    "|".join(
        f"^{word}$" if word in _WHOLE_WORD_KEYWORDS else f"{word}$"
        for word in _SENSITIVE_KEYWORD_SCORES
    )
)
# Matches the middle of a run of same-class characters that is much longer than any keyword.
_LONG_RUN_RE = re.compile(
    "|".join(
        f"(?<={char_class}{{16}}){char_class}+(?={char_class}{{16}})"
        for char_class in ("[a-z]", "[A-Z]", "[^A-Za-z]")
    )
)
# Maximum number of words at either end of a name that concatenated text can alter or combine with.
_EDGE_WORDS = 3
_UNFOLDED_CHARS = 256


def score_name(name: str) -> float:
    """Return the confidence that a variable or key with this name holds a credential."""
    words = [word.lower() for word in _NAME_WORD_RE.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS:
        return 0.0
    return max(map(_SENSITIVE_KEYWORD_SCORES.get, _iter_keywords(words)), default=0.0)


def folded_name(name: str) -> str:
    """Shorten a name to a bounded length while preserving its score under any concatenation.

    Keeps the words at both ends and the highest-scoring keyword between them.
    """
    if len(name) <= _UNFOLDED_CHARS:
        return name
    name = _LONG_RUN_RE.sub("", name)
    words = list(_NAME_WORD_RE.finditer(name))
    if len(words) <= 2 * _EDGE_WORDS:
        return name
    top_keyword = max(
        _iter_keywords([word[0].lower() for word in words[1:-1]]),
        key=_SENSITIVE_KEYWORD_SCORES.get,
        default="",
    )
    return f"{name[: words[_EDGE_WORDS - 1].end()]}.etc.{top_keyword}.etc.{name[words[-_EDGE_WORDS].start() :]}"


def _iter_keywords(words: list[str]) -> Iterator[str]:
    yield from (match[0] for match in map(_KEYWORD_RE.search, words) if match)
    yield from filter(
        _SENSITIVE_KEYWORD_SCORES.__contains__, map("".join, pairwise(words))
    )
