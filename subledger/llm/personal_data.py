"""Detect personal data (PII) using regex matching, validation and context-based scoring."""

import ipaddress
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from subledger.llm.secrets.scan import redact_slice
from subledger.llm.support.slices import with_computed_columns
from subledger.llm.support.text import masked, sanitize_text

_SPANS_SCHEMA = (
    "personal_data array<struct<kind: string, start: long, end: long, score: double>>"
)

# Context window size in characters before and after a span, and the score adjustment for a context word.
_CONTEXT_BEFORE = 48
_CONTEXT_AFTER = 24
_CONTEXT_WEIGHT = 0.35
# Context words indicating that a number is not personal data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum invoice isbn order part release serial sku tracking version".split()
)
_WORD_RE = regex.compile(r"[^\W\d_]+")


class Recogniser(NamedTuple):
    """Detection rule for one kind of personal data: its pattern, validator, base score and context words."""

    kind: str
    pattern: str
    is_valid: Callable[[str], bool]
    score: float
    context: str


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    values = [
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    ]
    return sum(value // 10 + value % 10 for value in values) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has valid check digits (ISO 7064)."""
    iban = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in iban[4:] + iban[:4])
    return 15 <= len(iban) <= 34 and int(number) % 97 == 1


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    return 13 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


def _is_social_security_number(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_routing_number(match: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(match, (3, 7, 1) * 3)) % 10
        == 0
    )


def _is_spanish_id(match: str) -> bool:
    number = int(match[:8].translate(str.maketrans("XYZ", "012")))
    return match[-1] == _SPANISH_CHECK_LETTERS[number % 23]


def _is_french_social_number(match: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(match)), 100)
    return check_digits == 97 - number % 97


def _is_german_tax_id(match: str) -> bool:
    """Validate the check digit using ISO 7064 MOD 11,10."""
    *digits, check_digit = map(int, _extract_digits(match))
    product = 10
    for digit in digits:
        product = 2 * ((digit + product) % 10 or 10) % 11
    return (product + check_digit) % 10 == 1


def _is_nhs_number(match: str) -> bool:
    return (
        sum(
            int(digit) * (10 - position)
            for position, digit in enumerate(_extract_digits(match))
        )
        % 11
        == 0
    )


def _is_ipv6(match: str) -> bool:
    try:
        return ipaddress.IPv6Address(match) >= ipaddress.IPv6Address("2000::")
    except ValueError:
        return False


# Check letters for Spanish identity numbers, indexed by the number modulo 23.
_SPANISH_CHECK_LETTERS = "TRWAGMYFPDXBNJZSQVHLCKE"
# IBAN lengths for SEPA countries, used to determine where a match ends.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|VA",
    23: "GI",
    24: "AD|CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS",
    27: "FR|GR|IT|MC|SM",
    28: "CY|HU|PL",
    31: "MT",
}
_IBAN_PATTERNS = (
    *(
        f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ),
    "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
)

_IP_CONTEXT_WORDS = "address client host ip ipv login server"
_BANK_CONTEXT_WORDS = "account bank compte cuenta iban konto"
_CARD_CONTEXT_WORDS = "amex card carte credit cvv debit karte mastercard tarjeta visa"
_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)

# Valid matches are always reported. (*SKIP) prevents retrying a failed match within the same run of
# characters, where it would fail again, keeping the scan linear in time.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.9,
        "email mail",
    ),
    Recogniser("ip", r"[0-9]++(*SKIP)(?:\.[0-9]++){3}", _is_ip, 0.6, _IP_CONTEXT_WORDS),
    Recogniser("card", r"[0-9](?:[ -]?[0-9]++)++", _is_card, 0.7, _CARD_CONTEXT_WORDS),
    Recogniser(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, 0.7, _PHONE_CONTEXT_WORDS
    ),
)
# Matches are reported if they meet the score threshold and are not contained in an earlier recogniser's span.
ADDED_RECOGNISERS = (
    Recogniser(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_IBAN_PATTERNS)})\b",
        passes_mod_97,
        0.9,
        _BANK_CONTEXT_WORDS,
    ),
    # A card number preceded or followed by other digits, such as its expiry date.
    Recogniser(
        "card_among_digits",
        r"(?<![0-9])(?:[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{13})(?![0-9])",
        _is_card,
        0.5,
        _CARD_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.4,
        "social ssn",
    ),
    Recogniser(
        "routing_number", r"\b[0-9]{9}\b", _is_routing_number, 0.2, "aba routing"
    ),
    Recogniser(
        "spanish_id", r"\b[0-9XYZ][0-9]{7}-?[A-Z]\b", _is_spanish_id, 0.5, "dni nie nif"
    ),
    Recogniser(
        "french_social_number",
        r"\b[12](?: ?[0-9]){14}\b",
        _is_french_social_number,
        0.4,
        "insee nir sociale",
    ),
    Recogniser(
        "german_tax_id",
        r"\b[1-9](?: ?[0-9]){10}\b",
        _is_german_tax_id,
        0.2,
        "idnr steuer steuerliche tax",
    ),
    Recogniser(
        "nhs_number",
        r"\b[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}\b",
        _is_nhs_number,
        0.2,
        "nhs patient",
    ),
    Recogniser(
        "national_phone",
        r"(?<![\w+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ .-])[0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])",
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recogniser(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
)


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a `personal_data` column with the spans detected in `text`, ordered by recogniser and then start offset.

    Each span has a `kind`, a `start` and an exclusive `end` in code points, and a `score` from 0 to 1. Matches of each
    kind are leftmost and non-overlapping; those that fail validation are dropped and not retried. Valid email
    addresses, IPv4 addresses, cards and international phone numbers are reported regardless of score; other kinds
    must score at least `min_score`. Rows are scanned independently, null text has no spans, and empty input returns
    no rows.
    """
    return with_computed_columns(
        docs, partial(_find_spans_batch, min_score), _SPANS_SCHEMA, text=sanitize_text()
    )


def redact_personal_data(
    docs: DataFrame, min_score: float = 0.5, secrets_first: bool = False
) -> DataFrame:
    """Detect spans as in `find_personal_data` and replace each in `text` with a placeholder such as `<EMAIL>`.

    Overlapping spans merge into one placeholder, named after the first. Offsets refer to the text before replacement.

    `secrets_first` produces the same text as running `redact_secrets` first, with one Python worker per task, not two.
    """
    return with_computed_columns(
        docs,
        partial(_redact_batch, min_score, secrets_first),
        f"{_SPANS_SCHEMA}, text string",
        text=sanitize_text(),
    )


def _find_spans_batch(min_score: float, batch: pa.RecordBatch) -> dict:
    candidate_mask = pc.match_substring_regex(batch["text"], "[0-9@]").to_pylist()
    spans = [
        _scan(text.as_py(), min_score) if is_candidate else []
        for text, is_candidate in zip(batch["text"], candidate_mask)
    ]
    return {"personal_data": spans}


def _scan(text: str, min_score: float) -> list[tuple[str, int, int, float]]:
    spans = [
        span
        for recogniser in BASE_RECOGNISERS
        for span in _iter_valid_matches(recogniser, text)
    ]
    for recogniser in ADDED_RECOGNISERS:
        if candidates := [
            span
            for span in _iter_valid_matches(recogniser, text)
            if span[3] >= min_score
        ]:
            accepted_ranges = sorted((start, end) for _, start, end, _ in spans)
            max_ends = [0, *accumulate((end for _, end in accepted_ranges), max)]
            spans += [
                span
                for span in candidates
                if max_ends[bisect_right(accepted_ranges, (span[1], len(text)))]
                < span[2]
            ]
    return spans


def _iter_valid_matches(
    recogniser: Recogniser, text: str
) -> Iterator[tuple[str, int, int, float]]:
    for match in regex.finditer(recogniser.pattern, text):
        if recogniser.is_valid(match[0]):
            start, end = match.span()
            words = _get_context_words(text, start, end)
            context_sign = bool(words.intersection(recogniser.context.split())) - bool(
                words & _NEGATIVE_CONTEXT_WORDS
            )
            yield recogniser.kind, start, end, round(
                min(1.0, max(0.0, recogniser.score + context_sign * _CONTEXT_WEIGHT)), 2
            )


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    """Return whole words in a span's context window. Partial words could falsely match, e.g. "tel" from "hotel"."""
    window_start = start - _CONTEXT_BEFORE
    window_end = end + _CONTEXT_AFTER
    words = [
        *_WORD_RE.finditer(text, max(0, window_start - 1), start),
        *_WORD_RE.finditer(text, end, window_end + 1),
    ]
    return {
        word[0].lower()
        for word in words
        if window_start <= word.start() and word.end() <= window_end
    }


def _redact_batch(min_score: float, secrets_first: bool, batch: pa.RecordBatch) -> dict:
    if secrets_first:
        batch = pa.record_batch({"text": redact_slice(min_score, batch)["text"]})
    detections = _find_spans_batch(min_score, batch)
    replacements = (
        [(start, end, f"<{kind.upper()}>") for kind, start, end, _ in spans]
        for spans in detections["personal_data"]
    )
    return {
        **detections,
        "text": list(map(masked, batch["text"].to_pylist(), replacements)),
    }
