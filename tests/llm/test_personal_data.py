"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

from subledger.llm.personal_data import (
    find_personal_data,
    passes_luhn,
    passes_mod_97,
    redact_personal_data,
)
from subledger.llm.plans.queries import personal_data_scan
from tests.llm.brute_force import PII_DETECTORS, summarize_spans
from tests.llm.builders import EDGE_CASE_TEXTS, documents, rows_of, read_sample_rows

REDACTION_CASES = {
    "é\U0001f600 a.b@mail.example.com, 10.0.0.255.": "é\U0001f600 <EMAIL>, <IP>.",
    "10.0.0.256 and 4111 1111 1111 1112": "10.0.0.256 and 4111 1111 1111 1112",
    "4111-1111-1111-1111 or +1 (202) 555-0143": "<CARD> or <PHONE>",
    "root@10.0.0.1": "<EMAIL>",
    "4111111111111111 1229 123": "<CARD_AMONG_DIGITS> 1229 123",
    "order 4111111111111111 1229": "order 4111111111111111 1229",
    "GB82 WEST 1234 5698 7654 32, DE89370400440532013000": "<IBAN>, <IBAN>",
    "GB83 WEST 1234 5698 7654 32": "GB83 WEST 1234 5698 7654 32",
    "BE68 5390 0754 7034 2024 and NO9386011117947 100 kr": "<IBAN> 2024 and <IBAN> 100 kr",
    "MT84 MALT 0110 0001 2345 MTLC AST0 01S, SA03 8000 0000 6080 1016 7519": "<IBAN>, <IBAN>",
    "12345678Z, X1234567-L, 12345678A": "<SPANISH_ID>, <SPANISH_ID>, 12345678A",
    "NIR 2 69 05 49 588 157 80, not 269054958815781": "NIR <FRENCH_SOCIAL_NUMBER>, not 269054958815781",
    "Steuer-ID 86 095 742 719, not 86095742718": "Steuer-ID <GERMAN_TAX_ID>, not 86095742718",
    "NHS 943 476 5919, not 943 476 5918": "NHS <NHS_NUMBER>, not 943 476 5918",
    "sold 86095742719 and 943 476 5919": "sold 86095742719 and 943 476 5919",
    f"hotel{' ' * 45}202 555 0143{' ' * 20}cellar": f"hotel{' ' * 45}202 555 0143{' ' * 20}cellar",
    "SSN: 078-05-1120": "SSN: <SSN>",
    "lot 078-05-1120": "lot 078-05-1120",
    "Call (202) 555-0143": "Call <NATIONAL_PHONE>",
    "sold 202 555 0143 units": "sold 202 555 0143 units",
    "routing 110000000, not 110000001": "routing <ROUTING_NUMBER>, not 110000001",
    "from 2001:db8::7 at 2024:10:11": "from <IPV6> at 2024:10:11",
}


def test_base_spans_match_reference_patterns(spark, corpus, random, tmp_path):
    fragments = [
        "4111111111111111",
        "4111 1111",
        "10.2",
        "255.",
        "256",
        "007",
        "a@b",
        "c.d",
        "é\U0001f600",
        "٣",
    ]
    texts = [
        "".join(random.choices([*fragments, *"..@ -+(_19"], k=25)) for _ in range(5000)
    ]
    texts += EDGE_CASE_TEXTS[:-1] + [
        row["text"] for row in read_sample_rows(corpus, "documents")
    ]
    documents(spark, texts, personal_data="old").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = rows_of(personal_data_scan(spark, str(tmp_path)))
    assert [tuple(row.values())[1:6] for row in rows] == [
        summarize_spans(text, PII_DETECTORS, False) for text in texts
    ]
    assert all(any(row[f"n_{kind}"] for row in rows[:5000]) for kind in PII_DETECTORS)


def test_redaction_uses_validators_and_context(spark):
    rows = rows_of(redact_personal_data(documents(spark, list(REDACTION_CASES))))
    assert [row["text"] for row in rows] == list(REDACTION_CASES.values())


def test_redacts_entire_iban_when_it_overlaps_card_match(spark):
    digits = next(
        filter(
            passes_luhn, (f"1234569876543{check_digit}" for check_digit in range(10))
        )
    )
    iban = next(
        filter(
            passes_mod_97, (f"GB{checksum:02}WEST{digits}" for checksum in range(2, 99))
        )
    )
    (row,) = rows_of(redact_personal_data(documents(spark, [iban])))
    assert (row["text"], [span["kind"] for span in row["personal_data"]]) == (
        "<IBAN>",
        ["card", "iban"],
    )


def test_context_adjusts_score_without_dropping_base_spans(spark):
    rows = rows_of(
        find_personal_data(
            documents(
                spark, ["version 1.2.3.4", "see 1.2.3.4", "1.2.3.4 is the Server"]
            )
        )
    )
    assert [span["score"] for row in rows for span in row["personal_data"]] == [
        0.25,
        0.6,
        0.95,
    ]


def test_handles_adversarial_texts_and_duplicate_rows(spark):
    adversarial_texts = [
        "a" * 10**6 + "@",
        "7" * 10**6,
        "9" * 5000 + ".1.1.1",
        "+1" + "(" * 10**6,
        "a@" * 300_000,
    ]
    docs = documents(
        spark, [*adversarial_texts, "a@b.c", "a@b.c", None], [*range(6), 5, None]
    )
    assert [row["text"] for row in rows_of(redact_personal_data(docs))] == [
        *adversarial_texts,
        "<EMAIL>",
        "<EMAIL>",
        "",
    ]
