"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic or published examples."""

import hashlib
import random
import re

from contrail.llm import pii, queries
from tests.llm.support import EDGE_CASE_ROWS, documents, sorted_rows, read_texts
from tests.support import get_physical_plan

CARD_NUMBER = "4111 1111 1111 1111"


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(text: str) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text: 13 <= len(extract_digits(text)) <= 19 and passes_luhn(text),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def collect_spans(spark, texts) -> list[list]:
    return [
        row.spans
        for row in pii.find_spans(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    ]


def test_core_pii_types_match_reference_detectors(spark):
    rng = random.Random(6)
    fragments = [
        *"@.-+ _(a0\n🙂é",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0000000000007",
        CARD_NUMBER,
        "+49 30 1234567",
        " order ",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=doc_id % 60)))
        for doc_id in range(1500)
    ] + EDGE_CASE_ROWS
    detected = (
        pii.find_spans(documents(spark, rows)).select("doc_id", "spans").collect()
    )
    actual = [
        (
            doc_id,
            [tuple(span)[:3] for span in spans if span.kind in REFERENCE_DETECTORS],
        )
        for doc_id, spans in detected
    ]
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, reference_spans(text)) for doc_id, text in rows
    )


def test_other_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "Pay GB82 WEST 1234 5698 7654 32 now": [("iban", 4, 31)],
        "BE68 5390 0754 7034 BIC": [("iban", 0, 19)],
        "DE89370400440532013000": [("iban", 0, 22)],
        "DE88370400440532013000": [],
        "SSN: 078-05-1120": [("ssn", 5, 16)],
        "SSN: 666-05-1120": [],
        "part 078-05-1120": [],
        "123456780 is the routing number": [("routing", 0, 9)],
        "123456781 is the routing number": [],
        "123456780 grains of sand": [],
        "Call (202) 555-0143.": [("local_phone", 5, 19)],
        "Call +1 (202) 555-0143.": [("phone", 5, 22)],
        "Recall (202) 555-0143.": [],
        "Call" + " x" * 30 + " (202) 555-0143.": [],
    }
    assert [
        [tuple(span)[:3] for span in spans] for spans in collect_spans(spark, cases)
    ] == list(cases.values())


def test_context_raises_and_lowers_the_score(spark):
    spans_by_doc = collect_spans(
        spark, [f"Visa {CARD_NUMBER}", CARD_NUMBER, f"{CARD_NUMBER} (serial)"]
    )
    boosted, baseline, penalized = (spans[0].score for spans in spans_by_doc)
    assert boosted > baseline > penalized >= pii.THRESHOLD


def test_handles_long_repetitive_text_and_many_spans(spark):
    texts = [
        "1" * 300_000 + ".1",
        "1 " * 200_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
    ]
    texts.append("é 1.2.3.4 " * 30_000)
    spans_by_doc = collect_spans(spark, texts)
    assert list(map(len, spans_by_doc)) == [0, 0, 0, 1, 30_000]
    assert [span.start for span in spans_by_doc[-1]] == list(range(2, 300_000, 10))
    assert (
        pii.redact(documents(spark, [(1, texts[-1])])).first().text
        == "é [IP] " * 30_000
    )


def test_redaction_replaces_only_pii_spans(spark):
    cases = {
        f"🙂 jo@example.org,\ufeff {CARD_NUMBER}\ufeff!": "🙂 [EMAIL],\ufeff [CARD]\ufeff!",
        "from jo@10.0.0.1.example.org on": "from [EMAIL] on",
        "10.0.0.1@example.org": "[EMAIL]",
        "+1 202 555 10.0.0.1x@example.org": "[PHONE]",
    }
    docs = documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    redacted_df = pii.redact(docs)
    assert redacted_df.columns == docs.columns
    expected = [*enumerate(cases.values()), *EDGE_CASE_ROWS]
    assert sorted_rows(redacted_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_empty_table_produces_no_rows(spark):
    assert pii.redact(pii.find_spans(documents(spark, []))).collect() == []


def test_stored_corpus_matches_reference_without_python_udfs_or_shuffle(spark, capture):
    result = queries.personal_data(spark, capture)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_texts(capture):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        assert list(rows_by_id[doc_id][1:6]) == [
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        ]
        assert rows_by_id[doc_id].spans.startswith(serialized_spans)
