"""Tests for PII detection and redaction. All addresses and numbers are synthetic or published test values."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redtag.llm import queries
from redtag.llm.pii import PiiDetector, find_pii, redact
from tests.llm.support import (
    collect_multiset,
    documents,
    make_edge_case_documents,
    read_document_texts,
    add_conflicting_columns,
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text, digits: 10 <= len(digits) <= 15,
    ),
}
FRAGMENTS = [
    *"a_@..- +()019é٣\n",
    "255",
    "256",
    "x@y.z",
    "1.2.3.4",
    "4111111111111111",
    "+1 555 010",
    " example ",
    "0000000",
]


def reference_pii_spans(text):
    matches = (
        (kind, m, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for m in re.finditer(pattern, text)
    )
    spans = [
        (kind, *m.span())
        for kind, m, is_valid in matches
        if is_valid(m[0], re.findall("[0-9]", m[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=5, max_size=30).map("".join))
def test_core_pii_kinds_match_reference_patterns(text):
    assert [
        span[:3]
        for span in PiiDetector().spans(text)
        if span.kind in REFERENCE_PII_RULES
    ] == reference_pii_spans(text)


@pytest.mark.parametrize(
    ("text", "kinds"),
    [
        ("jo.doe [at] post (dot) invalid, or meet (at) noon", ["disguised_email"]),
        ("pay DE89 3704 0044 0532 0130 00 now", ["iban"]),
        ("pay GB82WEST12345698765432.", ["iban"]),
        ("pay GB83WEST12345698765432.", []),
        ("4111 1111 1111 1111", ["card"]),
        ("4111 1111 1111 1112", []),
        ("4111111111111111 12 2027", ["card_among_digits"]),
        ("order 4111111111111111 12 2027", []),
        ("SSN: 219-09-9999", ["ssn"]),
        ("SSN: 666-09-9999", []),
        ("part 219-09-9999", []),
        ("call (202) 555-0143", ["local_phone"]),
        ("lot (202) 555-0143", []),
        ("call +1 (202) 555-0143", ["phone"]),
        ("from 2001:db8::8a2e:370:7334 at 12:30:45", ["ipv6"]),
    ],
)
def test_detection_applies_validators_and_context(text, kinds):
    assert [span.kind for span in PiiDetector().spans(text)] == kinds


def test_context_adjusts_score_without_dropping_core_pii_span():
    scores = [
        PiiDetector().spans(f"{word} 192.0.2.1")[0].score
        for word in ("version", "at", "server")
    ]
    assert scores == [0.5, 0.75, 1.0]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1 ", "1.", "a.", "+1", "(", "AB12", "a:", "a@"]
)
def test_long_repetitive_input_is_scanned_in_linear_time(unit):
    start_time = time.process_time()
    PiiDetector().spans(f"@ +1{unit * 100_000} :")
    assert time.process_time() - start_time < 5


def test_detection_and_redaction_handle_edge_cases(spark):
    rows = [
        (1, "😀 write to 1.2.3.4@example.com or +44 20 7946 0958."),
        *make_edge_case_documents(),
    ]
    docs_df = add_conflicting_columns(documents(spark, rows))
    actual = [[span[:3] for span in row.spans] for row in find_pii(docs_df).collect()]
    assert actual == [
        [("email", 11, 30), ("ip", 11, 18), ("phone", 34, 50)],
        *[[]] * len(make_edge_case_documents()),
    ]
    redacted_rows = redact(docs_df).select("doc_id", "text").collect()
    assert list(map(tuple, redacted_rows)) == [
        (1, "😀 write to <email> or <phone>."),
        *rows[1:],
    ]
    assert find_pii(documents(spark, [])).collect() == []


def test_personal_data_report_matches_brute_force(spark, medium_dir):
    def build_expected_row(doc_id, text):
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (
            sum(span[0] == kind for span in spans) for kind in REFERENCE_PII_RULES
        )
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    report_df = queries.personal_data(spark, medium_dir).drop("spans")
    assert set(collect_multiset(report_df)) == {
        build_expected_row(*row) for row in read_document_texts(medium_dir)
    }
