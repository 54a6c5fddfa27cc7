"""PII detection and redaction tests. All addresses, numbers and secrets are synthetic or published test values."""

import hashlib
import random
import re

from meterflow.llm import queries
from meterflow.llm.personal_data import find_personal_data, redact_personal_data
from tests.comparison import run_sql
from tests.execution import explain_plan
from tests.llm.corpus import documents
from tests.made_up import collect_sorted


def is_card(value: str) -> bool:
    digits = [int(digit) for digit in re.sub("[^0-9]", "", value)][::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.sub("[^0-9]", "", value)) <= 15,
    ),
}


def plain_spans(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_core_pii_types_match_reference_regexes_on_dense_random_text(spark):
    rng = random.Random(0)
    fragments = [
        *"0123456789@@..+-_ ()aZ\n😀é",
        "a@b.c",
        "10.0.",
        "255.",
        "256",
        "0" * 25,
        "4111 1111 1111 1111",
        "+44 20",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "9" * 30 + ".1.1.1",
    ]
    results = (
        find_personal_data(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    spans = [
        [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in REFERENCE_RULES
        ]
        for row in results
    ]
    assert spans == list(map(plain_spans, texts))
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == set(
        REFERENCE_RULES
    )


def test_redaction_validates_checksums_and_context(spark):
    cases = {
        "pay to DE89 3704 0044 0532 0130 00 now": "pay to [IBAN] now",
        "ES91 2100 0418 4502 0005 1332 BIC CAIXESBB": "[IBAN] BIC CAIXESBB",
        "BE68539007547034 1200 EUR": "[IBAN] 1200 EUR",
        "GB82WEST12345698765432": "[IBAN]",
        "GB83WEST12345698765432": None,
        "4111-1111-1111-1111, not 4111-1111-1111-1112": "[CARD], not 4111-1111-1111-1112",
        "card 4111 1111 1111 1111 12/27": "card [CARD_IN_DIGITS] 12/27",
        "amex 3782-822463-10005 1234 11": "amex [CARD_IN_DIGITS] 1234 11",
        "card 4111 1111 1111 1112 12/27": None,
        "readings 4111 1111 1111 1111 2020": None,
        "from 2001:db8::8a2e:370:7334.": "from [IPV6].",
        "2001:0db8:0:0:0:0:0:1": "[IPV6]",
        "at 12:30:45 on 00:1a:2b:3c:4d:5e in a1::b::c": None,
        "SSN: 219-09-9999": "SSN: [SSN]",
        "SSN: 666-09-9999": None,
        "part 219-09-9999": None,
        "routing 011000015, routing 011000016": "routing [ROUTING_NUMBER], routing 011000016",
        "call (555) 555-0100": "call [LOCAL_PHONE]",
        "call about order 555-555-0100": None,
        f"call{' ' * 50}555-555-0100": None,
        'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
        "commit 0123456789abcdef0123456789abcdef": None,
        "version 1.2.3.4": "version [IP]",
        "😀 a@b.org\N{BYTE ORDER MARK}é +1 555 555 0100!": "😀 [EMAIL]\N{BYTE ORDER MARK}é [PHONE]!",
        "root@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)))
    assert [text for _, text in collect_sorted(redacted_df, "doc_id", "text")] == [
        expected or original for original, expected in cases.items()
    ]


def test_context_window_extends_past_adjacent_matches(spark):
    cases = {
        "SSN: 219-09-9999, 219-09-9998": "SSN: [SSN], [SSN]",
        "SSN: 666-09-9999, 219-09-9998": "SSN: 666-09-9999, [SSN]",
        "call 555-555-0100 or 555-555-0101": "call [LOCAL_PHONE] or [LOCAL_PHONE]",
        "555-555-0100, 555-555-0101 (fax)": "[LOCAL_PHONE], [LOCAL_PHONE] (fax)",
        f"ssn 219-09-9999{'😀' * 25}219-09-9998": f"ssn [SSN]{'😀' * 25}[SSN]",
        f"ssn 219-09-9999{'😀' * 26}219-09-9998": f"ssn [SSN]{'😀' * 26}219-09-9998",
    }
    redacted_df = redact_personal_data(documents(spark, enumerate(cases)))
    assert [text for _, text in collect_sorted(redacted_df, "doc_id", "text")] == list(
        cases.values()
    )


def test_redaction_preserves_rows_and_columns_for_edge_cases_and_long_texts(spark):
    non_pii_texts = [
        None,
        "",
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "+1" + " " * 300_000,
    ]
    rows = [
        *enumerate(non_pii_texts),
        *[(7, "é a@b.cd " * 30_000)] * 2,
        (8, "x@y" + ".z" * 100_000),
        (None, "a@b.cd"),
    ]
    docs_df = documents(spark, rows)
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.columns == docs_df.columns
    expected = [
        (None, "[EMAIL]"),
        *enumerate(non_pii_texts),
        *[(7, "é [EMAIL] " * 30_000)] * 2,
        (8, "[EMAIL]"),
    ]
    assert sorted(
        map(tuple, redacted_df.select("doc_id", "text").collect()), key=str
    ) == sorted(expected, key=str)


def test_report_on_realistic_documents_matches_reference_without_python_udfs_or_shuffle(
    spark, realistic_tables
):
    report_df = queries.personal_data(spark, realistic_tables)
    assert not re.search("Python|Arrow|Pandas|Exchange", explain_plan(report_df))
    texts = run_sql("SELECT text FROM documents ORDER BY doc_id", realistic_tables)[
        "text"
    ].to_pylist()
    for row, spans in zip(
        sorted(report_df.collect()), map(plain_spans, texts), strict=True
    ):
        serialized = ",".join("{}:{}:{}".format(*span) for span in spans)
        assert row.base_sha256 == hashlib.sha256(
            serialized.encode()
        ).hexdigest() and row.spans.startswith(serialized)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
