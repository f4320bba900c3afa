"""Test PII detection and redaction. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import pytest

from tallybank.llm import jobs
from tallybank.llm.pii import redact_pii, with_pii
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    collect_row_counts,
    read_sample_rows,
)


def _is_luhn_valid(digits):
    weighted_digits = (
        int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def _extract_digits(text):
    return re.sub("[^0-9]", "", text)


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(_extract_digits(m)) <= 19
        and _is_luhn_valid(_extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(_extract_digits(m)) <= 15),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def test_core_spans_match_regex_reference_on_fuzzed_and_edge_case_texts(spark):
    fragments = "a@b.c _ @ . - + ( ) 1 25 256 0.0 1.2.3.4 4111111111111111 +1 555 😀 é x".split()
    rng, fragments = random.Random(0), [
        *fragments,
        " ",
        " ",
        "\n",
        "4111 1111 1111 1111",
        "0" * 12,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(1500)]
    rows = with_pii(
        create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    ).collect()
    assert len(rows) == len(texts) + len(make_edge_case_rows())
    for row in rows:
        core_spans = [
            (s.kind, s.start, s.end) for s in row.pii if s.kind in REFERENCE_RULES
        ]
        assert core_spans == reference_spans(row.text), row.text
    assert {span.kind for row in rows for span in row.pii} >= set(REFERENCE_RULES)


REDACTIONS = {
    "pay GB82 WEST 1234 5698 7654 32 now": "pay [IBAN] now",
    "pay GB83WEST12345698765432 now": "pay GB83WEST12345698765432 now",
    "it is 123-45-6789.": "it is [SSN].",
    "order 123-45-6789.": "order 123-45-6789.",
    "ssn 000-45-6789": "ssn 000-45-6789",
    "call (202) 555-0143": "call [LOCAL_PHONE]",
    "sums 202 555 0143": "sums 202 555 0143",
    "born 1990-02-03, paid": "born [BIRTH_DATE], paid",
    "paid 1990-02-03": "paid 1990-02-03",
    'token = "0123456789abcdef0123"': 'token = "[SECRET]"',
    "commit 0123456789abcdef0123": "commit 0123456789abcdef0123",
    "from 2001:db8::8a2e:7334 at 10:20:30": "from [IPV6] at 10:20:30",
    "😀 a@example.org,b@example.org 😀": "😀 [EMAIL],[EMAIL] 😀",
    "x@192.0.2.1.example and more": "[EMAIL] and more",
    "version 192.0.2.1": "version [IP]",
    "": "",
    None: None,
}


@pytest.fixture(scope="module")
def redacted(spark):
    rows = redact_pii(create_documents_df(spark, enumerate(REDACTIONS))).collect()
    return {list(REDACTIONS)[row.doc_id]: row.text for row in rows}


@pytest.mark.parametrize("text", REDACTIONS)
def test_redaction_respects_validators_and_context(redacted, text):
    assert redacted[text] == REDACTIONS[text]


def test_context_keywords_adjust_score(spark):
    texts = [f"{word} 4111111111111111" for word in ("invoice", "plain", "Visa")]
    rows = (
        with_pii(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.pii[0].score for row in rows] == [50, 70, 100]


def test_handles_long_runs_and_many_spans_without_truncation(spark):
    runs = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + " @", "+1" + "-" * 300_000]
    texts = [*runs, "x@y" + ".z" * 150_000, "é a@example.org " * 20_000]
    rows = (
        redact_pii(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [*runs, "[EMAIL]", "é [EMAIL] " * 20_000]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_rows_without_pii_are_unchanged(spark, rows):
    docs_df = create_documents_df(spark, rows)
    assert collect_row_counts(redact_pii(docs_df)) == collect_row_counts(docs_df)


def test_job_matches_reference_on_sample_data(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row for row in jobs.personal_data(spark, sample_dir).collect()
    }
    for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text"):
        row, expected_spans = rows_by_id[doc_id], [
            ":".join(map(str, span)) for span in reference_spans(text)
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(expected_spans)
        assert set(expected_spans) <= set(row.spans.split(","))
