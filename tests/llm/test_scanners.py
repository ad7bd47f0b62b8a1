"""Secrets and personal data. Every key, address and number here is made up for the test."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statcube.llm import queries, secret_scan
from statcube.llm.personal_data import (
    find_personal_data,
    redact_personal_data,
    spans_in,
)
from statcube.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    collect_ordered_column,
    prose,
)
from tests.support.compare import assert_same_rows


def extract_digits(match: re.Match) -> list[int]:
    return [int(char) for char in match[0] if char.isdigit()]


def is_card(match: re.Match) -> bool:
    digits = extract_digits(match)
    doubled = "".join(str(2 * digit) for digit in digits[-2::-2])
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::-2]) + sum(map(int, doubled))) % 10 == 0
    )


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 8,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 16),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 32),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": ("[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
SECRET_TEXTS = [
    'é😀 API_KEY = "abcdefgh" token:short Passwd\':=1234567 toKen=token=abcdefgh',
    "AKIA" + "B" * 11 + " AKIA" + "C" * 12 + " akia" + "D" * 12 + " ſecret=abcdefgh",
    "secret=" + "0f" * 16 + " " + "a" * 31,
    "ghp_" + "x" * 36 + " https://anna:hunter22@db.example.com",
    "-----BEGIN RSA PRIVATE KEY-----\nTWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
]


def find_reference_spans(text: str | None, rules: dict) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        if text and (kind != "email" or "@" in text)
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def matches_query(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, subquery) for subquery in query.parts
    )


@pytest.mark.parametrize(
    ("query", "kinds"),
    [
        (queries.secret_findings, SECRET_RULES),
        (queries.personal_data_findings, PII_RULES),
    ],
)
def test_findings_match_reference_regexes(spark, corpus_dir, query, kinds):
    expected = []
    for doc_id, text in read_column_by_key(corpus_dir, "documents", "text").items():
        spans = find_reference_spans(text, kinds)
        serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert_same_rows(query(spark, corpus_dir).drop("spans"), expected)


def test_persisted_index_search_matches_full_scan(spark, tmp_path):
    texts = [prose(n, 10) for n in range(62)] + SECRET_TEXTS + EDGE_CASE_TEXTS
    docs = documents(spark, texts).orderBy("doc_id").coalesce(1)
    secret_scan.build_index(docs).write.parquet(str(tmp_path / "index"))
    findings = secret_scan.search_index(spark.read.parquet(str(tmp_path / "index")))
    for text, spans in zip(
        texts, collect_ordered_column(findings, "spans"), strict=True
    ):
        full_scan_spans = [
            span for rule in secret_scan.DEFAULT_RULES for span in rule.find(text or "")
        ]
        assert spans == sorted(full_scan_spans, key=lambda span: span[1])
        assert [
            span for span in spans if span.kind in SECRET_RULES
        ] == find_reference_spans(text, SECRET_RULES)
    assert_same_rows(secret_scan.find_secrets(docs), findings)
    kinds = {
        span.kind
        for spans in collect_ordered_column(findings, "spans")
        for span in spans
    }
    assert kinds == {*SECRET_RULES, "github", "url_password", "private_key"}


def test_only_rules_without_trigrams_require_full_scan(spark):
    index = secret_scan.build_index(
        documents(spark, ["plain words", "a TOKEN", "akia"])
    )
    candidates = secret_scan.find_candidates(index, secret_scan.BASE_RULES)
    assert collect_ordered_column(candidates, "rule_numbers") == [[2], [0, 2], [1, 2]]
    rules = secret_scan.DEFAULT_RULES
    assert [
        rule.kind for rule in rules if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


REGEX_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "[ab]", "[a-c]", "[^a]", ".", r"\d", "(?i:bca)"]
    ),
    lambda children: st.builds(
        str.format,
        st.sampled_from(
            ["{}{}", "(?:{}|{})", "({})?{}", "({})+{}", "({})*{}", "({}){{2}}{}"]
        ),
        children,
        children,
    ),
    max_leaves=8,
)


@settings(max_examples=400, deadline=None)
@given(REGEX_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(pattern, fullmatch=True, alphabet="abcABC01"))
    assert matches_query(text, build_trigram_query(pattern))


PII_FRAGMENTS = [
    *"@.-+ ()0179aé\n",
    "a@b.c",
    "1.2.3.4",
    "255",
    "256",
    "+1 (555) ",
    "4111 1111 1111 1111",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=25).map("".join))
def test_anchor_scan_matches_reference_regexes(text):
    assert [
        span for span in spans_in(text) if span[0] in PII_RULES
    ] == find_reference_spans(text, PII_RULES)


def test_redaction(spark):
    cases = {
        "İ ann@mail.example.com, 10.0.0.1 or +1 (555) 555-0100": "İ [EMAIL], [IP] or [PHONE]",
        "IBAN: GB82 WEST 1234 5698 7654 32, SSN is 123-45-6789": "IBAN: [IBAN], SSN is [SSN]",
        "Account no. 00123456 at 12 Made Up Street.": "Account no. [ACCOUNT] at [ADDRESS].",
        "tel:555-0100 via 2001:db8::1": "tel:[LOCAL_PHONE] via [IPV6]",
        "sftp://ann:pw@files.example.com/x": "[LOGIN_URL]/x",
        "4111111111111111 4111111111111111": "[NUMBERS_WITH_CARD]",
    }
    clean_texts = [
        "Version 3.1 of 12:30:45, 1.2.3.256, the road at https://example.com",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_personal_data(documents(spark, [*cases, *clean_texts]))
    assert collect_ordered_column(redacted_df, "text") == [
        *cases.values(),
        *clean_texts,
    ]


def test_long_anchor_sequences_are_not_flagged_as_pii():
    for text in (
        "1" * 50_000,
        "a@" * 25_000,
        "+1" * 25_000,
        "a:" * 25_000,
        "9" * 9_000 + ".1.1.1",
    ):
        assert spans_in(text) == []


@pytest.mark.parametrize("find", [secret_scan.find_secrets, find_personal_data])
def test_handles_duplicate_rows_null_ids_and_column_collisions(spark, find):
    rows = [(None, "token=a@b.example.org token=abcdefgh")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns(
        {name: F.lit(1) for name in ("spans", "pos", "col", "documents")}
    )
    assert [len(row.spans) for row in find(docs).collect()] == [1, 1]
