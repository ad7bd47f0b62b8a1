"""Detect and redact personal data (PII) using anchor expansion.

A single Aho-Corasick pass over a text finds the anchors: at-signs, plus signs, digits, URI schemes
and keywords. Each anchor's parsers expand it left and right into a candidate span, which is then
validated. A recognizer never rescans a span it has already parsed.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statcube.llm.spans import SPANS_TYPE, Span, redact
from statcube.llm.texts import make_text_udf

_EMAIL_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_STREET_SUFFIXES = ("street", "avenue", "road", "boulevard", "lane", "drive")
_STREET_PREFIX_PATTERN = re.compile(
    r"(?<![\w.])[0-9]{1,5}[A-Za-z]?(?: [A-Z0-9][\w.'-]*){1,4}\Z"
)
_DIGIT_GROUP_PATTERN = re.compile("[0-9]+")

# Arguments: the text, the anchor's start and end offsets, and the minimum start offset of a span.
Parser = Callable[[str, int, int, int], tuple[int, int] | None]


@dataclass(frozen=True)
class Recognizer:
    """The lowercase anchors, parser and validator for one kind of personal data."""

    kind: str
    anchors: Sequence[str]
    parse: Parser
    is_valid: Callable[[str], bool] = bool


def _make_anchor_parser(
    left_chars: str, right_pattern: str, least_left: int = 0
) -> Parser:
    """Build a parser that matches `right_pattern` at an anchor and extends over `left_chars`."""
    regex = re.compile(right_pattern, re.ASCII)

    def parse(text: str, anchor: int, _: int, floor: int) -> tuple[int, int] | None:
        if not (match := regex.match(text, anchor)):
            return None
        start = anchor
        while start > floor and text[start - 1] in left_chars:
            start -= 1
        return (start, match.end()) if anchor - start >= least_left else None

    return parse


def _make_keyword_parser(value: str) -> Parser:
    """Build a parser that matches `value` after a keyword and filler like "no." or "number is"."""
    regex = re.compile(rf"(?i:[ :#=.]|number|no|is){{0,12}}({value})(?!\w)", re.ASCII)

    def parse(text: str, anchor: int, end: int, _: int) -> tuple[int, int] | None:
        match = not text[anchor - 1 : anchor].isalnum() and regex.match(text, end)
        return match.span(1) if match else None

    return parse


def _parse_street_address(
    text: str, anchor: int, end: int, floor: int
) -> tuple[int, int] | None:
    """Match a house number and a capitalized name before a suffix such as "Street"."""
    if text[end : end + 1].isalnum() or not text[anchor + 1].isupper():
        return None
    match = _STREET_PREFIX_PATTERN.search(text, max(floor, anchor - 80), anchor)
    return (match.start(), end) if match else None


def _extract_digits(value: str) -> str:
    return "".join(_DIGIT_GROUP_PATTERN.findall(value))


def _is_card_number(value: str) -> bool:
    """Return whether the value has 12 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(value)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    weighted = (
        int(digit) * (1 + position % 2) for position, digit in enumerate(digits)
    )
    return sum(sum(divmod(product, 10)) for product in weighted) % 10 == 0


def _has_embedded_card_number(value: str) -> bool:
    """Return whether a digit sequence contains a full-length card number but is not one itself."""
    candidates = re.findall(
        r"(?=\b([0-9]{15,16}|[0-9]{4}(?:[ -][0-9]{4}){3})\b)", value
    )
    return not _is_card_number(value) and any(map(_is_card_number, candidates))


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return sum(map(bool, value.split(":"))) >= 3


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


_DIGIT_SEQUENCE_PARSER = _make_anchor_parser("", "[0-9](?:[ -]?[0-9])++")
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _make_anchor_parser(
            _EMAIL_LOCAL_PART_CHARACTERS,
            r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++",
            least_left=1,
        ),
    ),
    Recognizer(
        "ip",
        [f"{digit}." for digit in string.digits],
        _make_anchor_parser(string.digits, r"[0-9](?:\.[0-9]++){3}"),
        _is_ip,
    ),
    Recognizer("card", string.digits, _DIGIT_SEQUENCE_PARSER, _is_card_number),
    Recognizer(
        "phone",
        "+",
        _make_anchor_parser("", r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda s: 9 <= len(_extract_digits(s)) <= 15,
    ),
)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "numbers_with_card",
        string.digits,
        _DIGIT_SEQUENCE_PARSER,
        _has_embedded_card_number,
    ),
    Recognizer(
        "ipv6",
        [f"{digit}:" for digit in "0123456789abcdef"],
        _make_anchor_parser(string.hexdigits + ":", "[0-9A-Fa-f:]+"),
        _is_ipv6,
    ),
    Recognizer(
        "login_url",
        ["http://", "https://", "ftp://", "ssh://"],
        _make_anchor_parser(string.ascii_letters, r"\w+://[^\s/@]+@[\w.-]*\w"),
    ),
    Recognizer(
        "local_phone",
        ["tel:", "sms:", "phone", "fax"],
        _make_keyword_parser(r"\(?\d[\d ().-]{5,16}\d"),
    ),
    Recognizer(
        "iban",
        ["iban"],
        _make_keyword_parser(r"[A-Z]{2}\d\d(?: ?[A-Z0-9]){11,30}"),
        _is_iban,
    ),
    Recognizer(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(r"(?!000|666|9)\d{3}-\d\d-\d{4}"),
    ),
    Recognizer(
        "account",
        ["account", "acct", "passport"],
        _make_keyword_parser(r"[A-Z]{0,2}\d(?:-?\d){5,19}"),
    ),
    Recognizer(
        "address", [f" {suffix}" for suffix in _STREET_SUFFIXES], _parse_street_address
    ),
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a `spans` column, sorted by start offset and then `RECOGNIZERS` order, without a shuffle.

    Spans of different kinds may overlap. Null or empty text has no spans. Duplicate rows are kept.
    """
    spans_udf = make_text_udf(
        docs.sparkSession, lambda texts: list(map(spans_in, texts)), SPANS_TYPE
    )
    return docs.withColumn("spans", spans_udf("text"))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in `text` with placeholders such as `[EMAIL]`, preserving nulls."""
    redact_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: [redact(text, spans_in(text)) for text in texts],
        pa.string(),
    )
    return docs.withColumn(
        "text", F.when(F.col("text").isNotNull(), redact_udf("text"))
    )


def spans_in(text: str) -> list[Span]:
    """Return the personal data spans in a single text."""
    matches, floors = [], [0] * len(RECOGNIZERS)
    # Lowercasing bytes only affects A to Z, so offsets still match the original text.
    for last_pos, (length, recognizer_indices) in _build_automaton().iter(
        text.encode().lower().decode()
    ):
        anchor = last_pos + 1 - length
        for index in recognizer_indices:
            recognizer = RECOGNIZERS[index]
            floor = floors[index]
            if anchor >= floor and (
                span := recognizer.parse(text, anchor, last_pos + 1, floor)
            ):
                start, floors[index] = span
                if recognizer.is_valid(text[start : floors[index]]):
                    matches.append((start, index, floors[index]))
    return [
        (RECOGNIZERS[index].kind, start, end) for start, index, end in sorted(matches)
    ]


@cache
def _build_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and recognizer indices."""
    indices_by_anchor = defaultdict(list)
    for index, recognizer in enumerate(RECOGNIZERS):
        for anchor in recognizer.anchors:
            indices_by_anchor[anchor].append(index)
    automaton = ahocorasick.Automaton()
    for anchor, indices in indices_by_anchor.items():
        automaton.add_word(anchor, (len(anchor), indices))
    automaton.make_automaton()
    return automaton
