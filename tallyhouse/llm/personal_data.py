"""Detect plain and obfuscated PII: email addresses, IP addresses, card numbers and phone numbers.

The same detectors run on both the original and the deobfuscated text. Matches in the deobfuscated text are mapped
back to character offsets in the original so that they can be redacted there.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from tallyhouse.llm.deobfuscation import DeobfuscatedText, deobfuscate
from tallyhouse.llm.spans import Span, combine_spans, with_redacted_text, with_spans


def _extract_digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def _is_ip(found: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in found.split(".")
    )


def _is_card(found: str) -> bool:
    digits = _extract_digits(found)
    luhn_terms = (
        sum(divmod(int(digit) << (index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 12 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Maps each PII kind to its pattern and validator. The lookbehinds are purely an optimization: they avoid rescanning a
# long run of letters or digits from every position.
_DETECTORS = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}
PII_KINDS = tuple(_DETECTORS)

_TOP_LEVEL_DOMAIN = re.compile(r"\.[A-Za-z]{2,24}\Z")


def _detect_pii(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield the valid leftmost non-overlapping matches of each kind. Substrings of invalid matches are not retried."""
    has_digit = any(digit in text for digit in "0123456789")
    for kind, (pattern, is_valid) in _DETECTORS.items():
        if "@" in text if kind == "email" else has_digit:
            yield from (
                (kind, match) for match in pattern.finditer(text) if is_valid(match[0])
            )


def _find_pii_spans(plain: DeobfuscatedText) -> list[Span]:
    obfuscated_spans = (
        Span(kind, *plain.source_span(*match.span()), False)
        for kind, match in (_detect_pii(plain.text) if plain.steps else ())
        if kind != "email" or _TOP_LEVEL_DOMAIN.search(match[0])
    )
    return combine_spans(
        (Span(kind, *match.span(), True) for kind, match in _detect_pii(plain.source)),
        obfuscated_spans,
        PII_KINDS,
    )


def personal_spans(texts: pa.Array) -> Iterator[list[Span]]:
    """Return each text's PII spans: all plain matches, plus obfuscated matches not contained in a plain match."""
    return map(_find_pii_spans, deobfuscate(texts))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add or replace the PII ``spans`` on every row, including duplicates. Null and empty texts have no spans."""
    return with_spans(documents, personal_spans)


def redact_personal_data(documents: DataFrame) -> DataFrame:
    """Replace PII in each row's ``text`` with placeholders such as ``[EMAIL]``. Nulls are preserved."""
    return with_redacted_text(documents, personal_spans)
