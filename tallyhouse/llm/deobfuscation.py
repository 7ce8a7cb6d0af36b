"""Transducers that deobfuscate addresses and numbers while tracking character offsets into the source text."""

from __future__ import annotations

import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Maps Cyrillic and Greek letters, dashes and full stops to their ASCII lookalikes.
_HOMOGLYPH_MAP = {
    **dict(zip("аеіјорсѕухԁһӏԛԝ", "aeijopcsyxdhlqw")),
    **dict(zip("АВЕІЈКМНОРСЅТУХ", "ABEIJKMHOPCSTYX")),
    **dict(zip("αικνορυ", "aikvopu")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("‐‑‒–−。", "-----.")),
}

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME = rf"(?:{'|'.join(_DIGITS)})\b"

_AT = "(?:at|arroba|arobase)"
_DOT = "(?:dot|punkt|punto|point)"


def _bracketed_pattern(word: str) -> str:
    return rf" ?[(\[{{<] ?{word} ?[)\]}}>] ?"


_OBFUSCATED_DOT = rf"(?:{_bracketed_pattern(f'(?:{_DOT}|[.])')}| {_DOT} |_{_DOT}_)"


class Edit(NamedTuple):
    """An output span and the source span that it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class RewriteResult(NamedTuple):
    """A transducer's output text and the ordered edits that produced it."""

    text: str
    edits: list[Edit]

    def _origin(self, offset: int) -> tuple[int, int]:
        next_index = bisect_right(self.edits, offset, key=lambda edit: edit.start)
        edit = self.edits[next_index - 1] if next_index else Edit(0, 0, 0, 0)
        if offset < edit.end:
            return edit.source_start, edit.source_end
        return (
            offset - edit.end + edit.source_end,
            offset - edit.end + edit.source_end + 1,
        )

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the smallest source span that produced the given output span."""
        return self._origin(start)[0], self._origin(end - 1)[1]


class Transducer(NamedTuple):
    """A rewrite rule that replaces each match of ``pattern`` with ``replace(match)``.

    ``cue`` is a looser prefilter regex that Arrow evaluates 50x faster. It matches every text the rule would change.
    """

    pattern: regex.Pattern
    replace: Callable[[regex.Match], str]
    cue: str

    def rewrite(self, text: str) -> RewriteResult:
        """Apply all replacements and record them."""
        edits = []

        def replace_and_record(match: regex.Match) -> str:
            replacement = self.replace(match)
            if replacement != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return RewriteResult(self.pattern.sub(replace_and_record, text), edits)


def _normalize_character(match: regex.Match) -> str:
    character = match[0]
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(int(character))
    normalized = _HOMOGLYPH_MAP.get(character) or unicodedata.normalize(
        "NFKC", character
    )
    return normalized if normalized.isascii() else character


# Accented Latin letters are ordinary text. Any other non-ASCII character may be invisible or an ASCII homoglyph.
_HOMOGLYPH_CANDIDATE_PATTERN = r"[^\x00-\x7FÀ-ſ]"
HOMOGLYPHS = Transducer(
    regex.compile(_HOMOGLYPH_CANDIDATE_PATTERN),
    _normalize_character,
    cue=_HOMOGLYPH_CANDIDATE_PATTERN,
)

# Separators between spelled-out digits are removed. The French "un" only counts next to another spelled-out digit.
SPELLED_DIGITS = Transducer(
    regex.compile(
        rf"(?i)\b(?:(?!(?<!\b{_DIGIT_NAME}[ -])un\b(?![ -]{_DIGIT_NAME}))({_DIGIT_NAME})(?:,?[ -](?={_DIGIT_NAME}))?"
        rf"|plus ?(?=[0-9]|{_DIGIT_NAME}))"
    ),
    lambda match: _DIGITS.get(match[1].lower(), match[0]) if match[1] else "+",
    cue=rf"\b(?:{'|'.join(name for name in _DIGITS if name != 'un')}|un[ -]un)\b|plus",
)

# A bare "at" is common in prose, so it only matches before a domain whose dot is also obfuscated.
AT_SIGNS = Transducer(
    regex.compile(
        rf"(?i){_bracketed_pattern(f'(?:{_AT}|@)')}| @ |_{_AT}_| {_AT} (?=[a-z0-9-]{{1,63}}+{_OBFUSCATED_DOT})"
    ),
    lambda match: "@",
    cue=f"@|{_bracketed_pattern(_AT)}|_{_AT}_|{_OBFUSCATED_DOT}",
)

DOTS = Transducer(
    regex.compile(f"(?i){_OBFUSCATED_DOT}"), lambda match: ".", cue=_OBFUSCATED_DOT
)

TRANSDUCERS = (HOMOGLYPHS, SPELLED_DIGITS, AT_SIGNS, DOTS)


class DeobfuscatedText(NamedTuple):
    """The source text, its deobfuscated form and the rewrite steps that changed it."""

    source: str
    text: str
    steps: list[RewriteResult]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its code point range in the source text."""
        for step in reversed(self.steps):
            start, end = step.source_span(start, end)
        return start, end


def deobfuscate(texts: pa.Array) -> Iterator[DeobfuscatedText]:
    """Apply all transducers, in order, to each text."""
    cue_masks = (
        pc.match_substring_regex(texts, transducer.cue, ignore_case=True).to_pylist()
        for transducer in TRANSDUCERS
    )
    for scalar, *cue_matches in zip(texts, *cue_masks):
        source = text = scalar.as_py()
        steps = []
        for transducer, may_change in zip(TRANSDUCERS, cue_matches):
            if (may_change or steps) and (step := transducer.rewrite(text)).edits:
                steps.append(step)
                text = step.text
        yield DeobfuscatedText(source, text, steps)
