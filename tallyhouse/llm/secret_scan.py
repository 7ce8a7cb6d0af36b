"""Detect credentials with three regex rules, plus two character-level Markov models for secrets with no fixed format.

One model is trained on random strings and the other on ordinary identifiers. A long token that is much more likely
under the first model than the second is reported as ``random``.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.spans import Span, combine_spans, with_redacted_text, with_spans
from tallyhouse.llm.training import sample_by_hash

RULE_KINDS = ("assign", "access", "hex")

# Patterns for assignments to credential-like names, AWS access key IDs, and long lowercase hex strings.
_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")
_MIN_VALUE_LENGTH = 6

# Valid token characters. The alphabet also includes a space, used as start-of-token padding.
_TOKEN_CLASS = "[A-Za-z0-9+/_-]"
_ALPHABET = " " + ascii_letters + digits + "+/_-"
_BYTE_TO_ALPHABET_INDEX = np.array([_ALPHABET.find(chr(byte)) for byte in range(128)])

# Smoothing weight of the next lower-order model, as a pseudo-count.
_BACKOFF = 40

# Words that are common in source code but may be missing from a prose corpus.
_CODE_WORDS = """
    abstract access account add address api application array async attribute auth base bean buffer build builder
    cache callback channel check child class client close code column command component config configuration
    connection content context controller count create current data database date debug default definition delete
    dialog directory display document download element enable encoding end entry error event exception execute export
    factory field file filter find first format frame function get global group handler hash header helper home html
    http id image import index info init input instance interface internal invalid item java json key label last
    layout length lib library limit line link list listener load local lock log main manager map max memory message
    method min mode model module name network new next node null number object offset open option output package page
    parameter parent parse path policy pool port position process project property provider proxy public query queue
    read reader record reference registry remove request resource response result retry return row run schema search
    security select server service session set settings share size socket source sql src start state static status
    storage stream string system table task template test text thread time timeout to type update url user usr util
    value version view width window with worker wrapper write xml
""".split()


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each regex rule. Assignment spans include the key name."""
    assignments = (
        match
        for match in _ASSIGNMENT.finditer(text)
        if len(match[2]) >= _MIN_VALUE_LENGTH
    )
    rule_matches = (
        assignments if ":" in text or "=" in text else (),
        _ACCESS_KEY.finditer(text),
        _HEX.finditer(text),
    )
    return [
        Span(kind, *match.span(), True)
        for kind, matches in zip(RULE_KINDS, rule_matches)
        for match in matches
    ]


@dataclass(frozen=True)
class SecretScanner:
    """Secret detector holding character trigram log-likelihood ratios (random vs. ordinary) and score thresholds."""

    log_ratios: np.ndarray
    min_length: int = 16
    min_distinct: int = 6
    min_evidence: float = 12.0
    min_evidence_per_char: float = 0.5

    def evidence(self, token: str) -> float:
        """Return the token's log-likelihood ratio."""
        codes = _BYTE_TO_ALPHABET_INDEX[np.frombuffer(f"  {token}".encode(), np.uint8)]
        return float(self.log_ratios[codes[:-2], codes[1:-1], codes[2:]].sum())

    def looks_random(self, token: str) -> bool:
        """Check whether the token scores as random. Numbers and separator lines fit neither model and are excluded."""
        threshold = max(self.min_evidence, self.min_evidence_per_char * len(token))
        return (
            not token.isdigit()
            and len(set(token)) >= self.min_distinct
            and self.evidence(token) >= threshold
        )

    def find(self, texts: pa.Array) -> Iterator[list[Span]]:
        """Yield the detected spans for each text."""
        return (self.spans(text.as_py()) for text in texts)

    def spans(self, text: str) -> list[Span]:
        """Return the rule spans, plus spans for random-looking tokens not contained in a rule span."""
        model_spans = (
            Span("random", *match.span(), False)
            for match in re.finditer(
                f"({_TOKEN_CLASS}{{{self.min_length},}})=?=?", text
            )
            if self.looks_random(match[1])
        )
        return combine_spans(
            find_rule_spans(text), model_spans, (*RULE_KINDS, "random")
        )


def _generate_random_strings(seed: Column) -> list[Column]:
    """Generate synthetic keys in common encodings from a hash of the seed."""
    hex_digest = F.sha2(seed, 384)
    base64 = F.base64(F.unhex(hex_digest))
    alnum = F.translate(base64, "+/", "")
    uuid = F.regexp_replace(hex_digest, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    keys = (
        base64,
        F.translate(base64, "+/", "-_"),
        alnum,
        F.upper(alnum),
        F.lower(alnum),
        F.upper(hex_digest),
        uuid,
    )
    return [F.substring(key, 1, 32) for key in keys]


def _generate_identifiers(words: Column, seed: Column) -> list[Column]:
    """Generate synthetic identifiers by joining the words in common naming conventions."""
    snake = F.array_join(words, "_")
    pascal = F.replace(F.initcap(F.array_join(words, " ")), F.lit(" "))
    numbered = F.concat(pascal, F.pmod(F.hash(seed), F.lit(130)).cast("string"))
    dated = F.concat_ws(
        "-", words, (1990 + F.pmod(F.hash(seed), F.lit(45))).cast("string")
    )
    return [
        snake,
        F.upper(snake),
        pascal,
        numbered,
        dated,
        F.array_join(words, "/"),
        F.array_join(words, ""),
    ]


def generate_labelled_tokens(
    documents: DataFrame, max_documents: int = 300, phrases_per_doc: int = 20
) -> DataFrame:
    """Generate ``(token, is_random)`` training samples from at most ``max_documents`` unlabelled documents.

    Negative samples are identifiers built from corpus words and common programming words.
    Positive samples are hashes of the same words in common key encodings.
    """
    sampled_ids = F.broadcast(sample_by_hash(documents.select("doc_id"), max_documents))
    texts = (
        documents.select("doc_id", "text")
        .join(sampled_ids, "doc_id", "left_semi")
        .distinct()
    )
    doc_words = F.array_distinct(
        F.regexp_extract_all(
            F.lower("text"), F.lit("(?<![a-z0-9])[a-z]{2,24}(?![a-z0-9])"), 0
        )
    )
    code_words = F.split(F.lit(" ".join(_CODE_WORDS)), " ")

    def sample_words(words: Column, phrase_id: Column) -> Column:
        indices = (
            F.pmod(F.hash("doc_id", phrase_id, F.lit(i)), F.size(words))
            for i in range(3)
        )
        return F.array(*(words[i] for i in indices))

    def build_phrase(phrase_id: Column) -> Column:
        from_doc = (phrase_id % 2 == 0) & (F.size("own") > 0)
        return F.when(from_doc, sample_words(F.col("own"), phrase_id)).otherwise(
            sample_words(code_words, phrase_id)
        )

    phrase_array = F.transform(
        F.sequence(F.lit(1), F.lit(phrases_per_doc)), build_phrase
    )
    phrases = texts.select("doc_id", doc_words.alias("own")).select(
        F.explode(phrase_array).alias("words")
    )
    seed = F.array_join("words", " ")
    keys = F.array(*_generate_random_strings(seed))
    identifiers = F.array(*_generate_identifiers(F.col("words"), seed))
    by_label = F.explode(
        F.create_map(F.lit(True), keys, F.lit(False), identifiers)
    ).alias("is_random", "tokens")
    return phrases.select(by_label).select(
        F.explode("tokens").alias("token"), "is_random"
    )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Compute conditional trigram log probabilities, backing off to bigram, unigram and uniform distributions."""
    probabilities = np.full(len(_ALPHABET), 1 / len(_ALPHABET))
    for ngram_counts in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        probabilities = (ngram_counts + _BACKOFF * probabilities) / (
            ngram_counts.sum(axis=-1, keepdims=True) + _BACKOFF
        )
    return np.log(probabilities)


def fit_scanner(samples: DataFrame) -> SecretScanner:
    """Train both models on all ``(token, is_random)`` rows.

    Trigrams are counted in Spark, so at most 2 * 67**3 counts are collected to the driver. Rows with nulls and tokens
    with characters other than letters, digits and ``+/_-`` are ignored. With no samples, the two models are identical
    and only the regex rules produce matches.
    """
    valid = samples.filter(
        F.col("token").rlike(rf"\A{_TOKEN_CLASS}+\z") & F.col("is_random").isNotNull()
    )
    trigrams = F.regexp_extract_all(
        F.concat(F.lit("  "), "token"), F.lit("(?=(...))"), 1
    )
    counts_df = (
        valid.select("is_random", F.explode(trigrams).alias("trigram"))
        .groupBy("is_random", "trigram")
        .count()
    )
    counts = np.zeros((2, *[len(_ALPHABET)] * 3))
    table = counts_df.toArrow()
    codes = _BYTE_TO_ALPHABET_INDEX[
        np.frombuffer("".join(table["trigram"].to_pylist()).encode(), np.uint8)
    ].reshape(-1, 3)
    counts[table["is_random"].to_numpy().astype(int), *codes.T] = table[
        "count"
    ].to_numpy()
    return SecretScanner(
        (_log_probabilities(counts[1]) - _log_probabilities(counts[0])).astype(
            np.float32
        )
    )


def find_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add or replace the ``spans`` column, preserving duplicate rows. Null and empty texts have no spans."""
    return with_spans(documents, scanner.find)


def redact_secrets(documents: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Replace secrets in ``text`` with placeholders such as ``[HEX]``. All rows are kept and null texts stay null."""
    return with_redacted_text(documents, scanner.find)
