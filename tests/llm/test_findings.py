"""Tests for secret and PII detection. All credentials, addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.llm.deobfuscation import TRANSDUCERS, deobfuscate
from tallyhouse.llm.jobs import personal_data_findings, secret_findings
from tallyhouse.llm.personal_data import (
    find_personal_data,
    personal_spans,
    redact_personal_data,
)
from tallyhouse.llm.secret_scan import (
    find_secrets,
    fit_scanner,
    generate_labelled_tokens,
    redact_secrets,
    find_rule_spans,
)
from tallyhouse.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents, read
from tests.support import rows


def extract_digits(match):
    return [int(character) for character in match[0] if character in digits]


def passes_luhn(number):
    return (
        sum(number[::-2])
        + sum(sum(map(int, str(2 * digit))) for digit in number[-2::-2])
    ) % 10 == 0


SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 24),
}
PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match[0].split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}

OBFUSCATED_PII = [
    ("email", "ada [at] example [dot] org"),
    ("email", "ada(AT)example.org"),
    ("email", "ada dot byron at mail dot example dot org"),
    ("email", "ada dot byron@example.org"),
    ("email", "аdа＠exа\u200bmple．org"),
    ("email", "ﬁona_at_example_dot_org"),
    ("ip", "192[.]0[.]2[.]7"),
    ("ip", "one nine two dot zero dot two dot seven"),
    ("card", "four one one one 1111 1111 one-one-one-one"),
    ("card", "４１１１ １１１１ ١١١١ 1111"),
    ("phone", "plus one two zero two, five five five zero one four three"),
    ("phone", "plus trois trois un deux trois quatre cinq six sept huit un"),
    ("phone", "+49 FÜNF fünf fünf 0100 123"),
]


def brute_force(rules, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match)
    ]
    return sorted(spans, key=lambda span: span[1])


def text_strategy(*fragments):
    return st.lists(st.sampled_from(fragments), max_size=25).map("".join)


def find_pii_spans(text):
    return next(personal_spans(pa.array([text])))


@pytest.fixture(scope="module")
def scanner(spark, sample_dir):
    return fit_scanner(
        generate_labelled_tokens(read_table(spark, sample_dir, "documents"))
    )


@settings(max_examples=500)
@given(
    text_strategy(
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "abc",
        "AKIA",
        "0123456789ab",
        "0123456789AB",
    )
)
def test_secret_rules_match_reference_implementation(text):
    assert sorted(span[:3] for span in find_rule_spans(text)) == sorted(
        brute_force(SECRET_RULES, text)
    )


@settings(max_examples=1000)
@given(
    text_strategy(
        *"a_@.0 -(",
        "b@c.d",
        "1.2",
        ".255",
        ".0256",
        "000000",
        "4111 1111",
        "+1",
        " at ",
    )
)
def test_pii_rules_match_reference_implementation(text):
    assert [span[:3] for span in find_pii_spans(text) if span.by_rule] == brute_force(
        PII_RULES, text
    )


@settings(max_examples=500)
@given(
    text_strategy(
        *"x _-1ﬁ\u200bо",
        "at",
        " at ",
        " Dot ",
        "[at]",
        "(.)",
        "one",
        "un",
        "Zéro",
        "plus",
    )
)
def test_deobfuscation_matches_unfiltered_transducers_and_maps_source_offsets(text):
    result, expected = next(deobfuscate(pa.array([text]))), text
    for transducer in TRANSDUCERS:
        expected = transducer.rewrite(expected).text
    assert result.text == expected
    assert [
        result.source_span(*match.span()) for match in re.finditer("x", expected)
    ] == [match.span() for match in re.finditer("x", text)]


@pytest.mark.parametrize("kind, disguise", OBFUSCATED_PII)
def test_obfuscated_pii_span_matches_source_offsets(kind, disguise):
    prefix = "ﬂy \U0001f600 two three\u200b; write to: "
    obfuscated_spans = [
        span[:3]
        for span in find_pii_spans(f"{prefix}{disguise}; thanks")
        if not span.by_rule
    ]
    assert obfuscated_spans == [(kind, len(prefix), len(prefix + disguise))]


def test_prose_is_not_flagged_as_pii():
    assert not find_pii_spans(
        "We met at noon. One or two looked at example.org, at 3.5 points, a dot on the map, un ami."
    )


@pytest.mark.parametrize(
    "alphabet",
    [ascii_letters + digits + "+/", ascii_uppercase + digits, ascii_lowercase + digits],
)
def test_random_keys_are_detected(scanner, alphabet):
    rng = random.Random(0)
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 48))) for _ in range(300)]
    assert (
        sum(
            scanner.spans(f"use {key}.") == [("random", 4, 4 + len(key), False)]
            for key in keys
        )
        >= 291
    )


def test_identifiers_are_not_flagged_as_secrets(scanner):
    names = """getElementsByClassName MAXIMUM_RECONNECT_ATTEMPTS internationalization /usr/local/share/fonts
        quarterly-report-2019-final ThreadPoolTaskScheduler2 sha256_of_the_payload
        -------------------- aaaaaaaaaaaaaaaaa"""
    assert [names[span.start : span.end] for span in scanner.spans(names)] == []


def test_training_labels_determine_which_tokens_are_flagged_as_random(spark):
    samples = [
        ("abcdefabcdefabcdef", True),
        ("X7kP2mR9vL4nT8wY3c", False),
        (None, True),
        ("ü", True),
        ("a", None),
    ] * 50
    df = spark.createDataFrame(samples, "token string, is_random boolean")
    text = "X7kP2mR9vL4nT8wY3c cdefabcdefabcdef"
    assert fit_scanner(df).spans(text) == [
        ("random", 19, 35, False)
    ] and not fit_scanner(df.limit(0)).spans(text)


def test_redaction_replaces_only_detected_spans_in_edge_case_rows(spark, scanner):
    long_prefix = "1" * 200_000 + " " + "a" * 200_000 + " "
    sensitive = (
        f'é token = "{"0a1b" * 8}", X7kP2mR9vL4nT8wY3cQ6hJ1z, ada [at] example.org'
    )
    df = documents(
        spark, [*EDGE_CASE_TEXTS[:-1], sensitive, long_prefix + "192.0.2.7"]
    ).withColumn("spans", F.lit("old"))
    redacted = redact_personal_data(redact_secrets(df.union(df), scanner))
    expected = [
        *EDGE_CASE_TEXTS[:-1],
        'é [ASSIGN]", [RANDOM], [EMAIL]',
        "[HEX] [HEX] [IP]",
    ]
    assert [row.text for row in redacted.collect()] == expected * 2
    results = find_secrets(df, scanner), find_personal_data(df)
    counts = [[len(row.spans) for row in result.collect()] for result in results]
    assert counts == [[0] * 7 + [3, 2], [0] * 7 + [1, 1]]


@pytest.mark.parametrize(
    "job, rules", [(secret_findings, SECRET_RULES), (personal_data_findings, PII_RULES)]
)
def test_jobs_report_rule_spans_without_false_positives(spark, sample_dir, job, rules):
    expected = []
    for row in read(sample_dir, "documents"):
        spans = brute_force(rules, row["text"])
        serialised = ",".join(":".join(map(str, span)) for span in spans)
        kinds = [span[0] for span in spans]
        expected.append(
            (
                row["doc_id"],
                *map(kinds.count, rules),
                sha256(serialised.encode()).hexdigest(),
                serialised,
            )
        )
    assert rows(job(spark, sample_dir)) == sorted(expected)
