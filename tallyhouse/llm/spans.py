"""Text spans with code point offsets, and Spark SQL helpers to annotate, redact and report on them."""

from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import configure_arrow_batch_size

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


class Span(NamedTuple):
    """A match covering ``[start, end)``. ``by_rule`` is true if a regex rule matched the unmodified text."""

    kind: str
    start: int
    end: int
    by_rule: bool


# Returns the spans for each text in a batch. The batch must not contain nulls.
SpanFinder = Callable[[pa.Array], Iterable[list[Span]]]


def combine_spans(
    rule_spans: Iterable[Span], extra_spans: Iterable[Span], kinds: Sequence[str]
) -> list[Span]:
    """Return all rule spans plus the extra spans not contained in one, sorted by start and then ``kinds`` order."""
    spans = sorted(rule_spans, key=lambda span: span.start)
    starts = [span.start for span in spans]
    max_ends = [0, *accumulate((span.end for span in spans), max)]
    spans += [
        span
        for span in extra_spans
        if span.end > max_ends[bisect_right(starts, span.start)]
    ]
    return sorted(
        spans, key=lambda span: (span.start, kinds.index(span.kind), span.end)
    )


def with_spans(documents: DataFrame, finder: SpanFinder) -> DataFrame:
    """Add or replace ``spans`` by running ``finder`` on each full ``text``, treating null as empty. No shuffle."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, by_rule: boolean>>")
    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(list(finder(texts.fill_null(""))), pa.list_(_SPAN_TYPE))

    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("spans", scan_batch("text"))


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Spans must be sorted; overlapping spans merge under the first one's kind."""
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def with_redacted_text(documents: DataFrame, finder: SpanFinder) -> DataFrame:
    """Redact the spans that ``finder`` detects in the ``text`` column, preserving nulls. No shuffle."""

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, finder(texts.fill_null("")))
        redacted = [
            redact(text.as_py(), spans) if spans else None
            for text, spans in texts_with_spans
        ]
        return pc.coalesce(pa.array(redacted, texts.type), texts)

    configure_arrow_batch_size(documents.sparkSession)
    return documents.withColumn("text", redact_batch("text"))


def build_span_report(scanned: DataFrame, kinds: Sequence[str]) -> DataFrame:
    """Return each document's rule span counts by kind, a SHA-256 of its rule span list, and its full span list."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_rule_spans(kind: str) -> Column:
        return (
            F.size(F.filter(rule_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    rule_spans = F.filter("spans", lambda span: span.by_rule)
    digest = F.sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return scanned.select(
        "doc_id",
        *map(count_rule_spans, kinds),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )
