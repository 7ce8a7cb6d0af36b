"""Select documents that pass word-level heuristics and resemble trusted text more than the raw corpus.

The score is the log-likelihood ratio of two multinomials over hashed unigrams and bigrams (Xie et al., 2023),
normalized by the n-gram count and compared with a fixed threshold. Uses only Spark SQL; scoring requires no shuffle.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import WHITE_SPACE, WORD
from tallyhouse.operators.bloom import sparse_lookup

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = "[#*$%&|<>]+"


def ngram_tokens(text: Column) -> Column:
    """Tokenize on spaces and control characters, treating runs of ASCII punctuation as separate tokens.

    This exposes punctuation noise regardless of the adjacent word. Splitting is several times faster than matching
    every token.
    """
    spaced_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"(\p{Punct}+)|[\x00-\x1F]", " $1 "
    )
    return F.array_remove(F.split(spaced_text, " "), "")


def _next_tokens(tokens: Column) -> Column:
    """Shift the tokens left by one. When zipped with the original array, the last token is paired with null."""
    return F.slice(tokens, 2, F.size(tokens))


def _ngram_buckets(token: Column, next_token: Column, buckets: int) -> list[Column]:
    """Return the hash buckets of the unigram and bigram starting at ``token``."""
    return [
        F.pmod(ngram_hash, F.lit(buckets))
        for ngram_hash in (F.hash(token), F.hash(F.lit(2), token, next_token))
    ]


def _count_ngrams_by_bucket(
    documents: DataFrame, buckets: int, is_trusted: Column
) -> list[Row]:
    """Collect n-gram counts per ``bucket``: ``total`` for all rows and ``trusted`` for rows matching ``is_trusted``.

    Partial aggregation limits each task's output to ``buckets`` pairs of counts, regardless of word frequency.
    """
    tokens_df = documents.select(
        is_trusted.alias("trusted"), ngram_tokens(F.col("text")).alias("tokens")
    )
    token_pair = F.inline(F.arrays_zip("tokens", _next_tokens(F.col("tokens")))).alias(
        "token", "next"
    )
    bucket = F.explode(
        F.array(*_ngram_buckets(F.col("token"), F.col("next"), buckets))
    ).alias("bucket")
    hashed_df = tokens_df.select("trusted", token_pair).select("trusted", bucket)
    return (
        hashed_df.groupBy("bucket")
        .agg(F.count_if("trusted").alias("trusted"), F.count("*").alias("total"))
        .collect()
    )


def _compute_log_ratios(
    target_counts: dict[int, int],
    raw_counts: dict[int, int],
    buckets: int,
    smoothing: float,
) -> list[float]:
    if not any(raw_counts.values()):
        return [0.0] * buckets
    scale = sum(target_counts.values()) / sum(raw_counts.values())
    return [
        math.log(
            (target_counts.get(i, 0) + smoothing)
            / (scale * raw_counts.get(i, 0) + smoothing)
        )
        for i in range(buckets)
    ]


def fit_log_ratios(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    buckets: int = 1 << 14,
    smoothing: float = 2.0,
) -> list[float]:
    """Compute the log ratio of each bucket's probability in ``trusted_df`` to its probability in ``corpus_df``.

    ``smoothing`` is added to each trusted count, and the corpus is mixed with the uniform distribution in the same
    proportion, so a small trusted set does not penalize rare words. If either input is empty, all ratios are 0.
    """
    labeled_df = trusted_df.select("text", F.lit(True).alias("trusted")).union(
        corpus_df.select("text", F.lit(False))
    )
    counts = _count_ngrams_by_bucket(labeled_df, buckets, F.col("trusted"))
    raw_counts = {row.bucket: row.total - row.trusted for row in counts}
    return _compute_log_ratios(
        {row.bucket: row.trusted for row in counts}, raw_counts, buckets, smoothing
    )


def fit_log_ratios_by_id(
    trusted_ids_df: DataFrame,
    corpus_df: DataFrame,
    buckets: int = 1 << 14,
    smoothing: float = 2.0,
) -> list[float]:
    """Like :func:`fit_log_ratios`, but treat corpus rows whose ``doc_id`` is in ``trusted_ids_df`` as the trusted set.

    Each text is tokenized once for both counts. Duplicate, null and unmatched ids have no effect. Texts are shuffled
    only if there are too many ids to broadcast; see :func:`~tallyhouse.operators.bloom.sparse_lookup`.
    """
    lookup_df = (
        trusted_ids_df.select("doc_id").distinct().withColumn("trusted", F.lit(True))
    )
    labeled_df = sparse_lookup(
        corpus_df.select("doc_id", "text"), lookup_df, ["doc_id"], None, "left"
    )
    counts = _count_ngrams_by_bucket(labeled_df, buckets, F.col("trusted").isNotNull())
    raw_counts = {row.bucket: row.total for row in counts}
    return _compute_log_ratios(
        {row.bucket: row.trusted for row in counts}, raw_counts, buckets, smoothing
    )


def _mean_log_ratio(tokens: Column, log_ratios: Sequence[float]) -> Column:
    # The JSON literal is parsed once during plan optimization; a list literal would create one expression per bucket.
    lookup_table = F.from_json(
        F.lit(json.dumps([round(ratio, 4) for ratio in log_ratios])), "array<double>"
    )

    def score_ngrams(token: Column, next_token: Column) -> Column:
        unigram, bigram = _ngram_buckets(token, next_token, len(log_ratios))
        return lookup_table[unigram] + lookup_table[bigram]

    total = F.aggregate(
        F.zip_with(tokens, _next_tokens(tokens), score_ngrams),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return total / F.greatest(2 * F.size(tokens), F.lit(1))


def _split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Literal replacement and splitting take a third of the time of a regex."""
    for separator in WHITE_SPACE.decode().replace(" ", ""):
        text = F.replace(text, F.lit(separator), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _trigram_keys(words: Column) -> Column:
    """Return sorted trigram keys, each with the hash in the high 32 bits and the position in the low 32 bits."""

    def encode_key(word: Column, position: Column) -> Column:
        return F.shiftleft(
            F.hash(word, words[position + 1], words[position + 2]).cast("long"), 32
        ).bitwiseOR(position)

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), encode_key
        )
    )


def _find_duplicate_trigram_candidates(words: Column, keys: Column) -> Column:
    """Return trigrams with a non-unique hash, along with their positions, sorted so that duplicates are adjacent.

    Sorting by words is slow, so most trigrams are first filtered out by hash. Hash collisions are harmless because the
    final comparison uses the words.
    """

    def has_duplicate_hash(key: Column, index: Column) -> Column:
        matches_prev, matches_next = (
            F.shiftright(key.bitwiseXOR(F.get(keys, index + step)), 32) == 0
            for step in (-1, 1)
        )
        return matches_prev | matches_next

    def get_trigram(key: Column) -> Column:
        position = key.bitwiseAND((1 << 32) - 1).cast("int")
        return F.struct(
            F.struct(*(words[position + offset] for offset in range(3))).alias("words"),
            position.alias("place"),
        )

    return F.sort_array(F.transform(F.filter(keys, has_duplicate_hash), get_trigram))


def _count_words_in_repeats(trigrams: Column) -> Column:
    def get_word_positions(index: Column) -> Column:
        return F.array(
            *(
                trigrams[i]["place"] + offset
                for i in (index - 1, index)
                for offset in range(3)
            )
        )

    duplicate_indices = F.filter(
        F.sequence(F.lit(1), F.size(trigrams) - 1),
        lambda index: trigrams[index]["words"] == trigrams[index - 1]["words"],
    )
    return F.when(
        F.size(trigrams) > 1,
        F.size(
            F.array_distinct(
                F.flatten(F.transform(duplicate_indices, get_word_positions))
            )
        ),
    ).otherwise(0)


def apply_quality_rules(
    documents: DataFrame, log_ratios: Sequence[float], threshold: float = -0.2
) -> DataFrame:
    """Add or replace quality metrics and pass/fail flags, evaluating each row's full ``text`` independently.

    ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and ``#*$%&|<>``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words covered by repeated
    trigrams. ``base_failed`` flags documents that are too short or too repetitive. A document is ``kept`` if it passes
    those checks and its ``log_ratio`` is at least ``threshold``. A null text has no words and a log ratio of 0.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    symbol_count = F.octet_length(text) - F.octet_length(
        F.regexp_replace(text, _SYMBOLS, "")
    )
    tokenized_df = documents.select(
        F.struct("*").alias("row"), F.coalesce(text, F.lit("")).alias("text")
    ).select(
        "row",
        _split_words(text).alias("words"),
        ngram_tokens(text).alias("tokens"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        symbol_count.alias("symbols"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.col("symbols"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
    }
    metrics = [count.cast("long").alias(name) for name, count in counts.items()]
    log_ratio = _mean_log_ratio(F.col("tokens"), log_ratios).alias("log_ratio")
    keyed_df = tokenized_df.withColumn("keys", _trigram_keys(words))
    # The generator blocks predicate pushdown of downstream filters on the flags, which would otherwise split the text
    # again for every reference to its words.
    metrics_df = keyed_df.withColumn(
        "windows", _find_duplicate_trigram_candidates(words, F.col("keys"))
    ).select("row", F.inline(F.array(F.struct(*metrics, log_ratio))))
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    flags = {
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("log_ratio") >= threshold),
    }
    passthrough_columns = documents.drop(*counts, *flags, "log_ratio").columns
    return metrics_df.withColumns(flags).select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        *counts,
        *flags,
        "log_ratio"
    )
