"""Job entry points that run each corpus operator with production parameters on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.chat import render_perspectives
from tallyhouse.llm.lattice import LatticeHash
from tallyhouse.llm.line_quality import fit_line_model, score_quality
from tallyhouse.llm.mixing import mix_sources, prose_weight, word_count
from tallyhouse.llm.near_duplicates import group_near_duplicates
from tallyhouse.llm.packing import place_pieces
from tallyhouse.llm.personal_data import PII_KINDS, find_personal_data
from tallyhouse.llm.quality_rules import fit_log_ratios_by_id, apply_quality_rules
from tallyhouse.llm.secret_scan import (
    RULE_KINDS,
    find_secrets,
    fit_scanner,
    generate_labelled_tokens,
)
from tallyhouse.llm.shingles import MinHash
from tallyhouse.llm.similar_vectors import group_similar_vectors
from tallyhouse.llm.spans import build_span_report
from tallyhouse.llm.tables import read_labels, read_table
from tallyhouse.llm.tokens import get_default_tokenizer_path, tokenize_into_pieces
from tallyhouse.llm.toxicity import classify_toxicity
from tallyhouse.sources.scratch import checkpoint


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a line-level model, holding out a fifth of the labelled documents from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(5) == 0
    model = fit_line_model(
        documents, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    counts = F.size("good_lines").alias("n_lines"), F.size(
        F.array_remove("good_lines", True)
    ).alias("n_bad_lines")
    return _select_predictions(score_quality(documents, model), held_out, 0.3, *counts)


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with that participant as the assistant, including loss spans."""
    return render_perspectives(read_table(spark, data_dir, "conversations"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with the same label and cosine similarity >= 0.93, and assign them to duplicate groups."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), LatticeHash(cosine=0.93)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed 2,048-token sequences, with a checksum instead of token IDs."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), get_default_tokenizer_path()
    )
    return place_pieces(
        pieces.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's word allocation in a mix capped at three epochs, with source weights cycling 1, 2, 3."""
    text = F.col("text")
    metrics = word_count(text).alias("size"), prose_weight(text).alias("quality")
    with_metrics = checkpoint(
        read_table(spark, data_dir, "documents").select("doc_id", "source", *metrics)
    )
    mixed = mix_sources(with_metrics, F.col("size"), F.col("quality"))
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "copies",
        "source",
        "quality",
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by linking pairs whose five-word shingles have a similarity >= 0.85."""
    return group_near_duplicates(
        read_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score toxicity and apply per-language thresholds, holding out a third of the labelled documents from training."""
    held_out = _assign_fold(3) == 1
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    scored = classify_toxicity(read_table(spark, data_dir, "documents"), labels)
    return _select_predictions(scored, held_out, 0.7, "threshold", "rejected")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document: credential pattern matches and random-looking tokens."""
    documents = read_table(spark, data_dir, "documents")
    return build_span_report(
        find_secrets(documents, fit_scanner(generate_labelled_tokens(documents))),
        RULE_KINDS,
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report plain or obfuscated PII in each document: email and IP addresses, card numbers and phone numbers."""
    return build_span_report(
        find_personal_data(read_table(spark, data_dir, "documents")), PII_KINDS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether it passes the rules and resembles documents labelled good."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = read_labels(spark, data_dir, "quality").filter("label = 1")
    return apply_quality_rules(
        documents, fit_log_ratios_by_id(positive_labels, documents)
    ).drop("text")
