"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the data
directory. All stages but the last preserve the input columns. Each result is materialized as Parquet in the shared
directory and read back by the next stage, so losing an executor recomputes at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.mixing import mix_sources, prose_weight, repeat_rows, word_count
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.packing import place_pieces
from tallyhouse.llm.secret_scan import (
    fit_scanner,
    generate_labelled_tokens,
    redact_secrets,
)
from tallyhouse.llm.tables import read_labels, read_table
from tallyhouse.llm.tokens import get_default_tokenizer_path, tokenize_into_pieces
from tallyhouse.llm.toxicity import drop_toxic
from tallyhouse.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents at or above their language's toxicity threshold. Null text is scored as an empty string."""
    return drop_toxic(docs, read_labels(spark, sf_dir, "toxic"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents on five-word shingles with a similarity threshold of 0.8.

    The lowest id in each group is kept, as are all documents with no words.
    """
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    return redact_secrets(docs, fit_scanner(generate_labelled_tokens(docs))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times to match the source mix. Source weights cycle through 1, 2 and 3."""
    text = F.col("row.text")
    rows = docs.select("doc_id", "source", F.struct("*").alias("row"))
    return repeat_rows(mix_sources(rows, word_count(text), prose_weight(text))).select(
        "row.*"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including repeats, into chunks and assign their positions in 2,048-token sequences."""
    return place_pieces(tokenize_into_pieces(docs, get_default_tokenizer_path()))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", remove_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
