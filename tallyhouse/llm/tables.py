"""Schemas and readers for the corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.inputs import input_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema. Extra columns in the files are ignored."""
    return spark.read.schema(SCHEMAS[name]).parquet(input_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one label column, ``quality`` or ``toxic``, as ``(doc_id, label)``."""
    return (
        read_table(spark, data_dir, "labels")
        .select("doc_id", label_col)
        .toDF("doc_id", "label")
    )
