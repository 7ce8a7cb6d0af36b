"""Entry points that fit and apply models. ``data_dir`` is a warehouse or a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.markets import cluster_suppliers
from tallyhouse.models.prices import predict_unit_prices
from tallyhouse.models.segments import predict_segments
from tallyhouse.plans.tables import Tables, read_staged_table


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's commodity segment from its item text. Most useful for lines without a valid code."""
    return predict_segments(read_staged_table(spark, data_dir, heavy=True))


def unit_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each line's unit price to detect overpricing that a global threshold would miss."""
    return predict_unit_prices(read_staged_table(spark, data_dir))


def supplier_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suppliers into at most eight markets based on the commodity segments they sell."""
    return cluster_suppliers(Tables.at(spark, data_dir).lines())
