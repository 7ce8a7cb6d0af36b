"""Cluster suppliers into markets using k-means on the mix of segments they sell.

Segment codes have two digits, so a supplier's feature vector has at most 100 dimensions regardless of its line count.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.codes import ancestor_code
from tallyhouse.operators.votes import winner
from tallyhouse.sources.scratch import checkpoint, checkpoint_and_measure

NUM_MARKETS = 8
_SEED = 1


def _build_supplier_profiles(lines: DataFrame) -> DataFrame:
    """Return each supplier's line count, most frequent segment and share of lines in every observed segment."""
    segment = ancestor_code(F.col("unspsc_code"), "segment").alias("segment")
    counts = (
        lines.groupBy("supplier_code", segment)
        .agg(F.count("*").alias("votes"))
        .dropna()
    )
    counts, metrics = checkpoint_and_measure(
        counts, segments=F.array_join(F.collect_set("segment"), " ")
    )
    segments = F.lit(sorted(metrics["segments"].split())).cast("array<string>")
    suppliers = counts.groupBy("supplier_code").agg(
        F.sum("votes").alias("line_count"),
        winner("segment").alias("main_segment"),
        F.map_from_entries(F.collect_list(F.struct("segment", "votes"))).alias("sold"),
    )
    shares = F.transform(
        segments,
        lambda code: F.coalesce(F.col("sold")[code], F.lit(0)) / F.col("line_count"),
    )
    return checkpoint(suppliers.withColumn("shares", shares).drop("sold"))


def cluster_suppliers(lines: DataFrame, num_markets: int = NUM_MARKETS) -> DataFrame:
    """Assign each supplier to a market and compute its Euclidean distance from that market's centroid."""
    profiles = _build_supplier_profiles(lines).withColumn(
        "features", array_to_vector(F.col("shares"))
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    else:
        clustered = (
            KMeans(k=num_markets, seed=_SEED, predictionCol="cluster_id")
            .fit(profiles)
            .transform(profiles)
        )
    # Recompute the centroids: the model's are one assignment step behind unless it has fully converged.
    centroids = clustered.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    squared_diffs = F.zip_with(
        "shares", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "cluster_id").select(
        "supplier_code",
        "line_count",
        "main_segment",
        "cluster_id",
        distance.alias("centre_distance"),
    )
