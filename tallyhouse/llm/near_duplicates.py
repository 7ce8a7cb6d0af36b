"""Cluster near-duplicates using MinHash LSH banding, signature verification and connected components.

1. Compute each document's signature and shingle set fingerprint in one pass, and deduplicate identical sets.
2. Assign documents with a matching signature band to the same bucket.
3. Compare each document with the lowest-id document in each of its buckets. This costs one comparison per member and
   connects even very large clusters of true near-duplicates.
4. In buckets that still contain multiple components, compare each document outside the largest component with all
   other members. Bucket sizes are not capped, so no edges are missed.

Comparisons run in tiles of bounded size, each returning only the edges needed to connect its documents. The large-star
and small-star steps in :mod:`tallyhouse.operators.components` compute the components from these edges.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import WORD, iter_text_slices
from tallyhouse.llm.batches import configure_arrow_batch_size
from tallyhouse.llm.shingles import MinHash
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import skew_aware_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint, materialize

# Buckets are split into blocks of roughly this many shingles. Each document adds a fixed overhead of ``_TEXT_LOAD``.
MAX_BLOCK_LOAD = 500_000
_TEXT_LOAD = 1_000

# Star tile blocks are smaller by this factor, since only the bucket's lowest-id document is replicated to each one.
_STAR_DIVISOR = 8


def _compute_signatures(documents: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(doc_id, n_shingles, fingerprint, signature)`` for every row."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_counts = []
            fingerprints = []
            signatures = []
            for texts in iter_text_slices(batch["text"]):
                shingle_sets = minhash.shingle_sets(texts)
                shingle_counts += map(len, shingle_sets)
                fingerprints += (
                    blake2b(shingles, digest_size=16).digest()
                    for shingles in shingle_sets
                )
                signatures += (
                    row.tobytes() for row in minhash.signatures(shingle_sets)
                )
            columns = {
                "n_shingles": shingle_counts,
                "fingerprint": fingerprints,
                "signature": signatures,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    configure_arrow_batch_size(documents.sparkSession)
    return documents.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, fingerprint binary, signature binary",
    )


def _find_exact_duplicates(sketches_df: DataFrame) -> DataFrame:
    """Return ``(doc_id, original)`` for each document with the same shingle set as a lower-id document."""
    fingerprints_df = sketches_df.select("fingerprint", "doc_id")
    id_ranges_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("original"), F.max("doc_id").alias("last")
    )
    duplicates_df = sparse_lookup(
        fingerprints_df,
        id_ranges_df.filter("original < last").drop("last"),
        ["fingerprint"],
        "doc_id",
    )
    return duplicates_df.filter("original < doc_id").select("doc_id", "original")


def _count_blocks(load: Column, block_load: int) -> Column:
    return F.ceil(load / block_load).cast("int")


def _find_candidate_buckets(
    sketches_df: DataFrame, minhash: MinHash, block_load: int
) -> DataFrame:
    """Return ``(bucket, doc_id, load, lowest, blocks)`` for each member of an LSH bucket with multiple documents."""
    band_size = minhash.rows
    bands = (
        F.substring("signature", band * band_size + 1, band_size)
        for band in range(minhash.hashes // band_size)
    )
    buckets = F.array(
        *(F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands))
    )
    load = F.col("n_shingles") + _TEXT_LOAD
    members_df = sketches_df.select(
        F.explode(buckets).alias("bucket"), "doc_id", load.alias("load")
    )
    # Round up to a power of two so that buckets with nearly the same members are split the same way and share tiles.
    num_blocks = F.pow(
        2, F.ceil(F.log2(_count_blocks(_STAR_DIVISOR * F.sum("load"), block_load)))
    ).cast("int")
    bucket_stats_df = members_df.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"),
        F.max("doc_id").alias("highest"),
        num_blocks.alias("blocks"),
    )
    return sparse_lookup(
        members_df,
        bucket_stats_df.filter("lowest < highest").drop("highest"),
        ["bucket"],
        "doc_id",
    )


def _build_star_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each block with its bucket's lowest-id document in a tile. Buckets with the same lowest id share tiles."""
    own_block = F.array(F.pmod(F.hash("doc_id"), F.col("blocks")))
    blocks = F.when(
        F.col("doc_id") == F.col("lowest"), F.sequence(F.lit(0), F.col("blocks") - 1)
    ).otherwise(own_block)
    assignments_df = (
        members_df.select("doc_id", "lowest", "blocks")
        .distinct()
        .withColumn("block", F.explode(blocks))
    )
    return assignments_df.select(
        F.xxhash64("lowest", "blocks", "block").alias("tile"),
        "doc_id",
        F.col("doc_id").alias("group"),
    )


def _build_remaining_tiles(
    members_df: DataFrame, roots_df: DataFrame, block_load: int
) -> DataFrame:
    """Build tiles that pair each block outside a bucket's largest component with every block in that bucket."""
    joined_df = skew_aware_join(
        members_df, roots_df.toDF("doc_id", "root"), ["doc_id"], None, "left"
    )
    component_id = F.coalesce("root", "doc_id").alias("group")
    labeled_df = checkpoint(
        joined_df.select("bucket", "doc_id", "load", component_id).distinct()
    )
    component_stats_df = labeled_df.groupBy("bucket", "group").agg(
        F.sum("load").alias("load"), F.bit_xor(F.xxhash64("doc_id")).alias("roster")
    )
    bucket_stats_df = component_stats_df.groupBy("bucket").agg(
        F.max(F.struct("load", "group"))["group"].alias("largest"),
        _count_blocks(F.sum("load") - F.max("load"), block_load).alias("stray_blocks"),
        _count_blocks(F.max("load"), block_load).alias("main_blocks"),
        F.bit_xor("roster").alias("roster"),
    )
    # The same documents often match on several bands, so deduplicate buckets with identical members.
    unresolved = bucket_stats_df.filter("stray_blocks > 0").groupBy(
        "roster", "largest", "stray_blocks", "main_blocks"
    )
    assignments_df = skew_aware_join(
        labeled_df,
        unresolved.agg(F.min("bucket").alias("bucket")).drop("roster"),
        ["bucket"],
        "doc_id",
    )

    num_minor = F.col("stray_blocks")
    num_main = F.col("main_blocks")
    is_minor = F.col("group") != F.col("largest")
    block = F.when(is_minor, F.pmod(F.hash("doc_id"), num_minor)).otherwise(
        num_minor + F.pmod(F.hash("doc_id"), num_main)
    )
    paired_block = F.explode(
        F.sequence(
            F.lit(0), F.when(is_minor, num_minor + num_main).otherwise(num_minor) - 1
        )
    )
    tile_id = F.xxhash64(
        "bucket", F.least(block, "opposite"), F.greatest(block, "opposite")
    )
    return assignments_df.withColumn("opposite", paired_block).select(
        tile_id.alias("tile"), "doc_id", "group"
    )


def _find_links_in_tiles(
    assignments_df: DataFrame, candidates_df: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return verified edges between the groups of documents assigned to the same tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(len(tile), -1)
        edges = minhash.spanning_links(
            tile["text"].combine_chunks(), signatures, tile["group"].to_numpy()
        )
        return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])

    tiles_df = assignments_df.join(candidates_df.hint("merge"), "doc_id").select(
        "tile", "group", "signature", "text"
    )
    partitioned_df = tiles_df.repartition(
        shuffle_partitions(assignments_df.sparkSession), "tile"
    )
    return partitioned_df.groupBy("tile").applyInArrow(find_edges, "a long, b long")


def group_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash(), block_load: int = MAX_BLOCK_LOAD
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for each row with a non-null id, ignoring extra columns.

    ``component_id`` is the lowest id in the connected component, and that document is marked ``kept``. Texts that are
    null or contain no words never match. Rows with duplicate ids are treated as one document and each get its result.
    Only texts that share a bucket are shuffled.
    """
    texts_df = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    sketches_df = materialize(_compute_signatures(texts_df, minhash))
    non_empty_df = sketches_df.filter("n_shingles > 0")
    exact_duplicates_df = checkpoint(_find_exact_duplicates(non_empty_df))
    deduplicated_df = sparse_lookup(
        non_empty_df,
        exact_duplicates_df.select("doc_id"),
        ["doc_id"],
        None,
        "left_anti",
    )
    members_df = checkpoint(
        _find_candidate_buckets(deduplicated_df, minhash, block_load)
    )

    signatures_df = sparse_lookup(
        non_empty_df.select("doc_id", "signature"),
        members_df.select("doc_id").distinct(),
        ["doc_id"],
        None,
    )
    candidate_texts_df = sparse_lookup(
        texts_df.filter(F.col("text").rlike(WORD)),
        signatures_df.distinct(),
        ["doc_id"],
        None,
    )
    candidates_df = materialize(candidate_texts_df.distinct())
    roots_df = connected_components(
        _find_links_in_tiles(_build_star_tiles(members_df), candidates_df, minhash)
    )
    remaining_edges_df = _find_links_in_tiles(
        _build_remaining_tiles(members_df, roots_df, block_load), candidates_df, minhash
    )
    roots_df = connected_components(
        roots_df.union(remaining_edges_df).union(exact_duplicates_df)
    )

    labeled_df = skew_aware_join(
        sketches_df.select("doc_id", "n_shingles"),
        roots_df.toDF("doc_id", "root"),
        ["doc_id"],
        None,
        "left",
    )
    component_id = F.coalesce("root", "doc_id").alias("component_id")
    return labeled_df.select(
        "doc_id", "n_shingles", component_id, F.col("root").isNull().alias("kept")
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster, with all its columns. Rows with null ids are retained.

    If several rows share a retained id, only one is kept.
    """
    clusters_df = group_near_duplicates(documents, minhash)
    id_stats_df = clusters_df.groupBy("doc_id").agg(
        F.bool_and("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids_df = checkpoint(id_stats_df.filter("NOT kept OR rows > 1"))
    input_df = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    result_df = sparse_lookup(
        input_df, affected_ids_df.select("doc_id"), ["doc_id"], None, "left_anti"
    )
    duplicate_ids_df = affected_ids_df.filter("kept").select("doc_id")
    if not duplicate_ids_df.isEmpty():
        result_df = result_df.unionByName(
            sparse_lookup(input_df, duplicate_ids_df, ["doc_id"], None).dropDuplicates(
                ["doc_id"]
            )
        )
    return result_df.to(documents.schema)
