"""Cluster near-duplicate embeddings using multi-probe E8 lattice LSH, verified by cosine similarity.

Identical vectors are deduplicated and counted first. In each hash table, a vector has one home cell and probes some
neighbouring cells; it is compared with every vector whose home cell is among these. Large cells are split into tiles
of bounded size. A pair that collides in several cells is counted only in the first, so tasks return link counts and a
few spanning edges instead of the pairs themselves.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.lattice import LatticeHash
from tallyhouse.operators.bloom import sparse_lookup
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import JoinSide, skew_aware_join
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.scratch import checkpoint, materialize

# Target number of vectors per block, on both the build side and the probe side of a cell.
BLOCK_SIZE = 512

# Approximate rows per batch of tiles passed to NumPy, and build-side rows per matrix multiplication.
_BATCH_ROWS = 4096
_STRIP_ROWS = 64


def _iter_unit_vectors(embeddings: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        vectors = (
            pc.list_flatten(embeddings.take(indices))
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        vectors = np.ldexp(
            vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
        )
        yield indices, vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_cells(vectors: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Return ``(cell, vec_id, table, resides)`` for each vector's home and probed cells.

    ``resides`` flags the home cell. Cells are scoped by label.
    """

    def hash_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS)
                for indices, unit_vectors in _iter_unit_vectors(chunk["embedding"]):
                    cells = pa.array(
                        list(lsh.cells(unit_vectors).reshape(len(unit_vectors), -1))
                    )
                    yield chunk.drop_columns("embedding").take(indices).append_column(
                        "cells", cells
                    )

    namespaced = vectors.select(
        "vec_id", F.xxhash64("label").alias("space"), "embedding"
    )
    hashed = namespaced.mapInArrow(
        hash_cells, "vec_id long, space long, cells array<long>"
    )
    return hashed.select("vec_id", "space", F.posexplode("cells")).select(
        F.xxhash64("space", "col").alias("cell"),
        "vec_id",
        F.floor(F.col("pos") / (1 + lsh.probes)).cast("int").alias("table"),
        (F.col("pos") % (1 + lsh.probes) == 0).alias("resides"),
    )


def _assign_tiles(entries: DataFrame, block_size: int) -> DataFrame:
    """Split each cell's self-join into tiles, one per pair of build-side and probe-side blocks.

    The build side (``is_host``) holds the vectors in their home cell; the probe side (``is_guest``) holds all of the
    cell's vectors. Cells with an empty build side or only one entry are dropped before any embedding is shuffled.
    """
    cells = entries.groupBy("cell").agg(
        F.count_if("resides").alias("residents"), F.count("*").alias("present")
    )
    active_cells = JoinSide(
        cells.filter("residents > 0 AND present > 1"), present=F.sum("present")
    )
    n_batches = max(
        (active_cells.measures["present"] or 0) // _BATCH_ROWS,
        4 * shuffle_partitions(entries.sparkSession),
    )
    n_build_blocks, n_probe_blocks = (
        F.ceil(F.col(name) / block_size).cast("int")
        for name in ("residents", "present")
    )
    build_block = F.pmod(F.hash("vec_id"), n_build_blocks)
    probe_block = F.pmod(F.hash("vec_id"), n_probe_blocks)

    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_build_blocks - 1),
        lambda block: F.array(block, probe_block),
    )
    build_tiles = F.transform(
        F.sequence(F.lit(0), n_probe_blocks - 1),
        lambda block: F.array(build_block, block),
    )
    blocks = F.explode(
        F.when(F.col("resides"), F.array_union(probe_tiles, build_tiles)).otherwise(
            probe_tiles
        )
    )
    tile = F.xxhash64("cell", "blocks")
    return (
        skew_aware_join(entries, active_cells, ["cell"], "vec_id")
        .withColumn("blocks", blocks)
        .select(
            F.pmod(tile, F.lit(n_batches)).alias("bundle"),
            tile.alias("tile"),
            "vec_id",
            "table",
            (F.col("resides") & (F.col("blocks")[0] == build_block)).alias("is_host"),
            (F.col("blocks")[1] == probe_block).alias("is_guest"),
        )
    )


def _find_similar_pairs(
    entries: dict[str, np.ndarray], unit_vectors: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return (build, probe) index pairs that share a tile and meet ``min_cosine``. Entries must be sorted by tile."""
    tiles, ids = entries["tile"], entries["vec_id"]
    build_idx = np.flatnonzero(entries["is_host"])
    probe_idx = np.flatnonzero(entries["is_guest"])
    probe_tiles = tiles[probe_idx]
    pairs = [np.empty((2, 0), np.int64)]
    for start in range(0, len(build_idx), _STRIP_ROWS):
        left = build_idx[start : start + _STRIP_ROWS]
        right = probe_idx[
            probe_tiles.searchsorted(tiles[left[0]]) : probe_tiles.searchsorted(
                tiles[left[-1]], "right"
            )
        ]
        is_candidate = (tiles[left, None] == tiles[right]) & (
            ids[left, None] != ids[right]
        )
        rows, columns = np.nonzero(
            is_candidate & (unit_vectors[left] @ unit_vectors[right].T >= min_cosine)
        )
        pairs.append(np.stack([left[rows], right[columns]]))
    return np.hstack(pairs)


def _deduplicate_pairs(
    pairs: np.ndarray, entries: dict[str, np.ndarray], cells: np.ndarray
) -> np.ndarray:
    """Drop pairs that collided in an earlier hash table.

    If a pair is found in both directions in the same table, keep the one with the lower ID on the build side.
    """
    for table in range(cells.shape[1]):
        build, probe = pairs
        keys = cells[:, table]
        forward, reverse = (
            (keys[a, :1] == keys[b]).any(axis=1)
            for a, b in ((build, probe), (probe, build))
        )
        already_seen = (table < entries["table"][build]) & (forward | reverse)
        is_mirror = (
            (table == entries["table"][build])
            & reverse
            & (entries["vec_id"][probe] < entries["vec_id"][build])
        )
        pairs = pairs[:, ~(already_seen | is_mirror)]
    return pairs


def _find_component_roots(edges: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(n_nodes)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _verify_candidates(candidates: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Verify candidates by cosine similarity and return ``(vec_id, n_links, anchor)``.

    ``n_links`` is a partial link count, weighted by duplicate count. ``anchor`` is the local component root.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        batch, results = batch.sort_by("tile"), [np.empty((3, 0), np.int64)]
        for indices, unit_vectors in _iter_unit_vectors(
            batch["embedding"].combine_chunks()
        ):
            entries = {
                name: batch[name].to_numpy()[indices]
                for name in batch.column_names
                if name != "embedding"
            }
            pairs = _find_similar_pairs(entries, unit_vectors, lsh.cosine)
            if not pairs.size:
                continue
            has_match = np.bincount(pairs.ravel(), minlength=len(unit_vectors)) > 0
            entries = {name: values[has_match] for name, values in entries.items()}
            pairs = _deduplicate_pairs(
                (np.cumsum(has_match) - 1)[pairs],
                entries,
                lsh.cells(unit_vectors[has_match]),
            )
            ids = entries["vec_id"]
            n_links = np.bincount(
                pairs.ravel(), entries["copies"][pairs[::-1].ravel()], len(ids)
            ).astype(np.int64)
            results.append(
                np.stack([ids, n_links, ids[_find_component_roots(pairs, len(ids))]])[
                    :, n_links > 0
                ]
            )
        return pa.table(list(np.hstack(results)), ["vec_id", "n_links", "anchor"])

    return candidates.groupBy("bundle").applyInArrow(
        verify_batch, "vec_id long, n_links long, anchor long"
    )


def group_similar_vectors(
    embeddings: DataFrame,
    lsh: LatticeHash = LatticeHash(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Cluster similar vectors and return ``(vec_id, n_links, component_id, kept)`` per distinct non-null ``vec_id``.

    Vectors are compared in double precision, and only if they have the same non-null label and the same dimension.
    Null, empty and zero vectors, and those with a null or non-finite element, never match. ``n_links`` is the number
    of other vectors linked directly, ``component_id`` is the lowest ID in the connected component, and ``kept`` flags
    the vector with that ID. Duplicate rows count once; other columns are ignored.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding").filter(
        "vec_id IS NOT NULL"
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    valid = rows.filter(
        F.col("label").isNotNull() & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    grouped = valid.groupBy("label", "embedding")
    vectors = materialize(
        grouped.agg(
            F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")
        )
    )

    tile_entries = _assign_tiles(materialize(_assign_cells(vectors, lsh)), block_size)
    matches = checkpoint(
        _verify_candidates(
            tile_entries.join(vectors.drop("label").hint("merge"), "vec_id"), lsh
        )
    )
    roots = connected_components(matches.select("vec_id", "anchor")).toDF(
        "original", "root"
    )
    duplicate_links = vectors.filter("copies > 1").select("vec_id", F.col("copies") - 1)
    links = matches.select(F.col("vec_id").alias("original"), "n_links").union(
        duplicate_links
    )
    linked = skew_aware_join(
        links.groupBy("original").agg(F.sum("n_links").alias("n_links")),
        roots,
        ["original"],
        None,
        "left",
    )

    duplicate_groups = vectors.filter("copies > 1").select(
        "label", "embedding", F.col("vec_id").alias("original")
    )
    duplicates = sparse_lookup(
        valid, duplicate_groups, ["label", "embedding"], "vec_id"
    ).select("vec_id", "original")
    all_ids = rows.select("vec_id").unionByName(duplicates, allowMissingColumns=True)
    canonical_ids = all_ids.groupBy("vec_id").agg(
        F.coalesce(F.min("original"), "vec_id").alias("original")
    )
    component_id = F.coalesce("root", "original")
    return skew_aware_join(
        checkpoint(canonical_ids), linked, ["original"], "vec_id", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )
