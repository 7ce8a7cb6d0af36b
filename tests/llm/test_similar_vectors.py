import numpy as np
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import embedding_duplicates
from tallyhouse.llm.lattice import E8_ROOTS, LatticeHash, nearest_lattice_points
from tallyhouse.llm.similar_vectors import group_similar_vectors
from tests.llm.support import assert_job_matches_sql, table, write_corpus
from tests.support import rows


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_unit_vectors(seed, count, dimensions=64):
    return l2_normalize(np.random.default_rng(seed).normal(size=(count, dimensions)))


def rotate_to_cosine(vectors, cosine, seed=99):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = random_unit_vectors(seed, *vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * l2_normalize(
        noise - (noise * vectors).sum(1, keepdims=True) * vectors
    )


def test_decoding_returns_nearest_e8_lattice_point():
    points = np.random.default_rng(0).normal(0, 3, (500, 8))
    nearest = nearest_lattice_points(points)
    assert len(E8_ROOTS) == 240 and (np.square(E8_ROOTS).sum(axis=1) == 2).all()
    assert (nearest.sum(axis=1) % 2 == 0).all() and (
        (nearest - nearest[:, :1]) % 1 == 0
    ).all()
    assert ((points - nearest) @ E8_ROOTS.T <= 1).all()


def test_collision_rate_is_high_at_threshold_and_low_for_random_pairs():
    vectors = random_unit_vectors(0, 3000)

    def collision_rate(other_vectors, hasher):
        a = hasher.cells(vectors)
        b = hasher.cells(other_vectors)
        return ((a[..., :1] == b) | (b[..., :1] == a)).any(axis=(1, 2)).mean()

    assert (
        collision_rate(rotate_to_cosine(vectors, 0.93), LatticeHash())
        > 0.99
        > collision_rate(rotate_to_cosine(vectors, 0.93), LatticeHash(probes=0))
    )
    assert collision_rate(random_unit_vectors(1, 3000), LatticeHash()) < 0.01


def test_cell_assignment_is_independent_of_batching():
    vectors = random_unit_vectors(0, 50)
    hasher = LatticeHash()
    assert (
        np.vstack([hasher.cells(vector[None]) for vector in vectors])
        == hasher.cells(vectors)
    ).all()


def test_similar_pairs_in_skewed_cell_are_counted_once(spark, as_if_large):
    cluster = rotate_to_cosine(np.repeat(random_unit_vectors(0, 1), 120, axis=0), 0.99)
    other_vectors = random_unit_vectors(1, 60)
    vectors = np.vstack(
        [
            cluster,
            cluster[:1].repeat(40, axis=0),
            other_vectors,
            rotate_to_cosine(other_vectors, 0.96),
        ]
    )
    df = table(
        spark,
        "embeddings",
        [(n, vector.tolist(), 1) for n, vector in enumerate(vectors)],
    )
    df = df.union(df.limit(3)).withColumns({"copies": F.lit("mine"), "kept": F.lit(0)})
    is_similar = vectors @ vectors.T >= 0.93
    expected = [
        (n, mask.sum() - 1, mask.argmax(), mask.argmax() == n)
        for n, mask in enumerate(is_similar)
    ]
    assert rows(group_similar_vectors(df, block_size=25)) == expected


def test_embedding_duplicates_matches_reference_sql_on_chains_and_edge_cases(
    spark, tmp_path
):
    chain = [random_unit_vectors(0, 1)]
    pairs = random_unit_vectors(1, 20)
    low_dim = random_unit_vectors(2, 5, 3)
    for seed in range(30):
        chain.append(rotate_to_cosine(chain[-1], 0.95, 10 + seed))
    valid_vectors = [
        *np.vstack(
            [
                *chain,
                pairs,
                1e20 * rotate_to_cosine(pairs, 0.94),
                rotate_to_cosine(pairs, 0.929, 7),
            ]
        ),
        *low_dim,
        *rotate_to_cosine(low_dim, 0.99),
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 64,
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
        [1.0, 0.0],
        [1.0, -0.0],
    ] * 2
    labelled_vectors = [
        (vector, 1) for vector in [*map(list, valid_vectors), *edge_cases]
    ] + [(list(pairs[0]), label) for label in (2, None, None)]
    data_dir = write_corpus(
        tmp_path,
        embeddings=[(500 - 3 * n, *row) for n, row in enumerate(labelled_vectors)],
    )
    assert_job_matches_sql(embedding_duplicates, spark, data_dir)
