import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.jobs import text_duplicates
from tallyhouse.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tallyhouse.llm.shingles import MinHash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    prose,
    table,
    words,
)
from tests.support import rows


def shingle_set(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force(texts, threshold_percent):
    shingles, component = list(map(shingle_set, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= threshold_percent * len(shingles[a] | shingles[b]):
            low, high = sorted((component[a], component[b]))
            component = [low if root == high else root for root in component]
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(component)]


def generate_variants(seed, count, max_edits):
    rng = random.Random(seed)
    original = words(seed, 150)
    for _ in range(count):
        edits = {
            rng.randrange(150): rng.choice("xy")
            for _ in range(rng.randint(1, max_edits))
        }
        yield " ".join(edits.get(index, word) for index, word in enumerate(original))


def test_minhash_signatures_approximate_jaccard_similarity():
    tokens = words(1, 1500)
    minhash = MinHash(hashes=2048)
    texts = [" ".join(tokens[:1000]), " ".join(tokens[250:1250])]
    a, b = minhash.signatures(minhash.shingle_sets(pa.array(texts)))
    assert np.mean(a == b) == pytest.approx(0.6, abs=0.04)


def test_rows_per_band_depend_on_threshold():
    assert (MinHash(percent=85).rows, MinHash(percent=80).rows) == (8, 6)
    with pytest.raises(ValueError):
        MinHash(percent=1)


def test_grouping_matches_brute_force_on_skewed_buckets_chains_and_ties(
    spark, as_if_large
):
    chain_words = words(2, 600)
    tie_words = words(3, 104)
    long_text = prose(4, 8_000)
    texts = [
        *generate_variants(5, 120, 4),
        *generate_variants(6, 60, 1),
        *[prose(7)] * 90,
        prose(7).upper().replace(" ", "\t "),
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 400, 10)]
    texts += [
        " ".join(tie_words),
        " ".join(tie_words[:89]),
        " ".join(tie_words[16:]),
        long_text,
        long_text + " more",
        "É",
        "é",
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, texts).repartition(3), MinHash(percent=85), block_load=20_000
    )
    assert rows(groups_df) == brute_force(texts, 85)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    near_duplicate = prose(1) + " extra"
    records = [
        (5, near_duplicate),
        (3, prose(1)),
        (3, prose(1)),
        (8, prose(2)),
        (9, None),
        (10, None),
        (None, near_duplicate),
        (5, near_duplicate),
    ]
    df = table(spark, "documents", [*records, (5, "")]).withColumns(
        {"kept": F.lit("mine"), "rows": F.lit(0)}
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 3, 8, 9, 10)
    ]


def test_text_duplicates_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(text_duplicates, spark, sample_dir)
