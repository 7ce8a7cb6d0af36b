import os
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.jobs import packed_pieces
from tallyhouse.llm.packing import assemble_sequences, place_pieces
from tallyhouse.llm.packing_plan import (
    iter_packing_combinations,
    non_negative_least_squares,
    plan_sequences,
    solve_repeat_counts,
)
from tallyhouse.llm.tokens import (
    ID_TYPE,
    TextEncoder,
    WordEncoder,
    get_default_tokenizer_path,
    encoder_factory,
    tokenize_into_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, prose, read
from tests.support import rows

FRAGMENTS = st.sampled_from(
    [
        " ",
        "  ",
        "\n",
        "\u00a0",
        "\u2003",
        "'s",
        "'",
        "é",
        "the",
        "42",
        "<",
        ">",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(get_default_tokenizer_path())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return encoder_factory(get_default_tokenizer_path())()


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.lists(FRAGMENTS | st.text(max_size=3)).map("".join), min_size=1
    )
)
def test_word_encoder_matches_full_text_tokenization(encoder, ids_of, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_encodes_long_words_and_whitespace_runs(encoder, ids_of):
    texts = ["ab" * 200_000, "x" + " " * 1_500_000 + "y"]
    assert encoder.encode(pa.array(texts))[0].tolist() == ids_of(texts[0]) + ids_of(
        texts[1]
    )


def test_other_tokenizers_fall_back_to_text_encoder(encoder):
    fallback_encoder = encoder_factory(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )()
    assert isinstance(encoder, WordEncoder) and isinstance(
        fallback_encoder, TextEncoder
    )
    assert fallback_encoder.encode(pa.array(["Hello world", None]))[1].tolist() == [
        0,
        2,
        2,
    ]


def test_packing_combinations_sum_to_window_size():
    assert sorted(iter_packing_combinations(6, 3)) == [
        (1, 1, 4),
        (1, 2, 3),
        (1, 5),
        (2, 2, 2),
        (2, 4),
        (3, 3),
        (6,),
    ]


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_satisfies_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 3, (12, 30)).astype(float)
    target = rng.integers(0, 50, 12).astype(float)
    solution = non_negative_least_squares(matrix, target)
    neg_gradient = (target - matrix @ solution) @ matrix
    assert (
        solution.min() >= 0
        and neg_gradient.max() < 1e-5
        and np.abs(neg_gradient[solution > 0]).max() < 1e-5
    )


def test_least_squares_finds_exact_packing_where_greedy_fails():
    count = 10**12
    assert solve_repeat_counts(
        np.array([0, 0, 2 * count, count, 0, 0, 0, 0, 0, 0]), 3
    ) == {(3, 3, 4): count}
    assert plan_sequences({3: 2 * count, 4: count}, 10) == [((3, 3, 4), count)]


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 50), st.integers(1, 10**9) | st.integers(1, 5)),
    st.integers(1, 50),
)
def test_plan_places_each_piece_once_without_exceeding_window(histogram, max_sizes):
    placed_counts = Counter()
    for lengths, count in plan_sequences(histogram, 50, max_sizes=max_sizes):
        assert sum(lengths) <= 50 and count > 0
        placed_counts.update(
            {length: count * lengths.count(length) for length in lengths}
        )
    assert placed_counts == histogram


def test_packing_is_lossless_and_independent_of_partitioning(
    spark, ids_of, as_if_large
):
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *(prose(seed, 1, seed) for seed in range(1, 60)),
        prose(0, 400),
        " a" * 63,
    ]
    df = documents(spark, texts).withColumn("length", F.lit("mine"))
    pieces_df = tokenize_into_pieces(
        df.union(df), get_default_tokenizer_path(), window=64
    ).withColumn("offset", F.lit("old"))
    placed_df = place_pieces(pieces_df, window=64)
    assert rows(placed_df) == rows(place_pieces(pieces_df.repartition(3), window=64))

    token_counts = Counter()
    for sequence in assemble_sequences(placed_df, window=64, pad_id=7).collect():
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        assert ids[sequence.n_tokens :] == [7] * (64 - sequence.n_tokens)
        for piece in sequence.pieces:
            token_counts.update(
                (piece.doc_id, piece.start + n, ids[piece.offset + n])
                for n in range(piece.length)
            )
    assert token_counts == {
        (n, *token): 2
        for n, text in enumerate(texts)
        for token in enumerate([*ids_of(text), 1])
    }


def test_packed_pieces_covers_all_tokens_with_little_padding(spark, sample_dir, ids_of):
    ids = {
        row["doc_id"]: np.array([*ids_of(row["text"]), 1], ID_TYPE)
        for row in read(sample_dir, "documents")
    }
    pieces = packed_pieces(spark, sample_dir).orderBy("offset").collect()
    seq_lengths = defaultdict(int)
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert (piece.doc_tokens, piece.offset) == (
            len(ids[piece.doc_id]),
            seq_lengths[piece.sequence_id],
        )
        seq_lengths[piece.sequence_id] += piece.length
    assert (
        len({(piece.doc_id, piece.start) for piece in pieces}) == len(pieces)
        and max(seq_lengths.values()) <= 2048
    )
    assert (
        sum(map(len, ids.values()))
        == sum(seq_lengths.values())
        > 0.99 * 2048 * len(seq_lengths)
    )
