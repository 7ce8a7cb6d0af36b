import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.arrays import (
    IS_WORD_BYTE,
    hash_spans,
    find_runs,
    iter_text_slices,
    concat_text_bytes,
)
from tallyhouse.llm.batches import BATCH_BYTES, configure_arrow_batch_size
from tallyhouse.llm.training import collect_labelled_sample
from tests.llm.support import documents, labels, prose


@given(st.lists(st.none() | st.text("ab é\n\x00"), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    data, _ = concat_text_bytes(pa.array(["skipped", *texts], pa.string())[1:])
    hashes = hash_spans(data, *find_runs(IS_WORD_BYTE[data])).tolist()
    words = [word for text in texts for word in (text or "").encode().split()]
    assert (
        len(set(hashes)) == len(set(words)) == len(set(zip(words, hashes, strict=True)))
    )


def test_hash_is_independent_of_offset_in_long_text():
    data, _ = concat_text_bytes(pa.array(["echo " * 400_000]))
    assert len(np.unique(hash_spans(data, *find_runs(IS_WORD_BYTE[data])))) == 1


@given(st.lists(st.none() | st.text(max_size=30)), st.integers(1, 40))
def test_slicing_keeps_every_text_intact(texts, size):
    assert [
        text
        for part in iter_text_slices(pa.array(texts, pa.string()), size)
        for text in part.to_pylist()
    ] == texts


def test_arrow_batch_size_is_bounded(spark):
    configure_arrow_batch_size(spark)
    texts = spark.range(300, numPartitions=1).selectExpr(
        "repeat(string(id), 30000) AS text"
    )
    sizes = texts.mapInArrow(
        lambda batches: (pa.record_batch({"size": [b.nbytes]}) for b in batches),
        "size long",
    )
    assert max(sizes.collect()).size < 1.1 * BATCH_BYTES


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    texts = [prose(seed) for seed in range(60)] + [
        "long " * 10_000,
        None,
        "unlabelled",
        "mislabelled",
    ]
    labels_df = labels(spark, [seed % 2 for seed in range(62)] + [None, 7])
    first, second = (
        collect_labelled_sample(
            documents(spark, texts).repartition(n), labels_df, 10, 6_000
        )
        for n in (1, 5)
    )
    assert (
        first.texts == second.texts
        and 5_000 < sum(len(text.as_py()) for text in first.texts) <= 6_000
    )
    assert all(
        texts.index(text or None) % 2 == label
        for text, label in zip(first.texts.to_pylist(), first.labels)
    )
