from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from inspect import getmembers, isfunction

from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm import jobs
from tallyhouse.llm.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, prose, write_corpus


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    # The insult and the password are synthetic test data.
    texts = [prose(seed) + " zorblat" * (seed % 4 == 0) for seed in range(120)]
    texts += [
        texts[1] + " again",
        texts[2],
        prose(500) + " password: hunter22",
        prose(501) + " Zorblat!",
        *EDGE_CASE_TEXTS,
    ]
    records = [
        (n, text, ("en", None)[n % 2], ("a", "b", None)[n % 3], len(text or ""))
        for n, text in enumerate(texts)
    ]
    label_rows = [(n, 1, int(n % 4 == 0)) for n in range(100)]
    data_dir = write_corpus(
        tmp_path,
        documents=[*records, records[3], (None, prose(502))],
        labels=label_rows,
    )
    conflicting_columns = {
        name: F.lit("mine") for name in ("score", "kept", "copies", "row", "length")
    }
    docs_df = read_table(spark, data_dir, "documents").withColumns(conflicting_columns)
    outputs = {}
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        outputs[name] = docs_df.collect()

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in outputs.items()
    }
    non_toxic_counts = Counter(
        [3, None, *(n for n, text in enumerate(texts) if "orblat" not in (text or ""))]
    )
    assert id_counts["toxicity"] == non_toxic_counts
    assert (
        id_counts["near_duplicates"]
        == id_counts["secrets"]
        == non_toxic_counts - Counter([3, 120, 121])
    )
    redacted = {
        row.doc_id: row
        for row in outputs["secrets"]
        if row.doc_id and row.text != texts[row.doc_id]
    }
    assert (
        redacted.keys() == {122, len(texts) - 1}
        and redacted[122].text == prose(500) + " [ASSIGN]"
    )
    assert redacted[122].n_chars == len(redacted[122].text)
    assert (
        id_counts["mixing"].keys() < id_counts["secrets"].keys()
        and max(id_counts["mixing"].values()) == 2
    )
    assert all(
        row[name] == "mine" for row in outputs["mixing"] for name in conflicting_columns
    )
    assert (
        Counter(row.doc_id for row in outputs["packing"] if row.start == 0)
        == id_counts["mixing"]
    )


def test_jobs_return_no_rows_for_empty_input(spark, tmp_path):
    public_jobs = [
        job
        for name, job in getmembers(jobs, isfunction)
        if job.__module__ == jobs.__name__ and name[0] != "_"
    ]
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(4) as pool:
        assert (
            list(
                pool.map(
                    lambda job: job(spark, data_dir).collect(),
                    [corpus_pipeline.run, *public_jobs],
                )
            )
            == [[]] * 11
        )
