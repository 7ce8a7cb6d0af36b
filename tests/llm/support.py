"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.definitions import build_query
from tallyhouse.llm.tables import SCHEMAS
from tests.support import rows

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "array<float>": pa.list_(pa.float32()),
}
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n",
    "x",
    "two words",
    "É\u00a0é \U0001f600 \x00 ß",
    "a" * 300_000,
]


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, lines=6, per_line=14):
    tokens = words(seed, lines * per_line)
    return "\n".join(
        " ".join(tokens[line::lines]).capitalize() + "." for line in range(lines)
    )


def clutter(seed, lines=6):
    return prose(seed, lines).replace(" ", (" | ", "### ", "!! ")[seed % 3])


def arrow_table(name, records):
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )


def table(spark, name, records):
    """Create a DataFrame from tuples using the named corpus table's schema. Missing trailing values are null."""
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def documents(spark, texts):
    return table(spark, "documents", enumerate(texts))


def labels(spark, values):
    return table(spark, "labels", enumerate(values)).selectExpr(
        "doc_id", "quality AS label"
    )


def write_corpus(folder: Path, **tables):
    """Write the corpus tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_job_matches_sql(job, spark, data_dir):
    """Assert that a job returns the same rows as its SQL definition run in DuckDB."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    assert rows(job(spark, data_dir)) == sorted(
        connection.execute(build_query(job.__name__)).fetchall()
    )


def held_out_accuracy(scored, data_dir, label_column):
    """Return balanced accuracy (mean recall over both labels) on the held-out documents."""
    true_labels = {row["doc_id"]: row[label_column] for row in read(data_dir, "labels")}
    pairs = [
        (true_labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in true_labels
    ]
    return (
        sum(
            pairs.count((label, label)) / [actual for actual, _ in pairs].count(label)
            for label in (0, 1)
        )
        / 2
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df):
    assert not any(
        name in get_physical_plan(df) for name in ("Python", "Pandas", "Arrow")
    )
