"""Helpers for building test inputs and comparing results. All orders, suppliers and data errors are synthetic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.layout import EXPORT_HEADER, TEXT_COLUMNS
from tallyhouse.plans.staging import stage_valid_lines
from tallyhouse.session import temporary_settings
from tallyhouse.sources.inputs import LINE_FEED, RAW, SCHEMAS, input_path

VALID_LINE = dict.fromkeys(TEXT_COLUMNS) | {
    "creation_date": "8/5/2014",
    "purchase_date": "8/1/2014",
    "fiscal_year": "2014-2015",
    "purchase_order_number": "A-1",
    "acquisition_type": "Goods",
    "acquisition_method": "Open Tender",
    "department_name": "Parks",
    "supplier_code": "10",
    "supplier_name": "Birch Supply",
    "supplier_zip_code": "11111",
    "calcard": "NO",
    "item_name": "rake",
    "item_description": "garden rake",
    "quantity": "1",
    "unit_price": "$10.00 ",
    "total_price": "$10.00 ",
    "classification_codes": "27112003",
    "normalized_unspsc": "27112003",
    "commodity_title": "Rakes",
    "class": "27112000",
    "class_title": "Garden tools",
    "family": "27110000",
    "family_title": "Hand tools",
    "segment": "27000000",
    "segment_title": "Tools",
    "location": "11111\n(40.5, -100.25)",
}

HEADER = ",".join(EXPORT_HEADER)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def line(price=None, **changes):
    """Return a valid raw line with the given column overrides. ``price`` sets both the unit and total price."""
    return (
        VALID_LINE
        | (
            {}
            if price is None
            else {"unit_price": str(price), "total_price": str(price)}
        )
        | changes
    )


def july_timestamp(day, hours=0):
    """Return a timestamp for the given day of July 2015, offset by ``hours``."""
    return datetime(2015, 7, day) + timedelta(hours=hours)


def message(feed_row_id, day, delay_hours=1, **changes):
    """Return a feed row for a line changed on the given day of July 2015 and received ``delay_hours`` later."""
    timestamps = {
        "changed_at": july_timestamp(day),
        "received_at": july_timestamp(day, delay_hours),
    }
    return {"feed_row_id": feed_row_id} | timestamps | line(**changes)


def with_row_ids(lines, first=1, step=1):
    return [
        {"raw_row_id": first + step * index} | row for index, row in enumerate(lines)
    ]


def make_mojibake(text, layers=1):
    """Encode the text as UTF-8 and incorrectly decode it as Latin-1, ``layers`` times."""
    for _ in range(layers):
        text = text.encode().decode("latin-1")
    return text


def csv_record(values):
    def format_field(value):
        if value is None:
            return ""
        needs_quotes = value == "" or any(character in value for character in ',"\r\n')
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value

    return ",".join(map(format_field, values))


def csv_text(lines, line_ending="\r\n"):
    records = [
        HEADER,
        *(csv_record(row[name] for name in TEXT_COLUMNS) for row in lines),
    ]
    return "".join(record + line_ending for record in records)


def arrow_table(name, rows):
    columns = (column.replace("`", "").split() for column in SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def frame(spark, name, rows):
    """Create a DataFrame from rows using the schema of the named input table."""
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def raw_frame(spark, *lines):
    return frame(spark, RAW, with_row_ids(lines))


def staged_frame(spark, *lines):
    return stage_valid_lines(raw_frame(spark, *lines))


def feed_frame(spark, *messages):
    return frame(spark, LINE_FEED, messages)


def write_inputs(folder: Path, **tables):
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), input_path(str(folder), name)
        )
    return str(folder)


def append_input_files(folder: Path, name, *batches):
    """Append one Parquet file per batch of rows to an input table stored as a directory."""
    table_dir = Path(input_path(str(folder), name))
    table_dir.mkdir(exist_ok=True)
    for batch in batches:
        pq.write_table(
            arrow_table(name, batch),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )


@contextmanager
def rows_moved(spark):
    """Count rows ``read`` from files, ``shuffled`` and ``written`` by the Spark stages run inside the block."""
    context = spark.sparkContext._jsc.sc()
    counts = Counter()
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, context.dagScheduler().nextStageId()),
    )
    for stage in map(context.statusStore().lastStageAttempt, stage_ids):
        counts.update(
            read=stage.inputRecords(),
            shuffled=stage.shuffleWriteRecords(),
            written=stage.outputRecords(),
        )


def force_large_data_plans(spark):
    """Disable automatic broadcast joins and partition coalescing so small DataFrames get large-data plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
    }
    return temporary_settings(spark, settings)


def precompute_checks(request, check):
    """Run ``check`` for the job of each selected test using the calling fixture and return futures by job name.

    Jobs run concurrently because Spark planning and scheduling dominate their runtime on small data.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check, name) for name in job_names}


def apply_column_function(spark, function, values):
    """Apply a column function to the given strings and return the results as a list."""
    df = spark.createDataFrame(pa.table({"text": pa.array(values, pa.string())}))
    return [row[0] for row in df.select(function(F.col("text"))).collect()]


def _row_sort_key(row):
    return repr([value for value in row if not isinstance(value, float)])


def rows(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def database(data_dir):
    """Return an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return connection


def assert_same_as_sql(df, data_dir, sql):
    """Assert that column names and rows match the DuckDB query result, comparing doubles with a tolerance."""
    cursor = database(data_dir).execute(sql)
    assert df.columns == [column[0] for column in cursor.description]
    actual = sorted(map(tuple, df.collect()), key=_row_sort_key)
    expected = sorted(cursor.fetchall(), key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        for a, b in zip(actual_row, expected_row):
            is_close = (
                isinstance(a, float)
                and isinstance(b, float)
                and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            )
            assert is_close or a == b, f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
