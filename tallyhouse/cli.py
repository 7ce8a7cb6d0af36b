"""The command line: ``python -m tallyhouse COMMAND``, or the same arguments to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.errors import DataError
from tallyhouse.jobs import discover_jobs
from tallyhouse.maintenance.housekeeping import compact_warehouse
from tallyhouse.plans import catalog
from tallyhouse.plans.export import export_tables
from tallyhouse.plans.tables import SPECS
from tallyhouse.plans.warehouse import STAGES, Warehouse, build_warehouse
from tallyhouse.profiling import report
from tallyhouse.session import get_session


def _summarize_tables(warehouse: Warehouse) -> DataFrame:
    place = F.array_position(F.lit(list(SPECS)), F.col("table_name"))
    return warehouse.inventory().join(warehouse.describe(), "table_name").orderBy(place)


def _build(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a warehouse, replacing what it held, and build it."""
    return _summarize_tables(
        build_warehouse(
            spark, options.source, options.warehouse, options.stage, options.strict
        )
    )


def _resume(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Build the tables that a warehouse lacks."""
    warehouse = Warehouse(spark, options.warehouse)
    warehouse.build(options.stage)
    return _summarize_tables(warehouse)


def _tables(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """List a warehouse's tables with their descriptions and sizes."""
    return _summarize_tables(Warehouse(spark, options.warehouse))


def _check(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Store a warehouse's quality report."""
    return (
        Warehouse(spark, options.warehouse)
        .check(options.strict)
        .orderBy("severity", "check_name")
    )


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Export a warehouse's star schema as CSV and Parquet."""
    return export_tables(Warehouse(spark, options.warehouse).tables, options.target)


def _sql(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on a warehouse's layers, views and cleaning functions."""
    return Warehouse(spark, options.warehouse).sql(options.query)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Enter a warehouse's layers, tables and views in Spark's catalog."""
    Warehouse(spark, options.warehouse).publish_catalog()
    return catalog.describe_catalog(spark)


def _tidy(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fold patches in, merge small files, and list the folders that no table uses any more."""
    return compact_warehouse(Warehouse(spark, options.warehouse))


def _profile(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Profile CSV exports and store the findings."""
    return report.summarize_profile(
        report.profile_exports(spark, options.source, options.target)
    ).orderBy("column_position")


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a job on a warehouse or on a folder of input tables."""
    target = {"target": options.target} if "target" in options else {}
    return options.job(spark, options.data_dir, **target)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A purchase-order warehouse on Spark."
    )
    parser.add_argument(
        "--output", help="write the whole result as Parquet to this new folder"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=40,
        metavar="ROWS",
        help="rows of the result to print otherwise",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[..., DataFrame], *arguments: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__.removeprefix("_"), help=action.__doc__
        )
        added.set_defaults(action=action)
        for argument in arguments:
            added.add_argument(argument)
        return added

    build = command(_build, "source", "warehouse")
    resume = command(_resume, "warehouse")
    for staged in (build, resume):
        staged.add_argument(
            "--stage", choices=STAGES, default="all", help="the last layer to build"
        )
    build.add_argument(
        "--strict", action="store_true", help="fail if a file is refused"
    )
    command(_check, "warehouse").add_argument(
        "--strict", action="store_true", help="fail on a hard violation"
    )
    for action in (_tables, _publish, _tidy):
        command(action, "warehouse")
    command(_export, "warehouse", "target")
    command(_sql, "warehouse", "query")
    command(_profile, "source", "target")

    jobs = command(_run).add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        added = jobs.add_parser(name, help=job.__doc__.splitlines()[0])
        added.set_defaults(job=job)
        added.add_argument("data_dir")
        if "target" in inspect.signature(job).parameters:
            added.add_argument("--target", help="the folder of the stored tables")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command and print or store its result."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        result = options.action(get_session(), options)
    except DataError as error:
        raise SystemExit(f"{type(error).__name__}: {error}") from error
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.show, truncate=60)
