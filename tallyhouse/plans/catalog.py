"""Register the warehouse in the Spark catalog: one database per layer, its tables, and the five spend views.

Tables are external and point at the stored files, so registering or dropping one never modifies data. With a
persistent metastore they outlive the session; otherwise a later session can reattach them from the target path alone.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.errors import CatalogError
from tallyhouse.functions.amounts import AMOUNT, spend
from tallyhouse.functions.codes import UNCLASSIFIED
from tallyhouse.functions.sql_functions import quoted
from tallyhouse.operators.reshape import union_by_name
from tallyhouse.plans.tables import FACT, SPECS, STAGED
from tallyhouse.sources.changes import compact
from tallyhouse.sources.store import TableStore, TableVersion

LAYERS = {
    "raw": "Exports exactly as they arrived.",
    "staging": "Typed and cleaned lines, and the quarantine of those that cannot be read.",
    "transform": "Flags, votes and code lists, judged over all accepted lines.",
    "marts": "The star schema and the spend views over it.",
}

_MEASURES = (
    "cast(sum(total_price) AS decimal(38, 6)) AS total_spend, count(*) AS line_count"
)

# View name -> (description, query). The queries are the Spark SQL equivalents of :mod:`tallyhouse.plans.views`.
VIEW_DEFINITIONS = {
    "v_spend_by_department_quarter": (
        "Spend and lines per department and calendar quarter.",
        f"""SELECT department_name, year, quarter, quarter_label, {_MEASURES}
        FROM marts.fact_purchase_orders
        JOIN marts.dim_department USING (department_key)
        JOIN marts.dim_date ON date_key = creation_date_key
        GROUP BY ALL""",
    ),
    "v_spend_by_fiscal_year": (
        "Spend and lines per fiscal year of creation.",
        f"""SELECT fiscal_year, {_MEASURES}
        FROM marts.fact_purchase_orders JOIN marts.dim_date ON date_key = creation_date_key
        GROUP BY ALL""",
    ),
    "v_top_suppliers": (
        "All known suppliers by spend, with their lines and distinct orders.",
        f"""SELECT supplier_code, supplier_name, total_spend, line_count, po_count
        FROM marts.dim_supplier
        JOIN (
            SELECT supplier_code, {_MEASURES}, count(DISTINCT purchase_order_number) AS po_count
            FROM marts.fact_purchase_orders GROUP BY ALL
        ) USING (supplier_code)
        ORDER BY total_spend DESC NULLS LAST""",
    ),
    "v_spend_by_acquisition_method": (
        "Spend and lines per way of buying, with its share of all spend.",
        f"""WITH totals AS (SELECT acquisition_method, {_MEASURES} FROM marts.fact_purchase_orders GROUP BY ALL)
        SELECT *, try_divide(double(total_spend), (SELECT double(sum(total_spend)) FROM totals)) AS spend_share
        FROM totals
        ORDER BY total_spend DESC NULLS LAST""",
    ),
    "v_spend_by_unspsc_segment": (
        "Spend and lines per commodity segment, unclassified lines apart.",
        f"""SELECT coalesce(segment_title, '{UNCLASSIFIED}') AS segment_title,
            sum(total_spend) AS total_spend, sum(line_count) AS line_count
        FROM (SELECT unspsc_code, {_MEASURES} FROM marts.fact_purchase_orders GROUP BY ALL)
        LEFT JOIN marts.dim_unspsc USING (unspsc_code)
        GROUP BY ALL
        ORDER BY total_spend DESC NULLS LAST""",
    ),
}

# Database property that marks a database as a warehouse layer and identifies the warehouse that owns it.
_OWNER_PROPERTY = "tallyhouse.target"

_catalog_lock = Lock()


def qualified_name(table_name: str) -> str:
    """A warehouse table's name in SQL, such as ``staging.rejected_rows``."""
    layer = SPECS[table_name].layer
    return f"{layer}.{table_name.removeprefix(f'{layer}_')}"


def _get_database_properties(spark: SparkSession, layer: str) -> str:
    return dict(spark.sql(f"DESCRIBE DATABASE EXTENDED {layer}").collect())[
        "Properties"
    ]


def is_attached(store: TableStore) -> bool:
    """Return whether the layer databases in the catalog belong to this warehouse."""
    spark = store.spark
    return spark.catalog.databaseExists(
        "marts"
    ) and f"({_OWNER_PROPERTY},{store.folder.uri})" in _get_database_properties(
        spark, "marts"
    )


def _register_table(store: TableStore, name: str, version: TableVersion | None) -> None:
    """Register ``version`` as an external table, or drop the catalog entry if ``version`` is None."""
    spark = store.spark
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise CatalogError(f"{name} was not published from a warehouse")
        spark.sql(f"DROP TABLE {name}")
    if version:
        paths = (
            version.paths[0]
            if len(version.paths) == 1
            else "{" + ",".join(version.paths) + "}"
        )
        schema = StructType.fromJson(version.schema)
        description = SPECS[version.name].description
        spark.catalog.createTable(
            name, store.folder.resolve(paths), "parquet", schema, description
        )


def sync_tables(store: TableStore, *table_names: str) -> None:
    """Refresh the given tables in the catalog. Patches are compacted first, as external tables cannot apply them."""
    with _catalog_lock:
        for name in table_names:
            if name in store and (
                store.versions[name].patches or not store.versions[name].paths
            ):
                store.publish(compact(store, store.versions[name]))
            _register_table(store, qualified_name(name), store.versions.get(name))


def attach(store: TableStore) -> None:
    """Register the layer databases, the stored tables and, if the star schema is complete, the views.

    Nothing is rebuilt. Layer databases owned by another warehouse are reassigned to this one. Raises ``CatalogError``
    if a database with the same name exists and is not a warehouse layer.
    """
    spark = store.spark
    owner_clause = f"DBPROPERTIES ('{_OWNER_PROPERTY}' = {quoted(store.folder.uri)})"
    for layer in filter(spark.catalog.databaseExists, LAYERS):
        if _OWNER_PROPERTY not in _get_database_properties(spark, layer):
            raise CatalogError(
                f"the database {layer} exists and is not a warehouse layer"
            )
    for layer, description in LAYERS.items():
        comment = quoted(description)
        location = quoted(store.folder.resolve(f"_layers/{layer}"))
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {layer} COMMENT {comment} LOCATION {location} WITH {owner_clause}"
        )
        spark.sql(f"ALTER DATABASE {layer} SET {owner_clause}")
    sync_tables(store, *SPECS)
    if all(
        table_name in store
        for table_name, spec in SPECS.items()
        if spec.layer == "marts"
    ):
        for name, (description, query) in VIEW_DEFINITIONS.items():
            spark.sql(
                f"CREATE OR REPLACE VIEW marts.{name} COMMENT {quoted(description)} AS {query}"
            )


def _describe_object(
    spark: SparkSession, name: str, amount_column: str | None
) -> DataFrame:
    table = spark.catalog.getTable(name)
    return spark.table(name).agg(
        F.lit(table.database).alias("layer"),
        F.lit(table.name).alias("object_name"),
        F.lit("view" if table.tableType == "VIEW" else "table").alias("object_kind"),
        F.count("*").alias("row_count"),
        spend(amount_column or F.lit(None).cast(AMOUNT)).alias("total_spend"),
        F.lit(spark.catalog.getDatabase(table.database).description).alias(
            "layer_description"
        ),
        F.lit(table.description).alias("description"),
    )


def describe_catalog(spark: SparkSession) -> DataFrame:
    """Query the catalog for the type, row count, total spend and descriptions of each published table and view."""
    tables = {
        qualified_name(table): "total_price" if table in (STAGED, FACT) else None
        for table in SPECS
    }
    views = {f"marts.{view}": "total_spend" for view in VIEW_DEFINITIONS}
    return union_by_name(
        _describe_object(spark, name, amount_column)
        for name, amount_column in (tables | views).items()
    )
