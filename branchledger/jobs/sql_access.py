"""SQL access to stored layers for analysts."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from branchledger.functions.parsing import quoted, text_literal
from branchledger.jobs.silver import silver_statements
from branchledger.sources.jdbc import JdbcLayer
from branchledger.sources.layers import Layer, Location, ParquetLayer
from branchledger.sources.workspace import new_scratch_path

JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"


def register_sql_views(layer: Layer, database: str) -> None:
    """Register each table of a Parquet or JDBC layer as the view `<database>.<table>`.

    The database has its own location, so dropping it or a view does not affect the layer's data,
    and queries always see the latest refresh. Catalog layers can be queried directly.
    """
    if isinstance(layer, ParquetLayer):
        sources = {
            table: f"parquet.{quoted(layer.path(table))}" for table in layer.tables()
        }
    elif isinstance(layer, JdbcLayer):
        sources = _register_jdbc_sources(layer)
    else:
        raise ValueError(
            "only Parquet and database layers need a name; query others directly"
        )
    spark = layer.spark
    location = text_literal(new_scratch_path(spark, "views"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {location}")
    for table, source in sources.items():
        view = f"{quoted(database)}.{quoted(table)}"
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM {source}")


def _register_jdbc_sources(layer: JdbcLayer) -> dict[str, str]:
    """Register a session-scoped JDBC catalog and return table references for partitioned reads."""
    spark = layer.spark
    catalog = f"database_{uuid4().hex}"
    prefix = f"spark.sql.catalog.{catalog}"
    schema = f"{catalog}.{quoted(layer.schema)}"
    options = {
        f"{prefix}.{key}": value
        for key, value in layer.database.spark_options().items()
    }
    spark.conf.set(prefix, JDBC_CATALOG)
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        tables = [
            row.tableName for row in spark.sql(f"SHOW TABLES IN {schema}").collect()
        ]
    finally:
        # The catalog is initialized by now. Unset its options so that views do not persist them,
        # as they include the password.
        for key in options:
            spark.conf.unset(key)

    def build_table_ref(table: str) -> str:
        partition_options = layer.ranges(layer.identifier(table))
        options_sql = ", ".join(
            f"{key} = {text_literal(str(value))}"
            for key, value in partition_options.items()
        )
        return f"{schema}.{quoted(table)}" + (
            f" WITH ({options_sql})" if options_sql else ""
        )

    return {table: build_table_ref(table) for table in tables}


def query_statements(
    spark: SparkSession,
    bronze: Location,
    query: str = "SELECT date FROM silver.tb_branch_financial_statement",
    silver: str | None = None,
) -> DataFrame:
    """Load the statements into silver and run a SQL query against that layer."""
    layer = ParquetLayer(spark, silver or new_scratch_path(spark, "silver"))
    silver_statements(spark, bronze, silver=layer)
    register_sql_views(layer, "silver")
    return spark.sql(query)
