"""Publishing the registry tables to the session catalog and listing them."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialscope.session import storage_root

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if it is absent; an existing one is kept as it is.

    A new database gets its own fresh location under the storage root, so
    files left by an earlier session's copy never collide with its tables.
    """
    _checked(name)
    if not spark.catalog.databaseExists(name):
        where = location or f"{storage_root(spark)}/databases/{name}_{uuid.uuid4().hex[:8]}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{where}'")
    return name


def publish(df: DataFrame, database: str, table: str) -> str:
    """Copy a DataFrame into ``database.table``, replacing any earlier copy.

    The replacement is an overwrite of a managed table: readers that start
    during it may see it missing, so publish outside reading windows.
    """
    qualified = f"`{_checked(database)}`.`{_checked(table)}`"
    df.write.mode("overwrite").saveAsTable(qualified)
    return qualified


def persistent_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the database's persistent tables (session views excluded), lower case."""
    return sorted(t.name.lower() for t in spark.catalog.listTables(dbName=_checked(database)) if not t.isTemporary)


def table_row_counts(spark: SparkSession, database: str) -> DataFrame:
    """One row per persistent table of the database: table_name and n_rows.

    The counts are one lazy union of per-table aggregates, so they run as a
    single job with one scan per table.
    """
    names = persistent_tables(spark, database)
    if not names:
        schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("n_rows", T.LongType())])
        return spark.createDataFrame([], schema)
    parts = [
        spark.table(f"`{database}`.`{name}`").agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows"
        )
        for name in names
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def publish_catalog(spark: SparkSession, tables: dict[str, DataFrame], database: str = "registry_db") -> DataFrame:
    """Create the database if absent, publish each table as a replaced copy, and list row counts."""
    ensure_database(spark, database)
    for name, df in tables.items():
        publish(df, database, name)
    return table_row_counts(spark, database)


PUBLISH_CATALOG_SQL = """
SELECT 'trials' AS table_name, count(*) AS n_rows FROM trials
UNION ALL
SELECT 'violations', count(*) FROM violations
"""
