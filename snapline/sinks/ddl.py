"""Create the warehouse namespace: the five targets, their staging twins and the ledger."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.sources.storage import spark_path
from snapline.specs import LEDGER_SCHEMA, TABLE_SPECS, TableSpec

LEDGER = TableSpec("loaded_snapshots", LEDGER_SCHEMA, key="folder_name")


def create_statements(database: str, location: str) -> list[str]:
    """``CREATE`` statements for the namespace, the targets, staging twins and the ledger.

    Parquet tables cannot enforce keys; the key checks of the load do that work.
    """
    stmts = [f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{spark_path(location)}'"]
    for spec in TABLE_SPECS.values():
        for name in (spec.name, f"staging_{spec.name}"):
            stmts.append(
                f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({spec.ddl()}) USING parquet "
                f"LOCATION '{spark_path(location, name)}'"
            )
    stmts.append(
        f"CREATE TABLE IF NOT EXISTS `{database}`.`{LEDGER.name}` ({LEDGER.ddl()}) USING parquet "
        f"LOCATION '{spark_path(location, LEDGER.name)}'"
    )
    return stmts


def create_warehouse_tables(spark: SparkSession, database: str, location: str) -> list[str]:
    """Run the ``CREATE`` statements; returns the table names created or already present."""
    for stmt in create_statements(database, location):
        spark.sql(stmt)
    return sorted(t.name for t in spark.catalog.listTables(dbName=database))


def table_overview(spark: SparkSession, database: str) -> DataFrame:
    """One row per table and column of a database: ``(table_name, column_name, position, data_type, row_count)``."""

    def described(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.`{name}`")
        columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"))
                   for i, f in enumerate(table.schema.fields, 1)]
        counted = table.agg(F.count(F.lit(1)).alias("row_count"))
        return counted.select(F.lit(name).alias("table_name"), F.explode(F.array(*columns)).alias("c"), "row_count")

    names = sorted(t.name for t in spark.catalog.listTables(dbName=database))
    return reduce(DataFrame.unionByName, map(described, names)).select("table_name", "c.*", "row_count")
