"""Catalog operators: one row per column, CSV export, and drift against the declared specs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.specs import EXPORTED_TABLES, catalog_type, spec_for


def catalog_columns(descriptions: DataFrame, database: str | None = None) -> DataFrame:
    """``(table_name, position, column_name, column_type, comment)``; partition keys left out.

    Tables with no columns give no rows (non-outer explode); a NULL comment becomes ''.
    Repeated descriptions of the same table collapse to one.
    """
    rows = descriptions if database is None else descriptions.where(F.col("database_name") == database)
    rows = rows.dropDuplicates(["database_name", "table_name"])
    exploded = rows.select("table_name", F.posexplode("columns").alias("pos", "c"))
    return exploded.select(
        "table_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.name").alias("column_name"),
        F.col("c.type").alias("column_type"),
        F.coalesce(F.col("c.comment"), F.lit("")).alias("comment"),
    )


def export_catalog_csv(columns: DataFrame, path: str) -> None:
    """Write ``Table, Column Name, Column Type, Comment`` as standard CSV (quotes doubled, CRLF).

    The folder holds one file with one header, its rows ordered by table and position. A catalog has few rows for a
    cluster; one task sorts them, on disk if need be.
    """
    out = columns.repartition(1).sortWithinPartitions("table_name", "position").select(
        F.col("table_name").alias("Table"),
        F.col("column_name").alias("Column Name"),
        F.col("column_type").alias("Column Type"),
        F.col("comment").alias("Comment"),
    )
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", 0)
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", "")
        .option("lineSep", "\r\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported catalog CSV back (multi-line comments included).

    The export never writes NULL, so an empty field reads back as the empty string.
    """
    raw = (
        spark.read.option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .schema("`Table` string, `Column Name` string, `Column Type` string, `Comment` string")
        .csv(path)
    )
    return raw.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in raw.columns])


def declared_columns(spark: SparkSession, tables: tuple[str, ...] = EXPORTED_TABLES) -> DataFrame:
    """``(table_name, column_name, declared_type)`` of the declared specs, as catalog type names."""
    rows = [(t, f.name, catalog_type(f.dataType)) for t in tables for f in spec_for(t).schema.fields]
    return spark.createDataFrame(rows, "table_name string, column_name string, declared_type string")


def spec_drift(spark: SparkSession, descriptions: DataFrame, tables: tuple[str, ...] = EXPORTED_TABLES) -> DataFrame:
    """Columns missing from, extra in, or retyped in each database's description of the declared tables."""
    described = descriptions.dropDuplicates(["database_name", "table_name"]).where(F.col("table_name").isin(list(tables)))
    present = described.select("database_name", "table_name").distinct()
    catalog = described.select("database_name", "table_name", F.explode("columns").alias("c")).select(
        "database_name", "table_name", F.col("c.name").alias("column_name"), F.col("c.type").alias("catalog_type")
    )
    declared = present.join(declared_columns(spark, tables), "table_name")
    joined = declared.join(catalog, ["database_name", "table_name", "column_name"], "full_outer")
    issue = (
        F.when(F.col("catalog_type").isNull() & F.col("declared_type").isNotNull(), F.lit("missing_in_catalog"))
        .when(F.col("declared_type").isNull(), F.lit("extra_in_catalog"))
        .when(F.lower(F.trim("catalog_type")) != F.lower(F.trim("declared_type")), F.lit("type_mismatch"))
    )
    return joined.select(
        "database_name", "table_name", "column_name", issue.alias("issue"), "declared_type", "catalog_type"
    ).where(F.col("issue").isNotNull())
