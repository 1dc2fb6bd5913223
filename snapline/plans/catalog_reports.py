"""Catalog reports over the stored description ``catalog_tables`` (see :mod:`snapline.plans.lake`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapline.operators import catalog
from snapline.plans import lake
from snapline.specs import EXPORTED_TABLES, catalog_type, spec_for

DEFAULT_DATABASE = "payments_lake"


def catalog_columns(spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per column of every table in one catalog database."""
    return catalog.catalog_columns(lake.read(spark, tables_dir, "catalog_tables"), database)


CATALOG_COLUMNS_SQL = f"""
WITH t AS (SELECT DISTINCT ON (database_name, table_name) * FROM catalog_tables WHERE database_name = '{DEFAULT_DATABASE}'),
u AS (SELECT table_name, unnest(columns) AS c, generate_subscripts(columns, 1) AS position FROM t)
SELECT table_name, CAST(position AS INTEGER) AS position, c.name AS column_name, c.type AS column_type,
       coalesce(c.comment, '') AS comment FROM u"""


def catalog_spec_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, extra and retyped columns of the five exported tables in every catalog database."""
    return catalog.spec_drift(spark, lake.read(spark, tables_dir, "catalog_tables"))


_DECLARED_VALUES = ",\n  ".join(
    f"('{t}', '{f.name}', '{catalog_type(f.dataType)}')" for t in EXPORTED_TABLES for f in spec_for(t).schema.fields
)

CATALOG_SPEC_DRIFT_SQL = f"""
WITH declared(table_name, column_name, declared_type) AS (VALUES
  {_DECLARED_VALUES}),
t AS (SELECT DISTINCT ON (database_name, table_name) * FROM catalog_tables
      WHERE table_name IN (SELECT DISTINCT table_name FROM declared)),
cat AS (SELECT database_name, table_name, c.name AS column_name, c.type AS catalog_type
        FROM (SELECT database_name, table_name, unnest(columns) AS c FROM t)),
dec AS (SELECT t.database_name, d.* FROM t JOIN declared d ON d.table_name = t.table_name),
j AS (SELECT coalesce(dec.database_name, cat.database_name) AS database_name,
             coalesce(dec.table_name, cat.table_name) AS table_name,
             coalesce(dec.column_name, cat.column_name) AS column_name, dec.declared_type, cat.catalog_type
      FROM dec FULL OUTER JOIN cat ON dec.database_name = cat.database_name AND dec.table_name = cat.table_name
                                  AND dec.column_name = cat.column_name)
SELECT database_name, table_name, column_name,
       CASE WHEN catalog_type IS NULL THEN 'missing_in_catalog'
            WHEN declared_type IS NULL THEN 'extra_in_catalog'
            ELSE 'type_mismatch' END AS issue,
       declared_type, catalog_type
FROM j
WHERE catalog_type IS NULL OR declared_type IS NULL OR lower(trim(catalog_type)) <> lower(trim(declared_type))"""


def export_catalog_csv(
    spark: SparkSession, tables_dir: str, database: str = DEFAULT_DATABASE, out_dir: str | None = None
) -> DataFrame:
    """Export one database's column list as CSV (Table, Column Name, Column Type, Comment), read back.

    ``out_dir`` defaults to a new folder in the session's checkpoint folder.
    """
    import uuid

    from snapline.session import checkpoint_dir
    from snapline.sources.storage import spark_path

    out_dir = out_dir or spark_path(checkpoint_dir(spark), f"catalog-csv-{uuid.uuid4().hex[:10]}")
    catalog.export_catalog_csv(catalog_columns(spark, tables_dir, database), out_dir)
    return catalog.read_catalog_csv(spark, out_dir)


EXPORT_CATALOG_CSV_SQL = f"""
WITH c AS ({CATALOG_COLUMNS_SQL})
SELECT table_name AS "Table", column_name AS "Column Name", column_type AS "Column Type", comment AS "Comment" FROM c"""
