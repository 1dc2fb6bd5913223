"""Catalog descriptions as DataFrames ``(database_name, table_name, columns, partition_keys)``.

``columns`` and ``partition_keys`` are ``array<struct<name, type, comment>>`` in declared order, as
a metastore describes a table. A description can come from a stored table of that shape or from
the session catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DESCRIPTION_SCHEMA = (
    "database_name string, table_name string, "
    "columns array<struct<name: string, type: string, comment: string>>, "
    "partition_keys array<struct<name: string, type: string, comment: string>>"
)


def describe_session_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Describe every table of a session-catalog database (metadata calls on the driver)."""
    rows = []
    for t in spark.catalog.listTables(dbName=database):
        cols = spark.catalog.listColumns(f"`{database}`.`{t.name}`")
        data = [(c.name, c.dataType, c.description) for c in cols if not c.isPartition]
        parts = [(c.name, c.dataType, c.description) for c in cols if c.isPartition]
        rows.append((database, t.name, data, parts))
    return spark.createDataFrame(rows, DESCRIPTION_SCHEMA)
