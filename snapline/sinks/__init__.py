"""Writers: versioned Parquet warehouse tables, per-run staging, the ledger, and JDBC targets."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from snapline.specs import TableSpec


class Warehouse(Protocol):
    """What the sync job needs from a warehouse: targets, staging, publishing and a ledger."""

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame: ...

    def stage(self, spark: SparkSession, batch: DataFrame, spec: TableSpec, run_id: str) -> DataFrame: ...

    def apply_batch(self, spark: SparkSession, spec: TableSpec, staged: DataFrame, run_id: str, load: str | None = None) -> object: ...

    def clear_staging(self, table: str, run_id: str) -> None: ...

    def read_ledger(self, spark: SparkSession) -> DataFrame: ...

    def has_folder(self, spark: SparkSession, folder: str) -> bool: ...

    def append_ledger(self, rows: DataFrame) -> None: ...
