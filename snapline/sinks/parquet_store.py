"""A warehouse of Parquet tables with all-or-nothing publishes.

Layout under the warehouse root::

    tables/<table>/v00000001-<run>/   all rows of a table
    tables/<table>/c00000002-<run>/   the rows that one load added or changed
    tables/<table>/commits/00000002   version 2: names the directories that make it up
    staging/<table>/<run>/            the batch staged by one run
    ledger/                           append-only Parquet files of loaded and undone folders

A version consists of one directory with all rows and the changes of later loads, in order. Loads write
only their changes; :meth:`ParquetWarehouse.fold` turns them into a new directory with all rows.
Files are never overwritten, so readers see the old or the new version, never a mix, and a run that
stops midway leaves the old version current. Every run stages into its own directory, so rows
staged by a stopped run can neither leak into nor collide with a later one.

All directories are hash-partitioned by key into a fixed number of files and registered as
bucketed tables, so batches join a target without shuffling it.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.operators.merge import upsert
from snapline.sources.storage import create_once, resolve, spark_path
from snapline.specs import LEDGER_SCHEMA, TableSpec

_BUCKETS = re.compile(r"-b(\d+)$")

#: Stored beside each row: the load that last added or changed it, NULL for rows from before.
CHANGED_IN = "_changed_in"


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Change:
    """What one load stored: its directory, the load's name, and whether it lists the keys of unchanged rows too."""

    name: str
    load: str
    all_keys: bool = False


@dataclass(frozen=True)
class Version:
    """A committed version of a target: its number, the directory with all rows (if any) and later changes."""

    number: int
    name: str | None
    changes: tuple[Change, ...] = ()


def _bucket_count(name: str) -> int:
    return int(_BUCKETS.search(name).group(1))


@dataclass
class ParquetWarehouse:
    """Versioned, bucketed Parquet targets, per-run staging and a ledger under one root.

    After ``fold_after`` loads, :meth:`apply_batch` folds a target's changes. With ``undoable``, loads also store the keys
    of unchanged rows, which undoing any but the last load needs, and folding leaves the last ``fold_after`` loads apart.
    """

    root: str
    buckets: int = 8
    fold_after: int = 8
    undoable: bool = False

    # -- layout -------------------------------------------------------------------------------
    def _path(self, *parts: str) -> str:
        return spark_path(self.root, *parts)

    def _fs(self) -> tuple[pafs.FileSystem, str]:
        return resolve(self.root)

    def _children(self, *parts: str) -> list[pafs.FileInfo]:
        filesystem, base = self._fs()
        path = "/".join([base, *parts])
        try:
            return filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
        except FileNotFoundError:
            return []

    def _table_name(self, table: str, version: str) -> str:
        digest = hashlib.sha1(self._path("tables", table, version).encode()).hexdigest()[:16]
        return f"snapline_{table}_{digest}"

    # -- versions -----------------------------------------------------------------------------
    def _committed(self, table: str, number: str) -> Version:
        filesystem, base = self._fs()
        with filesystem.open_input_stream(f"{base}/tables/{table}/commits/{number}") as file:
            content = json.loads(file.read())
        return Version(int(number), content["name"], tuple(Change(**c) for c in content["changes"]))

    def _numbers(self, table: str) -> list[str]:
        return sorted(e.base_name for e in self._children("tables", table, "commits") if re.fullmatch("[0-9]{8}", e.base_name))

    def versions(self, table: str) -> list[Version]:
        """Committed versions of a table, oldest first."""
        return [self._committed(table, number) for number in self._numbers(table)]

    def current_version(self, table: str) -> Version | None:
        """The committed version with the greatest number."""
        numbers = self._numbers(table)
        return self._committed(table, numbers[-1]) if numbers else None

    def _stored(self, spark: SparkSession, spec: TableSpec, name: str) -> DataFrame:
        """One directory of a target as a bucketed table (registered in the session catalog on demand)."""
        table = f"{self._table_name(spec.name, name)}_{len(spec.columns)}"  # a table that got more columns has a second entry
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{table}` ({spec.ddl()}, `{CHANGED_IN}` STRING) USING parquet "
            f"CLUSTERED BY (`{spec.key}`) SORTED BY (`{spec.key}`) INTO {_bucket_count(name)} BUCKETS "
            f"LOCATION '{self._path('tables', spec.name, name)}'"
        )
        return spark.table(f"`{table}`")

    def _with_origin(self, spark: SparkSession, spec: TableSpec, version: Version | None) -> DataFrame:
        """A version's rows with the load that last changed each."""
        parts = self._parts(spark, spec, version) if version else []
        if not parts:
            return spark.createDataFrame([], spec.schema).withColumn(CHANGED_IN, F.lit(None).cast("string"))
        return reduce(lambda rows, changes: upsert(rows, changes, spec.key), parts)

    def _parts(self, spark: SparkSession, spec: TableSpec, version: Version) -> list[DataFrame]:
        """The rows of a version's directory with all rows and the last changes after it, those that it has."""
        rows = [self._stored(spark, spec, version.name)] if version.name else []
        changes = [self._stored(spark, spec, c.name).where(F.col(CHANGED_IN).isNotNull()) for c in version.changes]
        if len(changes) < 2:
            return rows + changes
        # Only changes are shuffled; each directory holds a key at most once.
        placed = [c.select(spec.key, F.struct(F.lit(i).alias("place"), *spec.value_columns, CHANGED_IN).alias("row")) for i, c in enumerate(changes)]
        last = reduce(DataFrame.unionByName, placed).repartition(self.buckets, spec.key).groupBy(spec.key).agg(F.max_by("row", "row.place").alias("row"))
        return [*rows, last.select(spec.key, *(f"row.{c}" for c in [*spec.value_columns, CHANGED_IN]))]

    def read_version(self, spark: SparkSession, spec: TableSpec, version: Version | None) -> DataFrame:
        """One version of a target."""
        return self._with_origin(spark, spec, version).select(*spec.columns)

    def read(self, spark: SparkSession, spec: TableSpec) -> DataFrame:
        """The current version of a target (empty with the declared schema if never written)."""
        return self.read_version(spark, spec, self.current_version(spec.name))

    def read_with_origin(self, spark: SparkSession, spec: TableSpec, column: str = "changed_in") -> DataFrame:
        """The current version with the name of the load that last added or changed each row, NULL if none did."""
        return self._with_origin(spark, spec, self.current_version(spec.name)).withColumnRenamed(CHANGED_IN, column)

    def _write(self, df: DataFrame, spec: TableSpec, kind: str, number: int, run_id: str) -> str:
        """Write ``df`` into a new directory, bucketed by key, and return its name."""
        name = f"{kind}{number:08d}-{run_id}{new_run_id()[:6]}-b{self.buckets:04d}"
        if CHANGED_IN not in df.columns:
            df = df.withColumn(CHANGED_IN, F.lit(None).cast("string"))
        try:
            (
                df.select(*spec.columns, CHANGED_IN)
                .write.format("parquet")
                .bucketBy(self.buckets, spec.key)
                .sortBy(spec.key)
                .option("path", self._path("tables", spec.name, name))
                .saveAsTable(f"`{self._table_name(spec.name, name)}`")
            )
        except Exception:
            self._discard(df.sparkSession, spec.name, name)
            raise
        return name

    def _discard(self, spark: SparkSession, table: str, name: str) -> None:
        """Remove a directory that this run wrote and did not commit."""
        spark.sql(f"DROP TABLE IF EXISTS `{self._table_name(table, name)}`")
        filesystem, base_path = self._fs()
        leftover = f"{base_path}/tables/{table}/{name}"
        if filesystem.get_file_info(leftover).type == pafs.FileType.Directory:
            filesystem.delete_dir(leftover)

    def _commit(self, spark: SparkSession, spec: TableSpec, prepare: Callable[[Version], tuple[Version, list[str]] | None]) -> Version:
        """Commit what ``prepare`` makes of the current version: the next one, and the directories it wrote for it.

        Each version number can be committed once. A run that finds its number taken drops what it wrote and
        prepares again on top of the version that won, so no run's change is lost. Every such round means
        that another run got ahead, so they end. Nothing happens if there is nothing to prepare.
        """
        while True:
            current = self.current_version(spec.name) or Version(0, None)
            prepared = prepare(current)
            if prepared is None:
                return current
            version, written = prepared
            version = replace(version, number=current.number + 1)
            content = json.dumps({"name": version.name, "changes": [asdict(c) for c in version.changes]})
            if create_once(spark, self._path("tables", spec.name, "commits", f"{version.number:08d}"), content):
                return version
            for name in written:
                self._discard(spark, spec.name, name)

    def publish(self, spark: SparkSession, spec: TableSpec, merge: Callable[[DataFrame], DataFrame], run_id: str) -> Version:
        """Publish ``merge(current target)`` as a new version with all rows, all or nothing."""

        def prepare(current: Version) -> tuple[Version, list[str]]:
            name = self._write(merge(self.read_version(spark, spec, current)), spec, "v", current.number + 1, run_id)
            return Version(0, name), [name]

        return self._commit(spark, spec, prepare)

    def initialise(self, df: DataFrame, spec: TableSpec, run_id: str | None = None) -> Version:
        """Write a first version of a target from existing rows (e.g. when adopting a warehouse)."""
        return self.publish(df.sparkSession, spec, lambda _: df, run_id or new_run_id())

    # -- changes ------------------------------------------------------------------------------
    def add_changes(self, spark: SparkSession, spec: TableSpec, batch: DataFrame, run_id: str, load: str, compare: bool = True) -> Version:
        """Upsert a batch, whose keys must be checked, by storing only rows that are new or differ from the target.

        Without ``compare`` all rows are stored and the target isn't read, which suits small batches.
        """

        def prepare(current: Version) -> tuple[Version, list[str]]:
            all_keys = self.undoable or not compare
            rows = batch.select(*spec.columns).withColumn(CHANGED_IN, F.lit(load))
            rows = self._changed_rows(spark, spec, current, rows) if compare else rows.repartition(self.buckets, spec.key)
            name = self._write(rows, spec, "c", current.number + 1, run_id)
            return replace(current, changes=(*current.changes, Change(name, load, all_keys))), [name]

        return self._commit(spark, spec, prepare)

    def _changed_rows(self, spark: SparkSession, spec: TableSpec, version: Version, rows: DataFrame) -> DataFrame:
        """Rows that are new to a version or differ from it; of others only the key, if loads must be undoable.

        The rows look up their old values, so neither they nor the version's directory are shuffled.
        """
        values, old = F.struct(*spec.value_columns), []
        found = rows
        for part in self._parts(spark, spec, version):
            old.insert(0, f"_old{len(old)}")
            found = found.join(part.select(spec.key, values.alias(old[0])), spec.key, "left")
        same = values.eqNullSafe(F.coalesce(*old)) if old else F.lit(False)
        if not self.undoable:
            return found.where(~same).select(*rows.columns)
        return found.select(spec.key, *(F.when(~same, F.col(c)).alias(c) for c in rows.columns if c != spec.key))

    def fold(self, spark: SparkSession, spec: TableSpec, run_id: str, keep: int = 0) -> Version:
        """Write all rows anew, with the changes of all loads but the last ``keep``; readers notice nothing."""

        def prepare(current: Version) -> tuple[Version, list[str]] | None:
            split = len(current.changes) - keep
            if split <= 0:
                return None
            folded = self._with_origin(spark, spec, replace(current, changes=current.changes[:split]))
            name = self._write(folded, spec, "v", current.number + 1, run_id)
            return Version(0, name, current.changes[split:]), [name]

        return self._commit(spark, spec, prepare)

    def apply_batch(self, spark: SparkSession, spec: TableSpec, staged: DataFrame, run_id: str, load: str | None = None) -> Version:
        """Upsert a staged batch (its keys must already be checked); folds the changes of many loads."""
        version = self.add_changes(spark, spec, staged, run_id, load or run_id)
        if len(version.changes) >= self.fold_after * (2 if self.undoable else 1):
            version = self.fold(spark, spec, run_id, keep=self.fold_after if self.undoable else 0)
        return version

    def undo_load(self, spark: SparkSession, spec: TableSpec, load: str, run_id: str) -> Version | None:
        """Publish the target as if a load had never happened; None if there is no version yet.

        Rows that only this load had changed get their old values back; those that later loads carried
        too keep the later values. A row that a later load found unchanged moves into that load's changes.
        Raises if the load's changes are folded already. A load that stored nothing leaves the target as it is.
        """
        if self.current_version(spec.name) is None:
            return None

        def prepare(current: Version) -> tuple[Version, list[str]] | None:
            place = max((i for i, c in enumerate(current.changes) if c.load == load), default=None)
            if place is None:
                if current.name and not self._stored(spark, spec, current.name).where(F.col(CHANGED_IN) == load).isEmpty():
                    raise ValueError(f"{spec.name}: the changes of {load} are folded and can't be undone")
                return None
            later = current.changes[place + 1 :]
            if not all(c.all_keys for c in later):
                raise ValueError(f"{spec.name}: loads after {load} did not store the keys of unchanged rows")
            orphans = self._stored(spark, spec, current.changes[place].name).where(F.col(CHANGED_IN).isNotNull())
            changes, written = list(current.changes[:place]), []
            for change in later:
                rows = self._stored(spark, spec, change.name)
                unchanged = rows.where(F.col(CHANGED_IN).isNull()).select(spec.key)
                moved = orphans.join(unchanged, spec.key, "left_semi").withColumn(CHANGED_IN, F.lit(change.load))
                name = self._write(upsert(rows, moved, spec.key), spec, "c", current.number + 1, run_id)
                written.append(name)
                changes.append(replace(change, name=name))
                orphans = orphans.join(rows.select(spec.key), spec.key, "left_anti")
            return replace(current, changes=tuple(changes)), written

        return self._commit(spark, spec, prepare)

    # -- staging ------------------------------------------------------------------------------
    def staging_path(self, table: str, run_id: str) -> str:
        return self._path("staging", table, run_id)

    def stage(self, spark: SparkSession, batch: DataFrame, spec: TableSpec, run_id: str) -> DataFrame:
        """Write a batch to this run's own (new, hence empty) staging folder and read it back.

        The batch is hash-partitioned by key into the target's bucket count and stored as a
        bucketed table: this is the batch's only shuffle, since the key check and the upsert join
        then read both sides already partitioned by key.
        """
        path = self.staging_path(spec.name, run_id)
        name = self._table_name(spec.name, f"staging-{run_id}")
        (
            batch.select(*spec.columns)
            .repartition(self.buckets, spec.key)
            .write.format("parquet")
            .bucketBy(self.buckets, spec.key)
            .sortBy(spec.key)
            .option("path", path)
            .saveAsTable(f"`{name}`")
        )
        return spark.table(f"`{name}`")

    def clear_staging(self, table: str, run_id: str) -> None:
        """Remove the staging folder (and its catalog entry) this run created."""
        from pyspark.sql import SparkSession as _Session

        active = _Session.getActiveSession()
        if active is not None:
            active.sql(f"DROP TABLE IF EXISTS `{self._table_name(table, f'staging-{run_id}')}`")
        filesystem, base = self._fs()
        path = f"{base}/staging/{table}/{run_id}"
        if filesystem.get_file_info(path).type == pafs.FileType.Directory:
            filesystem.delete_dir(path)

    # -- ledger -------------------------------------------------------------------------------
    def ledger_path(self) -> str:
        return self._path("ledger")

    def _ledger_rows(self, spark: SparkSession) -> DataFrame:
        """Raw ledger rows: ``round`` counts how often a folder was undone before; ``undone`` ends a round."""
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LEDGER_SCHEMA) + ", round int, undone boolean"
        if not self._children("ledger"):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.ledger_path()).fillna({"round": 0, "undone": False})

    def read_ledger(self, spark: SparkSession) -> DataFrame:
        """``(folder_name, loaded_at)``: one row per loaded folder, the first load time kept.

        The ledger is append-only, so two runs racing to record the same folder cannot lose the
        first time; the read resolves repeats. A folder that was undone counts again once it is loaded anew.
        """
        rounds = self._ledger_rows(spark).groupBy("folder_name", "round").agg(F.min("loaded_at").alias("loaded_at"), F.max("undone").alias("undone"))
        last = rounds.groupBy("folder_name").agg(F.max_by(F.struct("loaded_at", "undone"), "round").alias("last"))
        return last.where("NOT last.undone").select("folder_name", "last.loaded_at")

    def has_folder(self, spark: SparkSession, folder: str) -> bool:
        """Whether the ledger holds ``folder``: a filter pushed into the ledger scan."""
        return not self._round(spark, folder)[1]

    def _round(self, spark: SparkSession, folder: str) -> tuple[int, bool]:
        """A folder's current round in the ledger, and whether it lacks a load."""
        row = self._ledger_rows(spark).where(F.col("folder_name") == folder).agg(F.max(F.struct("round", "undone")).alias("last")).first()["last"]
        return (0, True) if row is None else (row["round"] + row["undone"], row["undone"])

    def append_ledger(self, rows: DataFrame) -> None:
        self._append(rows.select("folder_name", F.col("loaded_at").cast("timestamp_ntz"), F.lit(0).alias("round"), F.lit(False).alias("undone")))

    def record(self, spark: SparkSession, folder: str, now: object) -> bool:
        """Add a folder to the ledger if absent; returns whether a row was added."""
        number, absent = self._round(spark, folder)
        if absent:
            self._append(spark.createDataFrame([(folder, now, number, False)], "folder_name string, loaded_at timestamp_ntz, round int, undone boolean"))
        return absent

    def remove_from_ledger(self, spark: SparkSession, folder: str) -> bool:
        """Mark a folder as undone; returns whether the ledger held it."""
        number, absent = self._round(spark, folder)
        if not absent:
            self._append(spark.createDataFrame([(folder, None, number, True)], "folder_name string, loaded_at timestamp_ntz, round int, undone boolean"))
        return not absent

    def _append(self, rows: DataFrame) -> None:
        rows.write.mode("append").parquet(self.ledger_path())
