"""Reading one exported table of one delivery: ``<root>/<folder>/<mode>/<table>/*.parquet``.

The batch is the bag union of every Parquet file directly inside the table folder (not in
subfolders such as ``_temporary/``). Before Spark reads the rows, the footer of *every* file is
checked in executor tasks: Spark would otherwise fill a column missing from some files with NULL,
and an upsert would then erase stored values. Files are grouped by footer schema and each group is
conformed to the declared types with exact casts (a value that does not convert exactly fails the
read) before the groups are unioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapline.session import ship_package
from snapline.functions.keys import LIVE_MODE
from snapline.sources.storage import resolve, spark_path
from snapline.specs import TableSpec


class SnapshotTableError(Exception):
    """A snapshot table cannot be loaded: no files, a missing column or an unconvertible value."""


#: Type name of times in the old 96-bit form, which Spark reads as instants.
INT96 = "timestamp (int96)"

FOOTER_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("num_rows", T.LongType()),
    ]
)


def table_dir(root: str, folder: str, table: str, mode: str = LIVE_MODE) -> str:
    return spark_path(root, folder, mode, table)


def table_files(root: str, folder: str, table: str, mode: str = LIVE_MODE) -> list[str]:
    """Names of the ``.parquet`` files directly inside a table folder (hidden ``_``/``.`` files excluded)."""
    filesystem, base = resolve(root)
    path = f"{base}/{folder}/{mode}/{table}"
    try:
        entries = filesystem.get_file_info(pafs.FileSelector(path, recursive=False))
    except FileNotFoundError:
        return []
    return sorted(
        e.base_name
        for e in entries
        if e.type == pafs.FileType.File and e.base_name.endswith(".parquet") and not e.base_name.startswith(("_", "."))
    )


def arrow_type_name(t: pa.DataType) -> str:
    """Spark SQL name of a Parquet column's Arrow type."""
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_decimal(t):
        return f"decimal({t.precision},{t.scale})"
    named = {
        pa.int8(): "tinyint", pa.int16(): "smallint", pa.int32(): "int", pa.int64(): "bigint",
        pa.float32(): "float", pa.float64(): "double", pa.bool_(): "boolean", pa.date32(): "date",
        pa.binary(): "binary", pa.large_binary(): "binary",
    }
    return named.get(t, str(t))


def _read_footers(root: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve(root)
        for batch in batches:
            out: dict[str, list] = {"file": [], "position": [], "column_name": [], "data_type": [], "num_rows": []}
            for rel in batch.column("file").to_pylist():
                meta = pq.read_metadata(f"{base}/{rel}", filesystem=filesystem)
                schema = meta.schema.to_arrow_schema()
                stored = [meta.schema.column(i) for i in range(len(meta.schema))]
                instants = {c.path for c in stored if c.physical_type == "INT96"}
                for i, field in enumerate(schema):
                    out["file"].append(rel)
                    out["position"].append(i + 1)
                    out["column_name"].append(field.name)
                    out["data_type"].append(INT96 if field.name in instants else arrow_type_name(field.type))
                    out["num_rows"].append(meta.num_rows)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("file", pa.string()), ("position", pa.int32()), ("column_name", pa.string()),
                     ("data_type", pa.string()), ("num_rows", pa.int64())]
                ),
            )

    return run


def file_footers(spark: SparkSession, root: str, files: list[str]) -> DataFrame:
    """One row per (file, column) of each Parquet footer, read in executor tasks.

    ``files`` are paths relative to ``root``; zero-row files are included.
    """
    ship_package(spark)
    tasks = spark.sparkContext.defaultParallelism + len(files) // 256
    return spark.createDataFrame([(f,) for f in files], "file string").repartition(tasks, "file").mapInArrow(_read_footers(root), FOOTER_SCHEMA)


def scan_snapshot_table(spark: SparkSession, root: str, folder: str, table: str, mode: str = LIVE_MODE) -> DataFrame:
    """All rows of one delivery's table, as exported (no projection). No file is an error."""
    files = table_files(root, folder, table, mode)
    if not files:
        raise SnapshotTableError(f"no Parquet file in {table_dir(root, folder, table, mode)}")
    return spark.read.parquet(*[spark_path(table_dir(root, folder, table, mode), f) for f in files])


_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}

#: Text that gives a whole timestamp: date, time to the second and up to six digits after it, no zone.
FULL_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6}0*)?$"


def _exact_cast(column: str, source_type: str, target: T.DataType) -> Column:
    """Cast of a column to a declared type that fails on any value it cannot convert without loss."""
    c = F.col(f"`{column}`")
    target_name = target.simpleString()
    if target_name == source_type:
        return c
    if isinstance(target, T.LongType) and (source_type in ("float", "double") or source_type.startswith("decimal")):
        # cast(2.6 AS BIGINT) truncates even under ANSI mode; a fractional amount must fail instead.
        as_long = c.cast("bigint")
        return F.when(c.isNull() | (as_long.cast(source_type) == c), as_long).otherwise(
            F.raise_error(F.concat(F.lit(f"value of {column} is not an exact integer: "), c.cast("string")))
        ).cast("bigint")
    if isinstance(target, T.LongType) and source_type == "string":
        # Only plain decimal integer text converts ('2.6', '1e3' and 'abc' fail).
        converted = F.trim(c).try_cast("bigint")
        ok = c.isNull() | (F.trim(c).rlike(r"^[+-]?[0-9]+$") & converted.isNotNull())
        return F.when(ok, converted).otherwise(
            F.raise_error(F.concat(F.lit(f"value of {column} is not an integer: "), c))
        ).cast("bigint")
    if isinstance(target, T.BooleanType) and source_type in _INTEGRAL:
        return F.when(c.isNull() | c.isin(0, 1), c == 1).otherwise(
            F.raise_error(F.concat(F.lit(f"value of {column} is not a boolean: "), c.cast("string")))
        )
    if isinstance(target, T.TimestampNTZType) and source_type in ("timestamp", INT96):
        # Instants become UTC wall times, whatever the session's zone.
        return F.expr(f"timestampadd(MICROSECOND, unix_micros(`{column}`), TIMESTAMP_NTZ '1970-01-01 00:00:00')")
    if isinstance(target, T.TimestampNTZType) and source_type == "string":
        # A cast alone would fill in a missing month or time and drop a zone or further digits.
        converted = F.when(c.rlike(FULL_TIMESTAMP), c.try_cast(target))
        return F.when(c.isNull() | converted.isNotNull(), converted).otherwise(
            F.raise_error(F.concat(F.lit(f"value of {column} is not a full timestamp without zone: "), c))
        )
    # Everything else: a value that does not convert fails the read, whatever the session's ANSI mode.
    converted = c.try_cast(target)
    return F.when(c.isNull() | converted.isNotNull(), converted).otherwise(
        F.raise_error(F.concat(F.lit(f"value of {column} does not convert to {target_name}: "), c.cast("string")))
    )


@dataclass(frozen=True)
class ConformPlan:
    """Footer check result: file groups by schema, or the columns missing from some files."""

    groups: list[tuple[dict[str, str], list[str]]]
    missing: dict[str, list[str]]
    files: int


def plan_conform(footers: DataFrame, spec: TableSpec) -> ConformPlan:
    """Check that every file carries every declared column and group the files by their types.

    Only the per-file (column, type) signatures of the declared columns reach the driver.
    """
    declared = F.col("column_name").isin(spec.columns)
    per_file = footers.groupBy("file").agg(F.sort_array(F.collect_list(F.when(declared, F.struct("column_name", "data_type")))).alias("sig"))
    signatures = [
        ({e["column_name"]: e["data_type"] for e in row["sig"]}, row["files"])
        for row in per_file.groupBy("sig").agg(F.collect_list("file").alias("files")).collect()
    ]
    groups: list[tuple[dict[str, str], list[str]]] = []
    missing: dict[str, list[str]] = {}
    total = 0
    for types, files in signatures:
        files = sorted(files)
        total += len(files)
        absent = [c for c in spec.columns if c not in types]
        for f in files if absent else []:
            missing[f] = absent
        groups.append((types, files))
    return ConformPlan(groups, missing, total)


def _check_digits(root: str, columns: list[str]):
    """Fails on times stored as INT96 with digits below a microsecond, which Spark would cut off."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve(root)
        for batch in batches:
            for rel in batch.column("file").to_pylist():
                read = lambda unit: pq.ParquetFile(f"{base}/{rel}", filesystem=filesystem, coerce_int96_timestamp_unit=unit).iter_batches(columns=columns)
                for fine, coarse in zip(read("ns"), read("us")):
                    for name, exact, cut in zip(columns, fine.columns, coarse.columns):
                        micros = cut.cast(pa.int64()).drop_null().to_numpy()
                        nanos = exact.cast(pa.int64()).drop_null().to_numpy()
                        # Years that nanoseconds can't hold wrap around; they aren't judged.
                        if ((nanos % 1000 != 0) & (abs(micros) < 2**63 // 1000)).any():
                            raise SnapshotTableError(f"a value of {name} in {rel} has digits below a microsecond")
            yield batch

    return run


def read_conformed(
    spark: SparkSession, root: str, folder: str, table: str, spec: TableSpec, mode: str = LIVE_MODE
) -> DataFrame:
    """The declared columns of one delivery's table, in declared types; raises on a bad file."""
    files = table_files(root, folder, table, mode)
    if not files:
        raise SnapshotTableError(f"no Parquet file in {table_dir(root, folder, table, mode)}")
    return _conform_files(spark, root, [f"{folder}/{mode}/{table}/{f}" for f in files], spec).select(*spec.columns)


def read_deliveries(
    spark: SparkSession, root: str, folders: tuple[str, ...], table: str, spec: TableSpec, mode: str = LIVE_MODE
) -> DataFrame:
    """Like :func:`read_conformed` for a table of several deliveries, with each row's ``folder``.

    One job checks all footers, however many deliveries there are. Those without files of the table add no row.
    """
    files = [f"{folder}/{mode}/{table}/{f}" for folder in folders for f in table_files(root, folder, table, mode)]
    if not files:
        return spark.createDataFrame([], spec.schema).withColumn("folder", F.lit(""))
    return _conform_files(spark, root, files, spec)


def _conform_files(spark: SparkSession, root: str, files: list[str], spec: TableSpec) -> DataFrame:
    """The declared columns of a table's files, given relative to the root, and the top-level ``folder`` of each row."""
    plan = plan_conform(file_footers(spark, root, files), spec)
    if plan.missing:
        first = min(plan.missing)
        base = first.rpartition("/")[0]
        beside = sum(f.rpartition("/")[0] == base for f in plan.missing)
        raise SnapshotTableError(
            f"{beside} file(s) of {spark_path(root, base)} lack declared column(s); e.g. {first}: {plan.missing[first]}"
        )
    parts = []
    for types, group_files in plan.groups:
        instants = [f.name for f in spec.schema.fields if types[f.name] == INT96 and isinstance(f.dataType, T.TimestampNTZType)]
        if instants:
            listed = spark.createDataFrame([(f,) for f in group_files], "file string").repartition(len(group_files), "file")
            listed.mapInArrow(_check_digits(root, instants), "file string").count()
        df = spark.read.parquet(*[spark_path(root, f) for f in group_files])
        path = F.split(df.metadataColumn("_metadata")["file_path"], "/")
        parts.append(
            df.select(
                *[_exact_cast(f.name, types[f.name], f.dataType).alias(f.name) for f in spec.schema.fields],
                F.element_at(path, -1 - files[0].count("/")).alias("folder"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conform_frame(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Conform an in-memory frame (one schema) to a declared spec; raises on a missing column."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    absent = [c for c in spec.columns if c not in present]
    if absent:
        raise SnapshotTableError(f"missing declared column(s): {absent}")
    return df.select(*[_exact_cast(f.name, present[f.name], f.dataType).alias(f.name) for f in spec.schema.fields])
