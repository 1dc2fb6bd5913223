"""Conformance of delivered files to the declared types, and the catalog export."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapline.operators import catalog
from snapline.sources.snapshot_scan import SnapshotTableError, read_conformed
from snapline.specs import spec_for
from trees import write

TEXT = pa.schema([("amount", pa.string()), ("created", pa.string()), ("currency", pa.string()), ("invoice_id", pa.string()),
                  ("status", pa.string()), ("id", pa.string()), ("note", pa.string())])


def _text_row(i, amount="12", created="2024-01-30 06:00:00.123456"):
    return {"amount": amount, "created": created, "currency": "usd", "invoice_id": None, "status": "paid", "id": i, "note": "n"}


def test_shuffled_text_columns_convert_exactly(spark, workdir):
    write(workdir, "2024013006/livemode/charges/a.parquet", [_text_row("ch_1"), _text_row("ch_2", str(2**63 - 1))], TEXT)
    typed = pa.schema([("id", pa.string()), ("status", pa.string()), ("invoice_id", pa.string()),
                       ("created", pa.timestamp("us")), ("currency", pa.string()), ("amount", pa.int64())])
    write(workdir, "2024013006/livemode/charges/b.parquet",
          [{"id": "ch_3", "status": "s", "invoice_id": "in", "created": dt.datetime(2024, 1, 1), "currency": "eur", "amount": -3}], typed)
    df = read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges"))
    assert df.columns == spec_for("charges").columns
    got = {r["id"]: (r["amount"], r["created"], r["invoice_id"]) for r in df.collect()}
    assert got == {
        "ch_1": (12, dt.datetime(2024, 1, 30, 6, 0, 0, 123456), None),
        "ch_2": (2**63 - 1, dt.datetime(2024, 1, 30, 6, 0, 0, 123456), None),
        "ch_3": (-3, dt.datetime(2024, 1, 1), "in"),
    }


@pytest.mark.parametrize("amount", ["2.6", "abc", "1e3"])
def test_unconvertible_text_fails_the_table(spark, workdir, amount):
    write(workdir, "2024013006/livemode/charges/a.parquet", [_text_row("ch_1", amount)], TEXT)
    with pytest.raises(Exception):
        read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")).collect()


@pytest.mark.parametrize("created", ["30/01/2024", "2024", "2024-01-30", "2024-01-30 06:00:00+05:00", "2024-01-30 06:00:00Z",
                                     "2024-01-30 06:00:00.123456789", "2024-02-30 06:00:00"])
def test_timestamp_text_that_is_not_exact_fails(spark, workdir, created):
    write(workdir, "2024013006/livemode/charges/a.parquet", [_text_row("ch_1", created=created)], TEXT)
    with pytest.raises(Exception):
        read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")).collect()


def test_fractional_double_amount_fails_but_whole_converts(spark, workdir):
    schema = pa.schema([("id", pa.string()), ("status", pa.string()), ("invoice_id", pa.string()),
                        ("created", pa.timestamp("us")), ("currency", pa.string()), ("amount", pa.float64())])
    base = {"id": "ch_1", "status": "s", "invoice_id": None, "created": None, "currency": "usd"}
    write(workdir, "2024013006/livemode/charges/a.parquet", [{**base, "amount": 7.0}], schema)
    assert read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")).collect()[0]["amount"] == 7
    write(workdir, "2024013007/livemode/charges/a.parquet", [{**base, "amount": 2.6}], schema)
    with pytest.raises(Exception):
        read_conformed(spark, workdir, "2024013007", "charges", spec_for("charges")).collect()


def test_old_timestamps_convert_unless_digits_would_be_lost(spark, workdir):
    spec = spec_for("charges")

    def deliver(folder: str, created: list[int]) -> None:
        columns = {"id": [f"ch_{i}" for i in range(len(created))], "status": ["s"] * len(created), "invoice_id": [None] * len(created),
                   "created": pa.array(created, pa.timestamp("ns")), "currency": ["usd"] * len(created), "amount": [1] * len(created)}
        os.makedirs(f"{workdir}/{folder}/livemode/charges")
        table = pa.table(columns).set_column(2, "invoice_id", pa.array([None] * len(created), pa.string()))
        pq.write_table(table, f"{workdir}/{folder}/livemode/charges/a.parquet", use_deprecated_int96_timestamps=True)

    deliver("2024013006", [1_000, 1_700_000_000_123_456_000, None])
    got = sorted(r["created"] or dt.datetime.max for r in read_conformed(spark, workdir, "2024013006", "charges", spec).collect())
    assert got == [dt.datetime(1970, 1, 1, 0, 0, 0, 1), dt.datetime(2023, 11, 14, 22, 13, 20, 123456), dt.datetime.max]
    deliver("2024013018", [1_000, 1_700_000_000_123_456_789])
    with pytest.raises(Exception, match="below a microsecond"):
        read_conformed(spark, workdir, "2024013018", "charges", spec)


def test_no_files_is_an_error(spark, workdir):
    os.makedirs(os.path.join(workdir, "2024013006/livemode/charges"))
    with pytest.raises(SnapshotTableError):
        read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges"))


def test_customers_spec_conforms(spark, workdir):
    spec = spec_for("customers")
    assert len(spec.columns) == 46 and spec.columns[0] == "id"
    assert {f.name for f in spec.schema.fields if f.dataType.simpleString() == "boolean"} == {"deleted", "delinquent"}


DESCRIPTION = [
    ("db", "b_table", [("id", "string", None), ("note", "string", 'says "hi", twice\nthen\r\nmore'), ("é", "map<string,array<int>>", "")],
     [("dt", "string", "partition")]),
    ("db", "a_table", [("x", "bigint", "  padded  ")], []),
    ("db", "empty", [], []),
    ("other", "a_table", [("y", "string", "c")], []),
]


def test_catalog_columns_and_csv_round_trip(spark, workdir):
    schema = "database_name string, table_name string, columns array<struct<name:string,type:string,comment:string>>, partition_keys array<struct<name:string,type:string,comment:string>>"
    described = spark.createDataFrame(DESCRIPTION, schema)
    cols = catalog.catalog_columns(described, "db")
    got = sorted(tuple(r) for r in cols.collect())
    assert got == [
        ("a_table", 1, "x", "bigint", "  padded  "),
        ("b_table", 1, "id", "string", ""),
        ("b_table", 2, "note", "string", 'says "hi", twice\nthen\r\nmore'),
        ("b_table", 3, "é", "map<string,array<int>>", ""),
    ]
    out = os.path.join(workdir, "catalog_csv")
    catalog.export_catalog_csv(cols, out)
    back = catalog.read_catalog_csv(spark, out)
    assert back.columns == ["Table", "Column Name", "Column Type", "Comment"]
    assert sorted(tuple(r) for r in back.collect()) == [(a, c, d, e) for a, _, c, d, e in got]
    text = "".join(open(os.path.join(out, f), encoding="utf-8", newline="").read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    assert '"says ""hi"", twice' in text and "\r\n" in text


def test_spec_drift_finds_missing_extra_and_retyped(spark):
    schema = "database_name string, table_name string, columns array<struct<name:string,type:string,comment:string>>, partition_keys array<struct<name:string,type:string,comment:string>>"
    described = spark.createDataFrame(
        [("db", "prices", [("id", "STRING ", None), ("product_id", "bigint", None), ("nickname", "string", None)], [])], schema
    )
    got = sorted(tuple(r) for r in catalog.spec_drift(spark, described).collect())
    assert got == [
        ("db", "prices", "nickname", "extra_in_catalog", None, "string"),
        ("db", "prices", "product_id", "type_mismatch", "string", "bigint"),
    ]


def test_create_warehouse_tables(spark, workdir):
    from snapline.sinks.ddl import create_warehouse_tables

    names = create_warehouse_tables(spark, "finance_test", os.path.join(workdir, "finance"))
    assert names == sorted(
        ["charges", "customers", "invoice_line_items", "prices", "products", "loaded_snapshots",
         "staging_charges", "staging_customers", "staging_invoice_line_items", "staging_prices", "staging_products"]
    )
    cols = spark.catalog.listColumns("finance_test.customers")
    assert len(cols) == 46 and [c.dataType for c in cols if c.name in ("deleted", "delinquent")] == ["boolean", "boolean"]


def test_describe_session_catalog_leaves_partition_columns_out(spark, workdir):
    from snapline.sources.catalog import describe_session_catalog

    spark.sql("CREATE DATABASE IF NOT EXISTS cat_test")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS cat_test.t (a STRING COMMENT 'the a', b BIGINT, dt STRING) USING parquet "
        f"PARTITIONED BY (dt) LOCATION '{os.path.join(workdir, 't')}'"
    )
    row = describe_session_catalog(spark, "cat_test").collect()[0]
    assert [(c["name"], c["type"], c["comment"]) for c in row["columns"]] == [("a", "string", "the a"), ("b", "bigint", None)]
    assert [c["name"] for c in row["partition_keys"]] == ["dt"]
    cols = catalog.catalog_columns(describe_session_catalog(spark, "cat_test"))
    assert [tuple(r) for r in cols.collect()] == [("t", 1, "a", "string", "the a"), ("t", 2, "b", "bigint", "")]


def test_bad_timestamp_fails_even_without_ansi_mode(spark, workdir):
    write(workdir, "2024013006/livemode/charges/a.parquet", [_text_row("ch_1", created="not a time")], TEXT)
    saved = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", saved)


def test_integer_text_beyond_64_bits_fails(spark, workdir):
    write(workdir, "2024013006/livemode/charges/a.parquet", [_text_row("ch_1", str(2**63))], TEXT)
    with pytest.raises(Exception):
        read_conformed(spark, workdir, "2024013006", "charges", spec_for("charges")).collect()


@pytest.mark.parametrize("how", ["instant", "int96"])
def test_instants_become_utc_wall_times_in_any_session_zone(spark, workdir, how):
    at = dt.datetime(2024, 11, 3, 5, 30, 0, 7)  # falls into the hour that New York repeats
    zone = "UTC" if how == "instant" else None
    charges = pa.table({"id": ["ch_1"], "status": ["s"], "invoice_id": ["in"], "created": pa.array([at], pa.timestamp("us", zone)), "currency": ["usd"], "amount": [1]})
    folder = os.path.join(workdir, "2024110306/livemode/charges")
    os.makedirs(folder)
    pq.write_table(charges, f"{folder}/a.parquet", use_deprecated_int96_timestamps=how == "int96")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = read_conformed(spark, workdir, "2024110306", "charges", spec_for("charges")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0]["created"] == at


def test_a_large_catalog_gives_one_file(spark, workdir):
    columns = spark.range(600_000).selectExpr(
        "concat('t', lpad(id % 600, 3, '0')) AS table_name", "CAST(id / 600 AS int) + 1 AS position", "concat('c', id) AS column_name", "'string' AS column_type", "'' AS comment"
    )
    out = os.path.join(workdir, "catalog")
    catalog.export_catalog_csv(columns, out)
    (name,) = [f for f in os.listdir(out) if f.endswith(".csv")]
    with open(os.path.join(out, name), encoding="utf-8") as file:
        lines = file.read().splitlines()
    assert len(lines) == 600_001 and sum("Column Name" in line for line in lines) == 1
    assert lines[1].startswith("t000,c0,") and lines[2].startswith("t000,c600,") and lines[-1].startswith("t599,c599999,")
