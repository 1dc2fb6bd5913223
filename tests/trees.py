"""Tiny bucket trees built by the tests themselves (all values are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

CHARGES = pa.schema(
    [("id", pa.string()), ("object", pa.string()), ("status", pa.string()), ("invoice_id", pa.string()),
     ("created", pa.timestamp("us")), ("currency", pa.string()), ("amount", pa.int64()), ("extra", pa.string())]
)
ITEMS = pa.schema([("id", pa.string()), ("invoice_id", pa.string()), ("price_id", pa.string()), ("amount", pa.int64())])
PRICES = pa.schema([("id", pa.string()), ("product_id", pa.string()), ("unit_amount", pa.int64())])
PRODUCTS = pa.schema([("id", pa.string()), ("name", pa.string()), ("active", pa.bool_())])
SCHEMAS = {"charges": CHARGES, "invoice_line_items": ITEMS, "prices": PRICES, "products": PRODUCTS}

T0 = dt.datetime(2024, 1, 29, 10, 0, 0)


def charge(i: str, status="succeeded", amount=100, invoice="in_1", currency="usd") -> dict:
    return {"id": i, "object": "charge", "status": status, "invoice_id": invoice, "created": T0,
            "currency": currency, "amount": amount, "extra": "x"}


def write(root: str, key: str, rows: list[dict] | None = None, schema: pa.Schema | None = None) -> None:
    """Create ``key`` under ``root``: a Parquet file of ``rows`` when a schema is given, else empty."""
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    if schema is None:
        open(path, "wb").close()
        return
    rows = rows or []
    table = pa.Table.from_pylist(rows, schema=schema) if rows else schema.empty_table()
    pq.write_table(table, path)


def delivery(root: str, folder: str, tables: dict[str, list[dict]], marker: bool = True) -> None:
    """One delivery folder with a file per table and optionally its live marker."""
    for t, rows in tables.items():
        write(root, f"{folder}/livemode/{t}/part-0.parquet", rows, SCHEMAS[t])
    if marker:
        write(root, f"{folder}/livemode/coreapi_SUCCESS")


def basic_tables(suffix: str = "") -> dict[str, list[dict]]:
    return {
        "charges": [charge("ch_1"), charge("ch_2", "pending", 250, None)],
        "invoice_line_items": [{"id": "il_1", "invoice_id": "in_1", "price_id": "price_1", "amount": 100}],
        "prices": [{"id": "price_1", "product_id": "prod_1", "unit_amount": 100}],
        "products": [{"id": "prod_1", "name": "Plan" + suffix, "active": True}],
    }


def keys_under(root: str) -> list[str]:
    out = []
    for d, _, files in os.walk(root):
        for f in files:
            out.append(os.path.relpath(os.path.join(d, f), root))
    return sorted(out)
