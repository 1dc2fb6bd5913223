"""Declared warehouse tables: one spec drives projection, conformance, key checks, DDL and upserts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: its name, typed columns in declared order and its primary key."""

    name: str
    schema: T.StructType
    key: str = "id"

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def value_columns(self) -> list[str]:
        return [c for c in self.columns if c != self.key]

    def ddl(self) -> str:
        """Column list in Spark DDL, e.g. ``id STRING, amount BIGINT``."""
        return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in self.schema.fields)


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


S, L, TS, B = T.StringType(), T.LongType(), T.TimestampNTZType(), T.BooleanType()

CHARGES = TableSpec(
    "charges",
    _schema([("id", S), ("status", S), ("invoice_id", S), ("created", TS), ("currency", S), ("amount", L)]),
)
INVOICE_LINE_ITEMS = TableSpec(
    "invoice_line_items", _schema([("id", S), ("invoice_id", S), ("price_id", S)])
)
PRICES = TableSpec("prices", _schema([("id", S), ("product_id", S)]))
PRODUCTS = TableSpec("products", _schema([("id", S), ("name", S)]))

# The customers table as declared by the warehouse DDL: key first, then 45 columns in declared order.
CUSTOMERS = TableSpec(
    "customers",
    _schema(
        [
            ("id", S), ("account_balance", L), ("address_city", S), ("address_country", S),
            ("address_line1", S), ("address_line2", S), ("address_postal_code", S), ("address_state", S),
            ("balance", L), ("batch_timestamp", TS), ("business_vat_id", S), ("created", TS),
            ("currency", S), ("default_source_id", S), ("deleted", B), ("delinquent", B),
            ("description", S), ("discount_checkout_session", S), ("discount_coupon_id", S),
            ("discount_customer_id", S), ("discount_end", TS), ("discount_invoice", S),
            ("discount_invoice_item", S), ("discount_promotion_code_id", S), ("discount_start", TS),
            ("discount_subscription", S), ("discount_subscription_item", S), ("email", S),
            ("invoice_credit_balance", S), ("invoice_settings_default_payment_method_id", S),
            ("name", S), ("phone", S), ("preferred_locales", S), ("shipping_address_city", S),
            ("shipping_address_country", S), ("shipping_address_line1", S), ("shipping_address_line2", S),
            ("shipping_address_postal_code", S), ("shipping_address_state", S), ("shipping_name", S),
            ("shipping_phone", S), ("sources_data_id", S), ("tax_exempt", S), ("tax_info_tax_id", S),
            ("tax_info_type", S), ("tax_ip_address", S),
        ]
    ),
)

LEDGER_SCHEMA = _schema([("folder_name", S), ("loaded_at", TS)])

# Tables the sync job loads, in load order.
LOADED_TABLES: tuple[str, ...] = ("charges", "invoice_line_items", "prices", "products")

TABLE_SPECS: dict[str, TableSpec] = {
    s.name: s for s in (CHARGES, INVOICE_LINE_ITEMS, PRICES, PRODUCTS, CUSTOMERS)
}

# Exported object types found in each delivery (customers is exported but not loaded by default).
EXPORTED_TABLES: tuple[str, ...] = ("charges", "invoice_line_items", "prices", "products", "customers")


def spec_for(table: str) -> TableSpec:
    try:
        return TABLE_SPECS[table]
    except KeyError:
        raise KeyError(f"no declared table {table!r}; known: {sorted(TABLE_SPECS)}") from None


# Catalog type names for Spark types, as a metastore describes them.
CATALOG_TYPE_NAMES = {"string": "string", "bigint": "bigint", "timestamp_ntz": "timestamp", "boolean": "boolean"}


def catalog_type(dt: T.DataType) -> str:
    return CATALOG_TYPE_NAMES[dt.simpleString()]
