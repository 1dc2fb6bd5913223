"""The warehouse's reporting table: every invoice line item with its product and payment state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from snapline.operators import payments
from snapline.sinks.parquet_store import ParquetWarehouse, new_run_id
from snapline.specs import CHARGES, INVOICE_LINE_ITEMS, PRICES, PRODUCTS, TableSpec

_TEXT = ("line_item_id", "invoice_id", "price_id", "product_id", "product_name", "payment_status")

REPORTING_MART = TableSpec(
    "reporting_mart",
    T.StructType([*[T.StructField(name, T.StringType()) for name in _TEXT], T.StructField("paid_at", T.TimestampNTZType())]),
    key="line_item_id",
)

#: States what :func:`build_reporting_mart` stores, over the targets as ``wh_<table>``.
REPORTING_MART_SQL = """
SELECT li.id AS line_item_id, li.invoice_id, li.price_id, p.product_id, pr.name AS product_name,
       CASE WHEN c.succeeded > 0 THEN 'succeeded' WHEN c.pending > 0 THEN 'pending' WHEN c.failed > 0 THEN 'failed' END AS payment_status,
       c.paid_at
FROM wh_invoice_line_items li
LEFT JOIN wh_prices p ON p.id = li.price_id
LEFT JOIN wh_products pr ON pr.id = p.product_id
LEFT JOIN (SELECT invoice_id, count(*) FILTER (status = 'succeeded') AS succeeded, count(*) FILTER (status = 'pending') AS pending,
                  count(*) FILTER (status = 'failed') AS failed, min(created) FILTER (status = 'succeeded') AS paid_at
           FROM wh_charges GROUP BY invoice_id) c ON c.invoice_id = li.invoice_id"""


def build_reporting_mart(spark: SparkSession, store: ParquetWarehouse) -> DataFrame:
    """Build the table from the current targets and publish it in place of the last one, all at once."""
    targets = [store.read(spark, spec) for spec in (CHARGES, INVOICE_LINE_ITEMS, PRICES, PRODUCTS)]
    store.publish(spark, REPORTING_MART, lambda _: payments.reporting_mart(*targets), new_run_id())
    return store.read(spark, REPORTING_MART)
