"""Payment and customer reports over the latest complete delivery (see :mod:`snapline.plans.lake`).

SQL beside each report (DuckDB dialect) states the results that can be stated exactly; the approximate
reports are checked against exact counts by tolerance instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.operators import identity, payments, recognition, risk, sketches
from snapline.plans import lake
from snapline.plans.bucket_reports import BUCKET_CTES
from snapline.session import checkpoint_dir, ship_package


def _latest(spark: SparkSession, tables_dir: str, *tables: str) -> list[DataFrame]:
    folder = lake.latest_delivery(spark, tables_dir)
    return [lake.delivery(spark, tables_dir, t, folder) for t in tables]


def _in_latest(table: str) -> str:
    return f"(SELECT * FROM snap_{table} WHERE snapshot = (SELECT folder FROM latest))"


def revenue_by_currency_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily succeeded volume per currency (as written) in the latest delivery."""
    (charges,) = _latest(spark, tables_dir, "charges")
    return payments.revenue_by_currency_day(charges)


REVENUE_BY_CURRENCY_DAY_SQL = f"""WITH {BUCKET_CTES}
SELECT CAST(created AS DATE) AS day, currency, count(*) AS charges,
       CAST(sum(amount) AS BIGINT) AS gross_amount, CAST(sum(amount_refunded) AS BIGINT) AS refunded_amount
FROM {_in_latest("charges")} c WHERE status = 'succeeded' GROUP BY ALL"""


def rolling_7day_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing succeeded volume per currency, for each day with charges."""
    (charges,) = _latest(spark, tables_dir, "charges")
    return payments.rolling_volume(charges, 7)


ROLLING_7DAY_VOLUME_SQL = f"""WITH {BUCKET_CTES},
daily AS (SELECT currency, CAST(created AS DATE) AS day, CAST(sum(amount) AS BIGINT) AS day_amount, count(*) AS n
          FROM {_in_latest("charges")} c WHERE status = 'succeeded' AND amount IS NOT NULL GROUP BY ALL)
SELECT a.currency, a.day, a.day_amount, CAST(sum(b.day_amount) AS BIGINT) AS rolling_7d_amount,
       CAST(sum(b.n) AS BIGINT) AS rolling_7d_charges
FROM daily a JOIN daily b ON a.currency IS NOT DISTINCT FROM b.currency AND (b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day OR (a.day IS NULL AND b.day IS NULL))
GROUP BY a.currency, a.day, a.day_amount"""


def top_customers_by_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten customers with the largest succeeded amount in each currency."""
    (charges,) = _latest(spark, tables_dir, "charges")
    return payments.top_customers(charges, 10)


TOP_CUSTOMERS_BY_AMOUNT_SQL = f"""WITH {BUCKET_CTES},
totals AS (SELECT currency, customer_id, CAST(sum(amount) AS BIGINT) AS total_amount, count(*) AS charges
           FROM {_in_latest("charges")} c
           WHERE status = 'succeeded' AND customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY currency ORDER BY total_amount DESC, customer_id) AS INTEGER) AS rank
           FROM totals)
SELECT currency, rank, customer_id, total_amount, charges FROM ranked WHERE rank <= 10"""


def product_line_item_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-item usage per product, joining line items to prices to products."""
    items, prices, products = _latest(spark, tables_dir, "invoice_line_items", "prices", "products")
    return payments.product_usage(items, prices, products)


PRODUCT_LINE_ITEM_COUNTS_SQL = f"""WITH {BUCKET_CTES}
SELECT pr.id AS product_id, pr.name AS product_name, count(*) AS line_items, count(DISTINCT li.invoice_id) AS invoices,
       CAST(sum(li.amount) AS BIGINT) AS amount
FROM {_in_latest("invoice_line_items")} li
JOIN {_in_latest("prices")} p ON p.id = li.price_id
JOIN {_in_latest("products")} pr ON pr.id = p.product_id
GROUP BY pr.id, pr.name"""


def price_product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered price with its product's name."""
    prices, products = _latest(spark, tables_dir, "prices", "products")
    return payments.price_catalog(prices, products)


PRICE_PRODUCT_CATALOG_SQL = f"""WITH {BUCKET_CTES}
SELECT p.id AS price_id, p.product_id, pr.name AS product_name, p.unit_amount, p.currency, p.active
FROM {_in_latest("prices")} p LEFT JOIN (SELECT * FROM {_in_latest("products")} x WHERE id IS NOT NULL) pr
  ON pr.id = p.product_id
WHERE p.id IS NOT NULL"""


def customer_charge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: charges by status and first and last charge time."""
    (charges,) = _latest(spark, tables_dir, "charges")
    return payments.customer_summary(charges)


CUSTOMER_CHARGE_SUMMARY_SQL = f"""WITH {BUCKET_CTES}
SELECT customer_id, count(*) AS charges,
       count(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'pending') AS pending,
       min(created) AS first_created, max(created) AS last_created
FROM {_in_latest("charges")} c WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def referential_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line items pointing to no delivered price, prices pointing to no delivered product."""
    items, prices, products = _latest(spark, tables_dir, "invoice_line_items", "prices", "products")
    return payments.referential_orphans(items, prices, products)


REFERENTIAL_ORPHANS_SQL = f"""WITH {BUCKET_CTES}
SELECT 'invoice_line_items' AS table_name, id, price_id AS missing_ref FROM {_in_latest("invoice_line_items")} li
WHERE id IS NOT NULL AND price_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {_in_latest("prices")} p WHERE p.id = li.price_id)
UNION ALL
SELECT 'prices', id, product_id FROM {_in_latest("prices")} p
WHERE id IS NOT NULL AND product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {_in_latest("products")} pr WHERE pr.id = p.product_id)"""


def invoice_charge_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invoiced charges whose amount differs from their invoice's line-item total."""
    charges, items = _latest(spark, tables_dir, "charges", "invoice_line_items")
    return payments.invoice_reconciliation(charges, items)


INVOICE_CHARGE_RECONCILIATION_SQL = f"""WITH {BUCKET_CTES},
totals AS (SELECT invoice_id, CAST(sum(amount) AS BIGINT) AS line_items_amount
           FROM {_in_latest("invoice_line_items")} li WHERE invoice_id IS NOT NULL GROUP BY invoice_id)
SELECT c.id AS charge_id, c.invoice_id, c.amount AS charge_amount, t.line_items_amount,
       c.amount - t.line_items_amount AS difference
FROM {_in_latest("charges")} c LEFT JOIN totals t ON t.invoice_id = c.invoice_id
WHERE c.invoice_id IS NOT NULL
  AND (c.amount IS NULL OR t.line_items_amount IS NULL OR c.amount <> t.line_items_amount)"""


def failed_payment_recovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed charges of the latest delivery, and when the customer paid successfully within a week."""
    (charges,) = _latest(spark, tables_dir, "charges")
    return payments.failed_payment_recovery(charges)


FAILED_PAYMENT_RECOVERY_SQL = f"""WITH {BUCKET_CTES},
c AS (SELECT * FROM {_in_latest("charges")} x WHERE customer_id IS NOT NULL AND created IS NOT NULL),
f AS (SELECT row_number() OVER () AS n, * FROM c WHERE status = 'failed')
SELECT any_value(f.id) AS charge_id, any_value(f.customer_id) AS customer_id, any_value(f.amount) AS amount,
       any_value(f.created) AS failed_at, min(s.created) AS recovered_at
FROM f LEFT JOIN c s ON s.status = 'succeeded' AND s.customer_id = f.customer_id
  AND s.created > f.created AND s.created <= f.created + INTERVAL 168 HOUR
GROUP BY f.n"""


def subscription_revenue_movements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly change of billed subscription revenue by cause, up to the month of the latest delivery."""
    folder = lake.latest_delivery(spark, tables_dir)
    charges, items = (lake.delivery(spark, tables_dir, t, folder) for t in ("charges", "invoice_line_items"))
    last_month = dt.date(int(folder[:4]), int(folder[4:6]), 1) if folder else dt.date.min
    moved = payments.subscription_movements(charges, items, last_month)
    order = ["opening", "new", "expansion", "contraction", "churned", "closing"]
    return moved.select("month", "currency", *[f"{name}_amount" for name in order])


SUBSCRIPTION_REVENUE_MOVEMENTS_SQL = f"""WITH {BUCKET_CTES},
payer AS (SELECT invoice_id, min(customer_id) AS customer_id FROM {_in_latest("charges")} c
          WHERE customer_id IS NOT NULL GROUP BY invoice_id),
billed AS (SELECT customer_id, currency, CAST(date_trunc('month', period_start) AS DATE) AS month, sum(amount) AS amount
           FROM {_in_latest("invoice_line_items")} li JOIN payer USING (invoice_id)
           WHERE type = 'subscription' AND amount IS NOT NULL AND period_start IS NOT NULL GROUP BY ALL),
months AS (SELECT customer_id, currency, month FROM billed
           UNION SELECT customer_id, currency, CAST(month + INTERVAL 1 MONTH AS DATE) FROM billed),
m AS (SELECT months.month, months.currency, coalesce(a.amount, 0) AS r, coalesce(b.amount, 0) AS p
      FROM months
      LEFT JOIN billed a ON a.customer_id = months.customer_id AND a.currency IS NOT DISTINCT FROM months.currency
        AND a.month = months.month
      LEFT JOIN billed b ON b.customer_id = months.customer_id AND b.currency IS NOT DISTINCT FROM months.currency
        AND b.month + INTERVAL 1 MONTH = months.month)
SELECT month, currency, CAST(sum(p) AS BIGINT) AS opening_amount,
       CAST(coalesce(sum(r) FILTER (p = 0), 0) AS BIGINT) AS new_amount,
       CAST(coalesce(sum(r - p) FILTER (r <> 0 AND p <> 0 AND r > p), 0) AS BIGINT) AS expansion_amount,
       CAST(coalesce(sum(p - r) FILTER (r <> 0 AND p <> 0 AND r < p), 0) AS BIGINT) AS contraction_amount,
       CAST(coalesce(sum(p) FILTER (r = 0), 0) AS BIGINT) AS churned_amount,
       CAST(sum(r) AS BIGINT) AS closing_amount
FROM m WHERE month <= (SELECT CAST(strptime(folder[1:6], '%Y%m') AS DATE) FROM latest) GROUP BY month, currency"""


def customer_email_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mail keys (trimmed, lower-cased) shared by different customers."""
    (customers,) = _latest(spark, tables_dir, "customers")
    return identity.email_duplicates(customers)


_EMAIL_KEY_SQL = r"nullif(lower(regexp_replace(email, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')), '')"

CUSTOMER_EMAIL_DUPLICATES_SQL = f"""WITH {BUCKET_CTES},
k AS (SELECT DISTINCT {_EMAIL_KEY_SQL} AS email_key, id FROM {_in_latest("customers")} c WHERE id IS NOT NULL)
SELECT email_key, list_sort(list(id)) AS customer_ids, count(*) AS customers
FROM k WHERE email_key IS NOT NULL GROUP BY email_key HAVING count(*) >= 2"""


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers linked, transitively, by a shared e-mail key or phone key."""
    checkpoint_dir(spark)
    (customers,) = _latest(spark, tables_dir, "customers")
    return identity.identity_clusters(customers)


def product_name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose names match once Unicode form, case and white space are ignored."""
    ship_package(spark)
    (products,) = _latest(spark, tables_dir, "products")
    return identity.product_name_duplicates(products)


PRODUCT_NAME_DUPLICATES_SQL = rf"""WITH {BUCKET_CTES},
k AS (SELECT DISTINCT lower(regexp_replace(regexp_replace(nfc_normalize(name), '[\s\p{{Z}}]+', ' ', 'g'), '^ | $', '', 'g'))
                        AS name_key, id
      FROM {_in_latest("products")} p WHERE id IS NOT NULL AND name IS NOT NULL)
SELECT list_sort(list(id)) AS product_ids, count(*) AS products FROM k GROUP BY name_key HAVING count(*) >= 2"""


def revenue_recognition_schedule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue earned per month and currency from the latest delivery's line items, and what is still deferred."""
    (line_items,) = _latest(spark, tables_dir, "invoice_line_items")
    return recognition.recognition_schedule(line_items)


REVENUE_RECOGNITION_SCHEDULE_SQL = f"""WITH {BUCKET_CTES},
i AS (SELECT currency, CAST(amount AS HUGEINT) AS amount, CAST(period_start AS DATE) AS first,
             greatest(coalesce(date_diff('day', CAST(period_start AS DATE), CAST(period_end AS DATE)), 1), 1) AS days
      FROM {_in_latest("invoice_line_items")} li WHERE amount IS NOT NULL AND period_start IS NOT NULL),
m AS (SELECT *, CAST(unnest(generate_series(date_trunc('month', first), date_trunc('month', first + CAST(days - 1 AS INTEGER)), INTERVAL 1 MONTH)) AS DATE) AS month FROM i),
k AS (SELECT *, greatest(date_diff('day', first, month), 0) AS k0,
             least(date_diff('day', first, CAST(month + INTERVAL 1 MONTH AS DATE)), days) AS k1 FROM m)
SELECT month, currency,
       CAST(sum(sign(amount) * (abs(amount) * k1 // days) - sign(amount) * (abs(amount) * k0 // days)) AS BIGINT) AS recognized_amount,
       CAST(sum(amount - sign(amount) * (abs(amount) * k1 // days)) AS BIGINT) AS deferred_amount
FROM k GROUP BY ALL"""


def approx_distinct_customers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying customers per day (HLL sketches, bounded memory); charges without a time have no day."""
    (charges,) = _latest(spark, tables_dir, "charges")
    daily = sketches.approx_distinct_by(charges.where("created IS NOT NULL").withColumn("day", F.to_date("created")), "day", "customer_id")
    return daily.select("day", F.col("estimate").cast("bigint").alias("customers"))


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of succeeded amounts per currency."""
    (charges,) = _latest(spark, tables_dir, "charges")
    q = sketches.approx_quantiles(charges.where(F.col("status") == "succeeded"), "currency", "amount", [0.5, 0.9, 0.99])
    return q.select("currency", *[F.col("_q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_heavy_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers holding at least 1% of the latest delivery's charge rows, found in one pass."""
    ship_package(spark)
    checkpoint_dir(spark)
    (charges,) = _latest(spark, tables_dir, "charges")
    hot = sketches.heavy_hitters(charges, "customer_id", share=0.01)
    return hot.select("customer_id", F.col("approx_count").alias("approx_charges"))


AUDIT_SEED = 20240531


def audit_sample_charges(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = AUDIT_SEED) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the latest charges in every status."""
    (charges,) = _latest(spark, tables_dir, "charges")
    sampled = sketches.stratified_sample(charges, fraction, seed, "status", ["file_name", *lake.data_columns(charges)])
    return sampled.select("id", "status", "invoice_id", "created", "currency", "amount")


def delinquency_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of held-out customers from a model trained on the other customers' labels."""
    checkpoint_dir(spark)
    customers, charges = _latest(spark, tables_dir, "customers", "charges")
    return risk.train_and_score(risk.customer_features(customers, charges))
