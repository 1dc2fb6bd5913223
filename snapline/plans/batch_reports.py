"""Reports over delivered batches and warehouse targets: projections, key checks, upserts, history.

Each report takes ``(spark, tables_dir)`` (see :mod:`snapline.plans.lake`). "The latest delivery"
is the newest complete folder of the listing. SQL beside each report (DuckDB dialect) states its result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.keys import snapshot_hour
from snapline.operators import history, keys, merge, profile
from snapline.plans import lake
from snapline.plans.bucket_reports import BUCKET_CTES
from snapline.session import checkpoint_dir
from snapline.sources.snapshot_scan import conform_frame
from snapline.sources.storage import spark_path
from snapline.specs import EXPORTED_TABLES, LOADED_TABLES, spec_for


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def latest_batch(spark: SparkSession, tables_dir: str, table: str, snapshot: str | None = None) -> DataFrame:
    """The latest delivery (or ``snapshot``) of a table projected onto its declared columns and types."""
    return conform_frame(lake.delivery(spark, tables_dir, table, snapshot), spec_for(table))


def project_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_batch(spark, tables_dir, "charges")


def project_invoice_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_batch(spark, tables_dir, "invoice_line_items")


def project_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_batch(spark, tables_dir, "prices")


def project_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_batch(spark, tables_dir, "products")


def _project_sql(table: str) -> str:
    cols = ", ".join(spec_for(table).columns)
    return f"WITH {BUCKET_CTES} SELECT {cols} FROM snap_{table} WHERE snapshot = (SELECT folder FROM latest)"


PROJECT_CHARGES_SQL = _project_sql("charges")
PROJECT_INVOICE_LINE_ITEMS_SQL = _project_sql("invoice_line_items")
PROJECT_PRICES_SQL = _project_sql("prices")
PROJECT_PRODUCTS_SQL = _project_sql("products")


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL or repeated ids in every delivery of the four loaded tables."""
    frames = [
        keys.key_violations(lake.read(spark, tables_dir, f"snap_{t}"), "id", by=("snapshot",)).select(
            "snapshot", F.lit(t).alias("table_name"), "id", "row_count"
        )
        for t in LOADED_TABLES
    ]
    return _union(frames)


KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot, '{t}' AS table_name, id, count(*) AS row_count FROM snap_{t} "
    f"GROUP BY snapshot, id HAVING id IS NULL OR count(*) > 1"
    for t in LOADED_TABLES
)


def quarantine_bad_keys(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split every line-item delivery into clean rows and quarantined rows (NULL or repeated id).

    Both sides are written (clean rows partitioned by snapshot) under ``out_dir``, by default a
    new folder in the session's checkpoint folder; the quarantined rows are returned.
    """
    rows = lake.read(spark, tables_dir, "snap_invoice_line_items").select("snapshot", "id", "invoice_id", "price_id")
    clean, bad = keys.split_bad_keys(rows, "id", by=("snapshot",))
    if out_dir is None:
        import uuid

        out_dir = spark_path(checkpoint_dir(spark), f"quarantine-{uuid.uuid4().hex[:10]}")
    clean.write.partitionBy("snapshot").parquet(spark_path(out_dir, "clean"))
    bad.write.parquet(spark_path(out_dir, "quarantine"))
    return spark.read.parquet(spark_path(out_dir, "quarantine")).select(
        "snapshot", "id", "invoice_id", "price_id", "reason"
    )


QUARANTINE_BAD_KEYS_SQL = """
WITH counted AS (SELECT snapshot, id, invoice_id, price_id,
                        count(*) OVER (PARTITION BY snapshot, id) AS n FROM snap_invoice_line_items)
SELECT snapshot, id, invoice_id, price_id, CASE WHEN id IS NULL THEN 'null_id' ELSE 'repeated_id' END AS reason
FROM counted WHERE id IS NULL OR n > 1"""


def upsert_latest(spark: SparkSession, tables_dir: str, table: str, snapshot: str | None = None) -> DataFrame:
    """The warehouse target after applying the latest batch (unchanged if its keys are bad)."""
    spec = spec_for(table)
    target = lake.read(spark, tables_dir, f"wh_{table}").select(*spec.columns)
    batch = latest_batch(spark, tables_dir, table, snapshot)
    if not keys.check_keys(batch, spec.key).ok:
        return target
    return merge.upsert(target, batch, spec.key)


def upsert_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_latest(spark, tables_dir, "charges")


def upsert_invoice_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_latest(spark, tables_dir, "invoice_line_items")


def upsert_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_latest(spark, tables_dir, "prices")


def upsert_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upsert_latest(spark, tables_dir, "products")


def _batch_cte(table: str) -> str:
    cols = ", ".join(spec_for(table).columns)
    return f"batch AS (SELECT {cols} FROM snap_{table} WHERE snapshot = (SELECT folder FROM latest))"


def _upsert_sql(table: str) -> str:
    cols = ", ".join(spec_for(table).columns)
    return f"""WITH {BUCKET_CTES}, {_batch_cte(table)},
bad AS (SELECT count(*) AS n FROM (SELECT id FROM batch GROUP BY id HAVING id IS NULL OR count(*) > 1))
SELECT {cols} FROM batch WHERE (SELECT n FROM bad) = 0
UNION ALL
SELECT {cols} FROM wh_{table} t WHERE (SELECT n FROM bad) > 0 OR t.id NOT IN (SELECT id FROM batch)"""


UPSERT_CHARGES_SQL = _upsert_sql("charges")
UPSERT_INVOICE_LINE_ITEMS_SQL = _upsert_sql("invoice_line_items")
UPSERT_PRICES_SQL = _upsert_sql("prices")
UPSERT_PRODUCTS_SQL = _upsert_sql("products")


def upsert_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per loaded table: ids the latest batch inserts, updates, leaves unchanged, and target ids kept."""
    frames = []
    latest = lake.latest_delivery(spark, tables_dir)
    for t in LOADED_TABLES:
        spec = spec_for(t)
        target = lake.read(spark, tables_dir, f"wh_{t}").select(*spec.columns)
        summary = merge.change_summary(target, latest_batch(spark, tables_dir, t, latest), spec.columns, spec.key)
        frames.append(summary.select(F.lit(t).alias("table_name"), "*"))
    return _union(frames)


def _summary_sql(table: str) -> str:
    values = spec_for(table).value_columns
    differs = " OR ".join(f"b.{c} IS DISTINCT FROM t.{c}" for c in values)
    return f"""(WITH {BUCKET_CTES}, {_batch_cte(table)}
SELECT '{table}' AS table_name,
       count(*) FILTER (WHERE t.id IS NULL) AS inserted,
       count(*) FILTER (WHERE t.id IS NOT NULL AND b.id IS NOT NULL AND ({differs})) AS updated,
       count(*) FILTER (WHERE t.id IS NOT NULL AND b.id IS NOT NULL AND NOT ({differs})) AS unchanged,
       count(*) FILTER (WHERE b.id IS NULL AND t.id IS NOT NULL) AS kept
FROM batch b FULL OUTER JOIN wh_{table} t ON b.id = t.id)"""


UPSERT_CHANGE_SUMMARY_SQL = "\nUNION ALL\n".join(_summary_sql(t) for t in LOADED_TABLES)


def charge_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each charge id the latest batch inserts or changes, with the changed columns in declared order."""
    spec = spec_for("charges")
    target = lake.read(spark, tables_dir, "wh_charges").select(*spec.columns)
    return merge.change_log(target, latest_batch(spark, tables_dir, "charges"), spec.columns, spec.key)


CHARGE_CHANGE_LOG_SQL = f"""WITH {BUCKET_CTES}, {_batch_cte("charges")}
SELECT b.id,
       CASE WHEN t.id IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       CASE WHEN t.id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         {", ".join(f"CASE WHEN b.{c} IS DISTINCT FROM t.{c} THEN '{c}' END" for c in spec_for("charges").value_columns)}
       ], lambda x: x IS NOT NULL) END AS changed_columns
FROM batch b LEFT JOIN wh_charges t ON b.id = t.id
WHERE t.id IS NULL OR {" OR ".join(f"b.{c} IS DISTINCT FROM t.{c}" for c in spec_for("charges").value_columns)}"""


def replay_snapshot_history(spark: SparkSession, tables_dir: str, table: str = "invoice_line_items") -> DataFrame:
    """A target rebuilt from empty by upserting every complete delivery in name order.

    Deliveries with a NULL or repeated id are skipped entirely, as a sync would reject them.
    """
    spec = spec_for(table)
    rows = lake.read(spark, tables_dir, f"snap_{table}")
    complete = rows.where(F.col("snapshot").isin(lake.complete_deliveries(spark, tables_dir)))
    valid = [r["snapshot"] for r in history.batches_with_clean_keys(complete, spec.key).collect()]
    return history.replay_latest_values(rows.select("snapshot", *spec.columns), valid, spec.columns, spec.key)


REPLAY_SNAPSHOT_HISTORY_SQL = f"""WITH {BUCKET_CTES},
applied AS (SELECT * FROM snap_invoice_line_items WHERE snapshot IN (SELECT folder FROM complete)),
bad AS (SELECT DISTINCT snapshot FROM applied GROUP BY snapshot, id HAVING id IS NULL OR count(*) > 1),
good AS (SELECT * FROM applied WHERE snapshot NOT IN (SELECT snapshot FROM bad)),
ranked AS (SELECT id, invoice_id, price_id, row_number() OVER (PARTITION BY id ORDER BY snapshot DESC) AS r FROM good)
SELECT id, invoice_id, price_id FROM ranked WHERE r = 1"""


def charge_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per version of each charge across the complete deliveries, with validity intervals."""
    spec = spec_for("charges")
    complete = lake.complete_deliveries(spark, tables_dir)
    delivered_at = F.transform(F.lit(complete).cast("array<string>"), snapshot_hour)
    rows = lake.read(spark, tables_dir, "snap_charges").where(F.col("snapshot").isin(complete))
    numbered = rows.select(*spec.columns, history.delivery_number(complete).alias("seq"))
    return merge.version_history(numbered, delivered_at, spec.columns, spec.key)


CHARGE_HISTORY_SCD2_SQL = f"""WITH {BUCKET_CTES},
deliveries AS (SELECT folder, row_number() OVER (ORDER BY folder) AS seq,
                      try_strptime(folder, '%Y%m%d%H') AS delivered_at FROM complete),
r AS (SELECT DISTINCT c.id, c.status, c.invoice_id, c.created, c.currency, c.amount, d.seq
      FROM snap_charges c JOIN deliveries d ON c.snapshot = d.folder),
l AS (SELECT *, lag(seq) OVER w AS p_seq, lag(status) OVER w AS p_status, lag(invoice_id) OVER w AS p_invoice_id,
             lag(created) OVER w AS p_created, lag(currency) OVER w AS p_currency, lag(amount) OVER w AS p_amount
      FROM r WINDOW w AS (PARTITION BY id ORDER BY seq)),
s AS (SELECT *, CASE WHEN p_seq = seq - 1 AND status IS NOT DISTINCT FROM p_status
                      AND invoice_id IS NOT DISTINCT FROM p_invoice_id AND created IS NOT DISTINCT FROM p_created
                      AND currency IS NOT DISTINCT FROM p_currency AND amount IS NOT DISTINCT FROM p_amount
                     THEN 0 ELSE 1 END AS st FROM l),
v AS (SELECT *, sum(st) OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS ver FROM s),
g AS (SELECT id, ver, any_value(status) AS status, any_value(invoice_id) AS invoice_id, any_value(created) AS created,
             any_value(currency) AS currency, any_value(amount) AS amount, min(seq) AS f, max(seq) AS m
      FROM v GROUP BY id, ver)
SELECT g.id, g.status, g.invoice_id, g.created, g.currency, g.amount,
       d1.delivered_at AS valid_from, d2.delivered_at AS valid_to, d2.delivered_at IS NULL AS is_current
FROM g JOIN deliveries d1 ON d1.seq = g.f LEFT JOIN deliveries d2 ON d2.seq = g.m + 1"""


def snapshot_table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery and exported table: rows, distinct ids, NULL ids and files."""
    frames = [
        profile.table_profile(lake.read(spark, tables_dir, f"snap_{t}")).select(
            "snapshot", F.lit(t).alias("table_name"), "row_count", "distinct_ids", "null_ids", "files"
        )
        for t in EXPORTED_TABLES
    ]
    return _union(frames)


SNAPSHOT_TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT snapshot, '{t}' AS table_name, count(*) AS row_count, count(DISTINCT id) AS distinct_ids, "
    f"count(*) FILTER (WHERE id IS NULL) AS null_ids, count(DISTINCT file_name) AS files FROM snap_{t} GROUP BY snapshot"
    for t in EXPORTED_TABLES
)


def column_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every exported column in the latest delivery of each table."""
    latest = lake.latest_delivery(spark, tables_dir)
    frames = []
    for t in EXPORTED_TABLES:
        rows = lake.delivery(spark, tables_dir, t, latest)
        frames.append(
            profile.null_profile(rows, lake.data_columns(rows)).select(
                F.lit(t).alias("table_name"), "column_name", "null_count", "row_count"
            )
        )
    return _union(frames)


def vanished_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids present in one complete delivery and absent from the next, for the five exported tables."""
    complete = lake.complete_deliveries(spark, tables_dir)
    frames = [
        history.vanished_ids(lake.read(spark, tables_dir, f"snap_{t}"), complete).select(
            F.lit(t).alias("table_name"), "id", "last_seen", "missing_from"
        )
        for t in EXPORTED_TABLES
    ]
    return _union(frames)


_PAIRS_CTE = """seqd AS (SELECT folder, row_number() OVER (ORDER BY folder) AS seq FROM complete),
pairs AS (SELECT a.folder AS earlier, b.folder AS later FROM seqd a JOIN seqd b ON b.seq = a.seq + 1)"""

VANISHED_IDS_SQL = "\nUNION ALL\n".join(
    f"""(WITH {BUCKET_CTES}, {_PAIRS_CTE}
SELECT DISTINCT '{t}' AS table_name, e.id, p.earlier AS last_seen, p.later AS missing_from
FROM snap_{t} e JOIN pairs p ON e.snapshot = p.earlier
WHERE e.id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM snap_{t} l WHERE l.snapshot = p.later AND l.id = e.id))"""
    for t in EXPORTED_TABLES
)


def charge_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How charge statuses move between consecutive complete deliveries."""
    return history.status_transitions(lake.read(spark, tables_dir, "snap_charges"), lake.complete_deliveries(spark, tables_dir))


CHARGE_STATUS_TRANSITIONS_SQL = f"""WITH {BUCKET_CTES}, {_PAIRS_CTE}
SELECT p.earlier AS from_snapshot, p.later AS to_snapshot, a.status AS from_status, b.status AS to_status,
       count(*) AS charges
FROM pairs p JOIN snap_charges a ON a.snapshot = p.earlier JOIN snap_charges b ON b.snapshot = p.later AND b.id = a.id
WHERE a.status IS DISTINCT FROM b.status
GROUP BY ALL"""


def delivery_size_trend(spark: SparkSession, tables_dir: str, shrink_below: float = 0.5) -> DataFrame:
    """Per exported table and complete delivery: files, bytes, rows, and the change from the previous one.

    Files and bytes come from the listing (``.parquet`` keys directly in ``<folder>/livemode/<table>/``),
    rows from the delivered tables. ``shrunk`` flags a delivery whose rows fall below
    ``shrink_below`` times the previous complete delivery's, an early sign of a broken export. A table
    of which a delivery has no files counts as empty there.
    """
    from pyspark.sql import Window

    keys = lake.listing(spark, tables_dir).select(
        F.regexp_extract("object_key", r"^([0-9]{10})/livemode/([^/]+)/[^/]+\.parquet$", 1).alias("folder"),
        F.regexp_extract("object_key", r"^([0-9]{10})/livemode/([^/]+)/[^/]+\.parquet$", 2).alias("table_name"),
        "size_bytes",
    ).where((F.col("folder") != "") & F.col("table_name").isin(list(EXPORTED_TABLES)))
    files = keys.groupBy("folder", "table_name").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )
    names = [(folder, table) for folder in lake.complete_deliveries(spark, tables_dir) for table in EXPORTED_TABLES]
    expected = spark.createDataFrame(names, "folder string, table_name string")
    counted = _union(
        [
            lake.read(spark, tables_dir, f"snap_{t}")
            .groupBy(F.col("snapshot").alias("folder"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("table_name", F.lit(t))
            for t in EXPORTED_TABLES
        ]
    )
    per_delivery = expected.join(files, ["folder", "table_name"], "left").join(counted, ["folder", "table_name"], "left")
    per_delivery = per_delivery.fillna(0, ["files", "bytes", "rows"])
    # One row per delivery and table, so each table's window holds one row per delivery.
    w = Window.partitionBy("table_name").orderBy("folder")
    prev = F.lag("rows").over(w)
    ratio = F.when(prev > 0, F.col("rows") / prev)
    return per_delivery.select(
        "table_name", "folder", "files", "bytes", "rows",
        prev.alias("prev_rows"), ratio.alias("change_ratio"), F.coalesce(ratio < F.lit(shrink_below), F.lit(False)).alias("shrunk"),
    )


DELIVERY_SIZE_TREND_SQL = f"""WITH {BUCKET_CTES},
k AS (SELECT regexp_extract(object_key, '^([0-9]{{10}})/livemode/([^/]+)/[^/]+\\.parquet$', 1) AS folder,
             regexp_extract(object_key, '^([0-9]{{10}})/livemode/([^/]+)/[^/]+\\.parquet$', 2) AS table_name, size_bytes
      FROM snapshot_objects),
f AS (SELECT folder, table_name, count(*) AS files, CAST(sum(size_bytes) AS BIGINT) AS bytes FROM k
      WHERE folder <> '' AND table_name IN ({", ".join(f"'{t}'" for t in EXPORTED_TABLES)})
        AND folder IN (SELECT folder FROM complete) GROUP BY ALL),
c AS ({" UNION ALL ".join(f"SELECT snapshot AS folder, '{t}' AS table_name, count(*) AS rows FROM snap_{t} GROUP BY snapshot" for t in EXPORTED_TABLES)}),
t AS (SELECT unnest([{", ".join(f"'{t}'" for t in EXPORTED_TABLES)}]) AS table_name),
j AS (SELECT table_name, folder, coalesce(files, 0) AS files, coalesce(bytes, 0) AS bytes, coalesce(rows, 0) AS rows
      FROM (SELECT folder FROM complete) CROSS JOIN t LEFT JOIN f USING (folder, table_name) LEFT JOIN c USING (folder, table_name)),
l AS (SELECT *, lag(rows) OVER (PARTITION BY table_name ORDER BY folder) AS prev_rows FROM j)
SELECT table_name, folder, files, bytes, rows, prev_rows,
       CASE WHEN prev_rows > 0 THEN rows / prev_rows END AS change_ratio,
       coalesce(CASE WHEN prev_rows > 0 THEN rows / prev_rows END < 0.5, false) AS shrunk
FROM l"""
