"""Snapshot discovery over a bucket listing ``(object_key, size_bytes, last_modified)``.

The listing may come from :func:`snapline.sources.listing.list_objects` (a live bucket) or from a
stored table of the same shape.  Everything here is a small relational plan on the listing: folder
extraction is a regex projection, completeness a left-semi join on the marker key, "latest" a top-1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapline.functions.keys import LIVE_MODE, MARKER_NAME, marker_key, snapshot_folder, snapshot_hour, today_prefix


def with_folder(objects: DataFrame) -> DataFrame:
    """Listing rows under a snapshot folder, with that folder as a column."""
    return objects.withColumn("folder", snapshot_folder("object_key")).where(F.col("folder").isNotNull())


def snapshot_folders(objects: DataFrame) -> DataFrame:
    """One row per snapshot folder (complete or not): ``folder``."""
    return with_folder(objects).select("folder").distinct()


def _markers(objects: DataFrame, mode: str, marker: str) -> DataFrame:
    keys = with_folder(objects)
    return keys.where(F.col("object_key") == marker_key("folder", mode, marker))


def complete_snapshots(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> DataFrame:
    """Snapshot folders holding ``<folder>/<mode>/<marker>``, ordered by name: ``folder``."""
    folders = snapshot_folders(objects)
    markers = _markers(objects, mode, marker).select("folder")
    return folders.join(markers, "folder", "left_semi").orderBy("folder")


def complete_with_marker_time(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> DataFrame:
    """``(folder, marker_time)`` for each complete folder."""
    return _markers(objects, mode, marker).select("folder", F.col("last_modified").alias("marker_time"))


def latest_snapshot(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> DataFrame:
    """Zero or one row: the greatest complete folder name (string order)."""
    return complete_snapshots(objects, mode, marker).orderBy(F.desc("folder")).limit(1)


def latest_folder(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> str | None:
    """The latest complete folder as a Python string (the only value a sync brings to the driver)."""
    rows = latest_snapshot(objects, mode, marker).collect()
    return rows[0]["folder"] if rows else None


def pending_snapshot(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """The latest complete folder unless the ledger holds it. Top-1 first, then the anti-join: no backfill."""
    latest = latest_snapshot(objects)
    return latest.join(ledger.select(F.col("folder_name").alias("folder")), "folder", "left_anti")


def expired_snapshots(objects: DataFrame, today: dt.date | str) -> DataFrame:
    """Snapshot folders whose name does not start with today's ``YYYYMMDD`` (complete or not)."""
    return snapshot_folders(objects).where(~F.col("folder").startswith(today_prefix(today)))


def purge_manifest(objects: DataFrame, today: dt.date | str, keep_from: str | None = None) -> DataFrame:
    """Objects a purge deletes: ``(folder, object_key, size_bytes)`` under each expired folder.

    ``keep_from`` spares folders whose name is greater than it (folders newer than the one just
    loaded), the job's protection of unloaded deliveries.
    """
    rows = with_folder(objects).where(~F.col("folder").startswith(today_prefix(today)))
    if keep_from is not None:
        rows = rows.where(F.col("folder") <= F.lit(keep_from))
    return rows.select("folder", "object_key", "size_bytes")


def incomplete_snapshots(objects: DataFrame, mode: str = LIVE_MODE, marker: str = MARKER_NAME) -> DataFrame:
    """Folders lacking the live marker: ``folder, has_test_marker, objects, last_modified``."""
    keys = with_folder(objects)
    per_folder = keys.groupBy("folder").agg(
        F.max((F.col("object_key") == marker_key("folder", mode, marker)).cast("int")).alias("_live"),
        F.max((F.col("object_key") == marker_key("folder", "testmode", marker)).cast("int")).alias("_test"),
        F.count("*").alias("objects"),
        F.max("last_modified").alias("last_modified"),
    )
    return per_folder.where(F.col("_live") == 0).select(
        "folder", (F.col("_test") == 1).alias("has_test_marker"), "objects", "last_modified"
    )


def ledger_gaps(objects: DataFrame, ledger: DataFrame) -> DataFrame:
    """Complete folders never loaded: ``folder, is_latest``."""
    complete = complete_snapshots(objects)
    missing = complete.join(ledger.select(F.col("folder_name").alias("folder")), "folder", "left_anti")
    latest = latest_snapshot(objects).withColumn("is_latest", F.lit(True))
    return missing.join(latest, "folder", "left").select(
        "folder", F.coalesce("is_latest", F.lit(False)).alias("is_latest")
    )


def ledger_orphans(ledger: DataFrame, objects: DataFrame) -> DataFrame:
    """Ledger rows whose folder is no longer a snapshot folder of the bucket."""
    folders = snapshot_folders(objects).select(F.col("folder").alias("folder_name"))
    return ledger.join(folders, "folder_name", "left_anti").select("folder_name", "loaded_at")


def load_latency(ledger: DataFrame) -> DataFrame:
    """Whole minutes from each folder's delivery hour to its load time; invalid names give no row."""
    hour = snapshot_hour("folder_name")
    # Both sides are zone-less wall times, so the difference is taken without any time zone.
    micros = F.timestamp_diff("MICROSECOND", hour, F.col("loaded_at"))
    minutes = F.floor(micros / F.lit(60_000_000)).cast("bigint")
    return ledger.where(hour.isNotNull()).select("folder_name", minutes.alias("latency_minutes"))


def late_deliveries(objects: DataFrame) -> DataFrame:
    """Complete folders whose marker arrived after the marker of a newer-named complete folder.

    A window over the folders (name order, descending) finds the earliest marker among newer
    names; only folders overtaken at all are then paired with their overtakers, so the pairing is
    limited to the late deliveries rather than all pairs of folders.
    """
    marked = complete_with_marker_time(objects)
    newer = Window.orderBy(F.desc("folder")).rowsBetween(Window.unboundedPreceding, -1)
    flagged = marked.withColumn("_first_newer", F.min("marker_time").over(newer))
    late = flagged.where(F.col("_first_newer") < F.col("marker_time")).select("folder", "marker_time")
    others = marked.select(F.col("folder").alias("_g"), F.col("marker_time").alias("_gt"))
    pairs = late.join(
        others, (others["_g"] > late["folder"]) & (others["_gt"] < late["marker_time"]), "inner"
    )
    return pairs.groupBy("folder", "marker_time").agg(F.count("*").alias("overtaken_by"))


def storage_summary(objects: DataFrame, ledger: DataFrame, today: dt.date | str) -> DataFrame:
    """Per snapshot folder: objects, bytes, completeness, ledger and retention status."""
    keys = with_folder(objects)
    per_folder = keys.groupBy("folder").agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max((F.col("object_key") == marker_key("folder")).cast("int")).alias("_live"),
    )
    loaded = ledger.select(F.col("folder_name").alias("folder")).distinct().withColumn("_in", F.lit(True))
    return per_folder.join(loaded, "folder", "left").select(
        "folder",
        "object_count",
        F.col("total_bytes").cast("bigint").alias("total_bytes"),
        (F.col("_live") == 1).alias("is_complete"),
        F.coalesce("_in", F.lit(False)).alias("in_ledger"),
        (~F.col("folder").startswith(today_prefix(today))).alias("is_expired"),
    )
