"""Session helpers: a configured local session for tools and tests, and the checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

from snapline.sources.storage import spark_path


def local_session(app: str = "snapline", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the library expects (UTC wall times, ANSI casts, AQE)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession, fallback_root: str | None = None) -> str:
    """The shared checkpoint folder of the cluster (``spark.checkpoint.dir``).

    Only when the session names none is ``<fallback_root>/_checkpoints`` set, so lineage can still
    be cut on a folder the caller owns.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if fallback_root is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc.setCheckpointDir(spark_path(fallback_root, "_checkpoints"))
    return sc.getCheckpointDir()


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str | None = None) -> None:
    """Make a package importable by Python workers by zipping it and adding it with ``addPyFile``.

    Executors import the functions that run inside ``mapInArrow``/pandas UDFs by module name, so the
    package must reach them; on a cluster installed with the package this is a harmless no-op copy.
    """
    import os
    import tempfile
    import zipfile

    import snapline

    package_dir = package_dir or os.path.dirname(os.path.abspath(snapline.__file__))
    sc = spark.sparkContext
    token = (sc.applicationId, package_dir)
    if token in _SHIPPED:
        return
    name = os.path.basename(package_dir.rstrip("/"))
    target = os.path.join(tempfile.mkdtemp(prefix="run-"), f"{name}.zip")
    parent = os.path.dirname(package_dir.rstrip("/"))
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            if "__pycache__" in folder:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(target)
    _SHIPPED.add(token)


class start_with_state_partitions:
    """Context for starting a streaming query with its own number of state partitions.

    A stateful query fixes its state partitioning from ``spark.sql.shuffle.partitions`` when it
    first starts (the value is kept in its checkpoint), so small state — one entry per delivery or
    per hour — need not be spread over a batch-sized partition count. The session setting is
    restored as soon as the query has started.
    """

    def __init__(self, spark: SparkSession, partitions: int | None):
        self.spark, self.partitions, self.saved = spark, partitions, None

    def __enter__(self):
        if self.partitions is not None:
            self.saved = self.spark.conf.get("spark.sql.shuffle.partitions")
            self.spark.conf.set("spark.sql.shuffle.partitions", str(self.partitions))
        return self

    def __exit__(self, *exc):
        if self.saved is not None:
            self.spark.conf.set("spark.sql.shuffle.partitions", self.saved)
        return False
