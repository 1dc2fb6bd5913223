"""Command line for schedulers: ``python -m snapline <command> ...``.

Commands: ``sync`` (load the newest complete delivery), ``backfill`` (load every unloaded complete
delivery), ``plan`` (dry run), ``create-tables`` (a database's schema, targets and ledger), and ``export-catalog`` (write a session-catalog database's columns as
CSV). Each prints its report; ``sync`` exits non-zero when a table failed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _options(args):
    from snapline.plans.sync import SyncOptions

    return SyncOptions(
        today=dt.date.fromisoformat(args.today) if args.today else None,
        now=dt.datetime.fromisoformat(args.now) if args.now else None,
        record_on_failure=args.record_on_failure,
        protect_unloaded=not args.no_protect_unloaded,
        purge=not args.no_purge,
    )


def _print(report) -> None:
    """Every row of a report, tab-separated below the column names."""
    print(*report.columns, sep="\t")
    for row in report.toLocalIterator():
        print(*row, sep="\t")


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="snapline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("sync", "backfill", "plan", "create-tables"):
        p = sub.add_parser(name)
        target = p.add_mutually_exclusive_group(required=True)
        if name != "create-tables":
            p.add_argument("--bucket", required=True, help="root URI of the export bucket")
            target.add_argument("--warehouse", help="root URI of the Parquet warehouse")
        target.add_argument("--jdbc-url", help="JDBC URL of a relational warehouse (targets, staging, ledger)")
        p.add_argument("--jdbc-schema", default="finance", help="schema holding the tables in the database")
        p.add_argument("--dialect", default="postgresql", choices=["postgresql", "derby"])
        p.add_argument("--jdbc-property", action="append", default=[], metavar="KEY=VALUE",
                       help="connection property, e.g. user=loader (repeatable)")
        if name == "create-tables":
            continue
        p.add_argument("--buckets", type=int, default=8, help="hash buckets per target table")
        p.add_argument("--today", help="retention day, YYYY-MM-DD (default: UTC today)")
        p.add_argument("--now", help="load time recorded in the ledger (default: UTC now)")
        p.add_argument("--record-on-failure", action="store_true", help="record and purge even if a table failed")
        p.add_argument("--no-protect-unloaded", action="store_true", help="let retention remove newer unloaded folders")
        p.add_argument("--no-purge", action="store_true", help="skip retention")
    p = sub.add_parser("export-catalog")
    p.add_argument("--database", required=True)
    p.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = spark or SparkSession.builder.appName(f"snapline-{args.command}").getOrCreate()
    from snapline.session import ship_package

    ship_package(spark)
    if args.command == "export-catalog":
        from snapline.operators import catalog
        from snapline.sources.catalog import describe_session_catalog

        catalog.export_catalog_csv(catalog.catalog_columns(describe_session_catalog(spark, args.database)), args.out)
        return 0

    from snapline.plans import sync
    from snapline.sinks.parquet_store import ParquetWarehouse
    from snapline.specs import TABLE_SPECS

    if getattr(args, "warehouse", None):
        store = ParquetWarehouse(args.warehouse, buckets=args.buckets)
    else:
        from snapline.sinks.jdbc_store import JdbcWarehouse

        props = dict(kv.split("=", 1) for kv in args.jdbc_property)
        store = JdbcWarehouse(args.jdbc_url, schema=args.jdbc_schema, dialect=args.dialect, properties=props)
    if args.command == "create-tables":
        store.create_tables(spark, list(TABLE_SPECS.values()))
        return 0
    options = _options(args)
    if args.command == "plan":
        _print(sync.dry_run_plan(spark, args.bucket, store, options))
        return 0
    if args.command == "backfill":
        report = sync.backfill_unloaded(spark, args.bucket, store, options)
        _print(report)
        return 0 if all(r["outcome"] == "loaded" for r in report.collect()) else 1
    result = sync.sync_latest_snapshot(spark, args.bucket, store, options)
    print(f"status={result.status} folder={result.folder} recorded={result.recorded} purged={result.purged_objects}")
    if result.tables:
        _print(result.report(spark))
    return 0 if result.status in ("success", "already_processed", "no_snapshot") else 1


if __name__ == "__main__":
    sys.exit(main())
