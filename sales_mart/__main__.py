"""Command line for schedulers: ``python -m sales_mart <command> ...`` or the same module file
under ``spark-submit``.

Commands:
  daily      lake ingest for one run date, then a daily warehouse load (or a full build)
  backfill   the daily run for every day of a range, resuming after a stop
  refresh    bring lake and warehouse up to date with what changed after the purchase day
  takeover   clean a lake that holds repeated rows and floating-point money
  build      a full warehouse build from a lake or source folder
  versions   folders of replaced warehouse versions that can be removed
  csv-load   typed load of the nine source CSV files with a quarantine

The source is a folder of ``<table>.parquet`` files, or a database given by ``--jdbc-url``
(with ``--jdbc-user``, ``--jdbc-password``, ``--jdbc-driver``). Each command prints the row
counts it reports.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from sales_mart.plans import etl, files, refresh, warehouse
from sales_mart.session import RECOMMENDED_CONF, ensure_checkpoint_dir
from sales_mart.sources import catalog
from sales_mart.sources.jdbc import JdbcSource


def _session(app: str) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _source(spark: SparkSession, args):
    if not args.jdbc_url:
        return args.source
    props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password),
                               ("driver", args.jdbc_driver)) if v}
    return JdbcSource(spark, args.jdbc_url, props)


def _day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sales_mart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)

    def with_source(p):
        p.add_argument("--source", help="folder of <table>.parquet source files")
        p.add_argument("--jdbc-url")
        p.add_argument("--jdbc-user")
        p.add_argument("--jdbc-password")
        p.add_argument("--jdbc-driver")
        return p

    daily = with_source(sub.add_parser("daily"))
    daily.add_argument("--lake", required=True)
    daily.add_argument("--database", required=True)
    daily.add_argument("--run-date", required=True, type=_day)

    backfill = with_source(sub.add_parser("backfill"))
    backfill.add_argument("--lake", required=True)
    backfill.add_argument("--database", required=True)
    backfill.add_argument("--first-day", required=True, type=_day)
    backfill.add_argument("--last-day", required=True, type=_day)

    update = with_source(sub.add_parser("refresh"))
    takeover = sub.add_parser("takeover")
    for p in (update, takeover):
        p.add_argument("--lake", required=True)
        p.add_argument("--database", required=True)

    build = sub.add_parser("build")
    build.add_argument("--lake", required=True, help="lake or source folder")
    build.add_argument("--database", required=True)

    versions = sub.add_parser("versions")
    versions.add_argument("--database", required=True)
    versions.add_argument("--keep-days", type=int, default=7)

    csv = sub.add_parser("csv-load")
    csv.add_argument("--csv-dir", required=True)
    csv.add_argument("--out", required=True, help="new folder for the typed tables and the quarantine")

    args = parser.parse_args(argv)
    spark = _session(f"sales_mart {args.command}")
    if args.command != "csv-load":
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{args.database}`")
        catalog.register_tables(spark, args.database)
    if args.command == "daily":
        etl.run_day(spark, _source(spark, args), args.lake, args.database, args.run_date)
        result = etl.layer_counts(spark, args.lake, args.database)
    elif args.command == "backfill":
        etl.backfill(spark, _source(spark, args), args.lake, args.database, args.first_day, args.last_day)
        result = warehouse.warehouse_counts(spark, args.database)
    elif args.command == "refresh":
        result = refresh.refresh(spark, _source(spark, args), args.lake, args.database)
    elif args.command == "takeover":
        result = refresh.take_over_lake(spark, args.lake, args.database)
    elif args.command == "build":
        result = warehouse.warehouse_full_build(spark, args.lake, args.database)
    elif args.command == "versions":
        result = warehouse.removable_versions(spark, args.database, args.keep_days)
    else:
        result = files.source_csv_load(spark, args.csv_dir, args.out)
    result.show(truncate=False)


if __name__ == "__main__":
    main()
