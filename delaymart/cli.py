"""Command line for the loads, for ``spark-submit`` or ``python -m delaymart``.

    rebuild    recompute the three daily rollup tables from the landed flights
    increment  recompute one flight month and replace it in the three tables
    land       land monthly ZIP archives into the landed table, replacing their periods
    pickup     land newly arrived archives from a folder and refresh their months
    backfill   build warehouse tables from folders of archives and lookup files alone
    publish    land archives and publish the three rollups together, one version per month
    restore    make an earlier published version the current one
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import DataFrame, SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="delaymart", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    def common(sp):
        sp.add_argument("--landed", required=True, help="landed flight table (Parquet file or folder)")
        sp.add_argument("--csv", action="store_true", help="the landed table is a folder of monthly CSV files, like 2024/02.csv")
        sp.add_argument("--lookups", required=True, help="folder with airlines.csv and airports.csv, or carrier_lookup.parquet and airport_lookup.parquet")
        sp.add_argument("--warehouse", required=True, help="folder of the three rollup tables")
        sp.add_argument("--allow-duplicate-codes", action="store_true", help="skip the repeated-code check")

    common(sub.add_parser("rebuild", help="full rebuild of the three rollup tables"))
    inc = sub.add_parser("increment", help="recompute one flight month")
    common(inc)
    inc.add_argument("--year", type=int, required=True)
    inc.add_argument("--month", type=int, required=True)
    inc.add_argument("--mode", choices=["replace", "append"], default="replace")

    land = sub.add_parser("land", help="land archives into the landed table")
    land.add_argument("--archives", required=True, help="folder of monthly ZIP archives")
    land.add_argument("--landed", required=True, help="landed table folder, partitioned by load period")
    land.add_argument("--months", nargs=2, type=_month, metavar=("FIRST", "LAST"), help="land only these months, like 2023-12 2024-02")

    pick = sub.add_parser("pickup", help="stream newly arrived archives into the tables")
    pick.add_argument("--archives", required=True, help="landing folder the archives arrive in")
    pick.add_argument("--lookups", required=True)
    pick.add_argument("--warehouse", required=True, help="folder of the landed table and the rollup tables")
    pick.add_argument("--checkpoint", required=True, help="shared folder for the stream checkpoint")

    back = sub.add_parser("backfill", help="build warehouse tables from delivered files")
    back.add_argument("--archives", required=True, help="folder of monthly ZIP archives")
    back.add_argument("--lookups", required=True, help="folder of delivered airlines.csv and airports.csv files; the newest are taken")
    back.add_argument("--folder", required=True, help="folder that keeps the raw CSV files and the lookups")
    back.add_argument("--dataset", required=True, help="warehouse database of the three rollup tables")
    back.add_argument("--format", default="parquet")
    back.add_argument("--option", action="append", default=[], metavar="NAME=VALUE", help="write option, may be repeated")
    back.add_argument("--months", nargs=2, type=_month, metavar=("FIRST", "LAST"), help="take only these months, like 2023-12 2024-02")

    pub = sub.add_parser("publish", help="publish the rollups as numbered versions")
    pub.add_argument("--archives", required=True, help="folder of monthly ZIP archives")
    pub.add_argument("--lookups", required=True)
    pub.add_argument("--folder", required=True, help="folder of the published versions")
    pub.add_argument("--landed", help="landed flight table that the first version is made from")

    restore = sub.add_parser("restore", help="go back to an earlier published version")
    restore.add_argument("--folder", required=True, help="folder of the published versions")
    restore.add_argument("--version", type=int, required=True)
    return p


def _lookups(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Both lookups of a folder, from airlines.csv and airports.csv or else from its Parquet tables."""
    from delaymart.plans.sinks import table_exists
    from delaymart.sources import csv_files, tables

    if table_exists(spark, f"{folder}/airlines.csv"):
        return (
            csv_files.read_lookup_csv(spark, f"{folder}/airlines.csv"),
            csv_files.read_lookup_csv(spark, f"{folder}/airports.csv", integer_codes=True),
        )
    return tables.read_carriers(spark, folder), tables.read_airports(spark, folder)


def _month(text: str) -> tuple[int, int]:
    year, month = text.split("-")
    return int(year), int(month)


def main(argv: list[str] | None = None) -> dict:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"delaymart-{args.command}").getOrCreate()
    from delaymart.plans import landing, loads
    from delaymart.sources import csv_files, tables

    if args.command in ("rebuild", "increment"):
        landed = csv_files.type_flight_rows(csv_files.read_flight_files(spark, args.landed)) if args.csv else spark.read.parquet(args.landed)
        flights = tables.scan_history(landed)
        carriers, airports = _lookups(spark, args.lookups)
        check = not args.allow_duplicate_codes
        if args.command == "rebuild":
            report = loads.rebuild(flights, carriers, airports, args.warehouse, check_unique=check)
        else:
            report = loads.load_month(
                flights, carriers, airports, args.warehouse, args.year, args.month, args.mode, check_unique=check
            )
            if "load_year" in landed.columns:
                report.late_periods = loads.late_rows_in_load_period(landed, args.year, args.month)
        result = {"tables": report.tables, "months": report.months, "late_periods": report.late_periods}
    elif args.command == "land":
        archives = tables.read_archive_files(spark, args.archives)
        if args.months:
            report = landing.land_range(spark, archives, args.landed, *args.months)
        else:
            report = landing.land_archives(archives, args.landed)
        result = {"periods": report.periods, "dirty_fields": report.dirty_fields}
    elif args.command == "backfill":
        from delaymart.plans.backfill import backfill

        options = dict(o.split("=", 1) for o in args.option)
        archives, lookups = tables.read_archive_files(spark, args.archives), tables.read_archive_files(spark, args.lookups, "*.csv")
        result = {"tables": backfill(archives, lookups, args.folder, args.dataset, args.months, args.format, options)}
    elif args.command == "publish":
        from delaymart.plans import publications

        lookups = _lookups(spark, args.lookups)
        if args.landed:
            publications.publish_history(spark.read.parquet(args.landed), *lookups, args.folder)
        result = {"versions": publications.publish_archives(tables.read_archive_files(spark, args.archives), *lookups, args.folder)}
    elif args.command == "restore":
        from delaymart.plans import publications

        publications.restore_version(spark, args.folder, args.version)
        result = {"version": args.version}
    else:
        from delaymart.streaming.jobs import pick_up_new_months
        from delaymart.streaming.sources import archive_file_stream

        pick_up_new_months(
            archive_file_stream(spark, args.archives),
            *_lookups(spark, args.lookups),
            args.warehouse,
            args.checkpoint,
        )
        result = {"warehouse": args.warehouse}
    print(json.dumps(result, default=str))
    return result
