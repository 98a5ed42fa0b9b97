"""The scan of monthly CSV files: split over tasks, and bound by each file's own header."""

import csv
import os

from delaymart import cli
from delaymart.plans import loads
from delaymart.schemas import FLIGHT_FIELDS
from delaymart.sources import csv_files, tables


def write(path, header, rows, mark=""):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(mark)
        csv.writer(f).writerows([header, *rows])


def test_large_and_reordered_files(spark, small_root, scratch):
    names = [n for n, _ in FLIGHT_FIELDS]
    flights = tables.read_landed(spark, small_root).where("load_year = 2023")
    rows = [["" if r[n] is None else r[n] for n in names] for r in flights.collect()]
    write(f"{scratch}/raw/2023/11.csv", [*names, ""], [[*r, ""] for r in rows[:700]], "\ufeff")
    write(f"{scratch}/raw/2023/12.csv", ["Extra", *reversed(names)], [["x", *reversed(r)] for r in rows[700:]])
    open(f"{scratch}/raw/2023/10.csv", "w").close()
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        typed = csv_files.type_flight_rows(csv_files.read_flight_files(spark, f"{scratch}/raw"))
        per_month = typed.groupBy("load_month").agg({"*": "count"})
        tasks = csv_files.read_flight_files(spark, f"{scratch}/raw/2023/11.csv").selectExpr("spark_partition_id() AS task").distinct().count()
        assert tasks > 2
        assert {tuple(r) for r in per_month.collect()} == {(11, 700), (12, len(rows) - 700)}
        assert sorted(map(str, typed.select(*names).collect())) == sorted(map(str, flights.select(*names).collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    cli.main(["rebuild", "--csv", "--landed", f"{scratch}/raw", "--lookups", small_root, "--warehouse", f"{scratch}/wh"])
    assert loads.read_rollup_table(spark, f"{scratch}/wh", "airline").selectExpr("sum(n_flights)").first()[0] == len(rows)
