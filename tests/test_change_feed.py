"""The list of rollup changes: complete, applicable, and empty when nothing changed."""

from delaymart.plans import change_feed, landing, loads
from delaymart.plans.ingest_jobs import ingest_and_rebuild
from delaymart.sources import tables


def rounded(df):
    return {tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_changes_applied_to_the_old_rollups_give_the_new_ones(spark, small_root, scratch):
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)
    feed = change_feed.rollup_change_feed(spark, small_root, scratch)
    loads.rebuild(tables.read_landed(spark, small_root), carriers, airports, f"{scratch}/old")
    old, new = loads.read_rollups(spark, f"{scratch}/old"), loads.read_rollups(spark, scratch)
    # Late rows of a replaced file are gone, so all kinds of change occur.
    assert {r.change for r in feed.select("change").distinct().collect()} == {"added", "removed", "changed"}
    assert rounded(new) == rounded(ingest_and_rebuild(spark, small_root, f"{scratch}/full"))
    assert rounded(change_feed.apply_changes(old, feed)) == rounded(new)
    before, after = rounded(old), rounded(new)
    assert {r[:6] for r in rounded(feed)} == {r[:6] for r in before ^ after}
    again = change_feed.land_and_list_changes(tables.read_archives(spark, small_root), carriers, airports, scratch)
    assert again.isEmpty()


def test_a_stopped_run_loses_no_change(spark, small_root, scratch, monkeypatch):
    carriers, airports = tables.read_carriers(spark, small_root), tables.read_airports(spark, small_root)
    whole = rounded(change_feed.rollup_change_feed(spark, small_root, f"{scratch}/whole"))
    real, landed = landing.land_archives, []

    def stop_after_landing(archives, path):
        landed.append(real(archives, path))
        raise RuntimeError("stopped")

    monkeypatch.setattr(landing, "land_archives", stop_after_landing)
    try:
        change_feed.rollup_change_feed(spark, small_root, f"{scratch}/part")
    except RuntimeError:
        monkeypatch.setattr(landing, "land_archives", real)
    assert landed
    found = change_feed.land_and_list_changes(tables.read_archives(spark, small_root), carriers, airports, f"{scratch}/part")
    assert rounded(found) == whole


def test_null_names_and_null_totals_are_told_apart(spark):
    schema = "rollup string, FlightDate date, Year int, Month int, Quarter int, name string, n_flights long, total_mins_delay_arr double, total_mins_delay_dep double"
    row = lambda name, n, arr: ("airline", None, 2024, 1, 1, name, n, arr, 1.0)
    old = spark.createDataFrame([row(None, 1, 5.0), row("", 1, None), row("a", 1, 2.0), row("b", 2, 3.0)], schema)
    new = spark.createDataFrame([row(None, 1, 5.0004), row("", 1, 0.0), row("b", 3, 3.0), row("c", 1, None)], schema)
    found = {(r.name, r.change, r.old_arr, r.new_arr) for r in change_feed.changes(old, new).collect()}
    assert found == {("", "changed", None, 0.0), ("a", "removed", 2.0, None), ("b", "changed", 3.0, 3.0), ("c", "added", None, None)}
