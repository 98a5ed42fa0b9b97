"""Approximate, graph and model jobs checked against exact brute-force answers."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from delaymart.plans import model_jobs, network_jobs


def _q(root: str, sql: str):
    con = duckdb.connect()
    for t in ("ontime_landed", "carrier_lookup", "airport_lookup"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_pagerank_matches_power_iteration(spark, small_root):
    got = {r["airport_id"]: r["pagerank"] for r in network_jobs.hub_pagerank(spark, small_root).collect()}
    edges = _q(small_root, "SELECT OriginAirportID, DestAirportID, count(*) FROM ontime_landed GROUP BY ALL")
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(ids)}
    w = np.zeros((len(ids), len(ids)))
    for a, b, c in edges:
        w[ix[a], ix[b]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(len(ids), 1 / len(ids))
    for _ in range(3000):
        r = 0.15 / len(ids) + 0.85 * (r @ p + r[out == 0].sum() / len(ids))
    assert set(got) == set(ids)
    assert max(abs(got[v] - r[ix[v]]) for v in ids) < 1e-9
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_match_union_find(spark, small_root):
    got = {r["airport_id"]: (r["component_id"], r["component_size"]) for r in network_jobs.route_components(spark, small_root).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in _q(small_root, "SELECT DISTINCT OriginAirportID, DestAirportID FROM ontime_landed"):
        parent[find(a)] = find(b)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: (min(ms), len(ms)) for ms in members.values() for v in ms}
    assert got == want


def test_components_on_a_made_up_graph(spark):
    from delaymart.operators.graph import connected_components

    # Made-up routes: a long path (needs many propagation rounds), a pair and a self-loop.
    path = [(i, i + 1) for i in range(1, 40)]
    rows = path + [(100, 101), (200, 200)]
    flights = spark.createDataFrame(rows, "OriginAirportID int, DestAirportID int")
    got = {r["airport_id"]: (r["component_id"], r["component_size"]) for r in connected_components(flights).collect()}
    assert got[40] == (1, 40) and got[101] == (100, 2) and got[200] == (200, 1)


def test_classifier_scores_the_second_half_year(spark, medium_root):
    df = model_jobs.delay_risk_classifier(spark, medium_root)
    stats = df.agg(F.count("*"), F.min("p_late"), F.max("p_late"), F.min("FlightDate"), F.max("FlightDate")).first()
    expected = _q(medium_root, """SELECT count(*) FROM ontime_landed WHERE ArrDelayMinutes IS NOT NULL
                                   AND FlightDate BETWEEN DATE '2023-07-01' AND DATE '2023-12-31'""")[0][0]
    assert stats[0] == expected
    assert 0.0 <= stats[1] <= stats[2] <= 1.0
    assert str(stats[3]) >= "2023-07-01" and str(stats[4]) <= "2023-12-31"


def test_classifier_auc_on_held_out_half_year(spark, data_dir_sf01):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = model_jobs.delay_risk_classifier(spark, data_dir_sf01)
    labelled = df.withColumn("label", (F.col("ArrDelayMinutes") >= 15).cast("double"))
    n = labelled.count()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_late", labelCol="label").evaluate(labelled)
    assert n >= 20_000 and auc >= 0.58


def test_forecast_covers_the_months_after_history(spark, small_root):
    df = model_jobs.daily_volume_forecast(spark, small_root)
    last = _q(small_root, "SELECT max(FlightDate) FROM ontime_landed")[0][0]
    first = df.agg(F.min("FlightDate")).first()[0]
    assert first > last and first.day == 1
    assert df.where(F.col("n_flights_forecast") < 0).count() == 0


@pytest.fixture(scope="session")
def data_dir_sf01():
    import os

    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_forecast_equals_weekday_means_of_the_last_eight_weeks(spark, small_root):
    import datetime as dt

    import pandas as pd

    df = model_jobs.daily_volume_forecast(spark, small_root).toPandas()
    flights = pd.DataFrame(_q(small_root, """
        SELECT c.Description AS name, FlightDate AS d, count(*) AS n, coalesce(sum(ArrDelayMinutes), 0) AS arr
        FROM ontime_landed f LEFT JOIN carrier_lookup c ON f.Reporting_Airline = c.Code GROUP BY ALL"""),
        columns=["name", "d", "n", "arr"])
    last = flights["d"].max()
    recent = flights[flights["d"] >= last - dt.timedelta(days=55)].copy()
    expected = {}
    for r in recent.itertuples():
        key = (r.name if isinstance(r.name, str) else None, r.d.weekday())
        n, arr = expected.get(key, (0, 0.0))
        expected[key] = (n + r.n / 8, arr + r.arr / 8)
    for row in df.itertuples():
        name = row.airlane_name if isinstance(row.airlane_name, str) else None
        n, arr = expected.get((name, row.FlightDate.weekday()), (0, 0.0))
        assert abs(row.n_flights_forecast - n) < 1e-9 and abs(row.arr_delay_forecast - arr) < 1e-9
    assert {(a if isinstance(a, str) else None) for a in df["airlane_name"]} == {k[0] for k in expected}


def test_components_of_a_long_path_take_few_rounds(spark):
    from delaymart.operators.graph import components

    # Neighbouring ids fall along the path, the worst order for spreading labels.
    path = [0, *range(200, 0, -1)]
    edges = spark.createDataFrame(list(zip(path, path[1:])) + [(500, 501), (501, 500), (600, 600), (None, 7)], "a int, b int")
    rounds = []
    got = {r["id"]: r["component"] for r in components(edges, rounds.append).collect()}
    assert got == {**dict.fromkeys(path, 0), 500: 500, 501: 500, 600: 600}
    assert len(rounds) <= 10
