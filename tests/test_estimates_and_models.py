"""Approximate queries within their error bounds, components against union-find, models on held-out rows."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.operators import approx, graph, models, spatial
from fleetlens.plans import jobs
from fleetlens.sources.readings import read_samples

from .conftest import data_root
from .rows import samples


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def readings(request, spark):
    return jobs.readings(spark, f"{data_root()}/{request.param}")


def test_speed_percentiles_rank_error(readings):
    pdf = readings.select("veh_id", "speed_kmh").dropna().toPandas()
    got = approx.speed_percentiles_by_vehicle(readings).toPandas().set_index("veh_id")
    for veh, speeds in pdf.groupby("veh_id")["speed_kmh"]:
        values = np.sort(speeds.to_numpy())
        n = len(values)
        assert got.loc[veh, "n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got.loc[veh, col]
            target = math.ceil(q * n)
            lo = np.searchsorted(values, v, "left") + 1
            hi = np.searchsorted(values, v, "right")
            assert v in set(values)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_top_speeders(readings):
    counts = (readings.filter(F.col("veh_id").isNotNull() & (F.col("speed_kmh") > 80))
              .groupBy("veh_id").count().toPandas())
    total = counts["count"].sum()
    tenth = sorted(counts["count"], reverse=True)[:10][-1]
    top = approx.approx_top_speeding_vehicles(readings).toPandas()
    assert len(top) == min(10, len(counts))
    exact = dict(zip(counts.veh_id, counts["count"]))
    for r in top.itertuples():
        assert abs(r.est_events - exact[r.veh_id]) <= 0.001 * total
        assert exact[r.veh_id] >= tenth - 0.002 * total
    assert list(top["rank"]) == list(range(1, len(top) + 1))


def test_components_match_union_find(readings):
    pairs = readings.select("veh_id", "trip_id").dropna().distinct().toPandas()
    vehicles = sorted(set(readings.select("veh_id").dropna().distinct().toPandas()["veh_id"]))
    parent = {v: v for v in vehicles}

    def find(v):
        while parent[v] != v:
            parent[v] = parent[parent[v]]
            v = parent[v]
        return v

    for _, group in pairs.groupby("trip_id")["veh_id"]:
        ids = list(group)
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for v in vehicles:
        members.setdefault(find(v), []).append(v)
    expected = {v: (min(m), len(m)) for m in members.values() for v in m}
    got = {r.veh_id: (r.component_id, r.component_size) for r in graph.shared_trip_components(readings).collect()}
    assert got == expected


def test_components_follow_long_chains(spark):
    # Vehicles 1..12 linked in a chain: vehicle i shares trip 100 + i with vehicle i + 1.
    rows = [(i, 100 + i) for i in range(1, 12)] + [(i + 1, 100 + i) for i in range(1, 12)] + [(50, 999)]
    df = spark.createDataFrame(rows, "veh_id long, trip_id long")
    got = {r.veh_id: (r.component_id, r.component_size) for r in graph.shared_trip_components(df).collect()}
    assert all(got[i] == (1, 12) for i in range(1, 13)) and got[50] == (50, 1)


def test_fuel_rate_calibration_matches_numpy(spark):
    rng = np.random.default_rng(7)
    maf = rng.uniform(0, 40, 300)
    fuel = 0.33 * maf + rng.normal(0, 0.5, 300)
    rows = [(1.0, 1, 1, i, None, None, 10.0, float(m), 1000.0, 0.1) for i, m in enumerate(maf)]
    df = samples(spark, rows).withColumn("fuel_rate_l_hr", F.lit(None).cast("double"))
    pdf_fuel = spark.createDataFrame([(i, float(f)) for i, f in enumerate(fuel)], "timestamp_ms long, f double")
    df = df.drop("fuel_rate_l_hr").join(pdf_fuel, "timestamp_ms").withColumnRenamed("f", "fuel_rate_l_hr")
    got = models.fuel_rate_calibration(df).first()
    k = float(np.sum(maf * fuel) / np.sum(maf * maf))
    r2 = 1 - np.sum((fuel - k * maf) ** 2) / np.sum((fuel - fuel.mean()) ** 2)
    assert got.samples == 300
    assert got.k == pytest.approx(k, rel=1e-9)
    assert got.r2 == pytest.approx(r2, rel=1e-7)
    assert got.ratio == pytest.approx(k / (3600 / 14.7 / 740), rel=1e-9)


def test_energy_model_explains_held_out_rows(spark):
    readings = read_samples(spark, f"{data_root()}/sf0.1/readings.parquet")
    out = models.energy_consumption_model(readings)
    usable = readings.dropna(subset=["energy_consumption", "speed_kmh", "gradient"]).count()
    test = out.filter("held_out").agg(F.count("*").alias("n"), F.sum(F.col("residual") ** 2).alias("sse"),
                                      F.var_pop("energy_consumption").alias("var")).first()
    assert out.filter("predicted IS NOT NULL").count() == usable
    assert 0.1 * usable < test.n < 0.3 * usable
    assert 1 - test.sse / (test.n * test["var"]) >= 0.9


def test_elapsed_time_skips_repeated_rows_and_crosses_buckets(spark):
    rows = [(1, 1, 0), (1, 1, 0), (1, 1, 599_900), (1, 1, 600_100), (1, 1, 600_100), (2, 1, 50), (None, 1, 5), (1, 1, None)]
    got = models.with_elapsed_seconds(spark.createDataFrame(rows, "veh_id long, trip_id long, timestamp_ms long"))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, [
        (1, 1, 0, None), (1, 1, 0, None), (1, 1, 599_900, 599.9), (1, 1, 600_100, 0.2), (1, 1, 600_100, 0.2),
        (2, 1, 50, None), (None, 1, 5, None), (1, 1, None, None)]))


def test_anomaly_model_flags_implausible_rows(spark, readings):
    # Two made-up implausible samples: full throttle at standstill, and no air at speed.
    cols = ["veh_id", "trip_id", "timestamp_ms", "speed_kmh", "engine_rpm", "maf_g_sec", "absolute_load_pct"]
    odd = spark.createDataFrame([(-1, -1, 0, 0.0, 7500.0, 250.0, 100.0), (-2, -2, 0, 160.0, 700.0, 0.0, 0.0)],
                                ", ".join(f"{c} {'long' if c in cols[:3] else 'double'}" for c in cols))
    base = readings.select(*cols)
    scored = models.sample_anomaly_model(base.unionByName(odd)).toPandas()
    flagged = scored[scored.veh_id < 0]
    assert flagged.is_anomaly.all()
    assert (flagged.score.min() > scored[scored.veh_id >= 0].score.quantile(0.99))


def test_anomaly_model_scores_samples_without_engine_readings(spark):
    # Made-up samples: an electric vehicle that reports its speed only, once implausibly high, and a silent logger.
    rng = np.random.default_rng(3)
    rows = [(1, 1, i, float(s), 1000.0 + 30 * s, 5.0 + s / 4, 40.0) for i, s in enumerate(rng.normal(60, 10, 300).tolist())]
    rows += [(2, 1, i, float(s), None, None, None) for i, s in enumerate(rng.normal(60, 10, 50).tolist())]
    rows += [(2, 2, 0, 400.0, None, None, None), (3, 1, 0, None, None, None, None)]
    df = spark.createDataFrame(rows, "veh_id long, trip_id long, timestamp_ms long, speed_kmh double, "
                                     "engine_rpm double, maf_g_sec double, absolute_load_pct double")
    got = models.sample_anomaly_model(df).collect()
    assert len(got) == len(rows)
    speed = np.array([r[3] for r in rows if r[3] is not None])
    for r in got:
        if r.veh_id == 2:
            assert r.score == pytest.approx((r.speed_kmh - speed.mean()) ** 2 / speed.var(), rel=1e-6)
            assert r.is_anomaly == (r.trip_id == 2)
        if r.veh_id == 3:
            assert r.score is None and r.is_anomaly is None


@pytest.mark.parametrize("days", [6, 12])
def test_parking_clusters_find_the_depot_only(spark, days):
    # Made-up trips of two vehicles: every day from one depot over a busy traffic light to a new customer.
    rows = []
    for day in range(1, days + 1):
        for veh in (1, 2):
            trip = 100 * veh + day
            depot = (42.1001 + 0.001 * (day % 2), -83.1001)
            customer = (42.5 + 0.01 * day, -83.5 - 0.01 * veh)
            path = [(0.0, 0.0), depot, (42.3005, -83.3005), (42.3005, -83.3005), (42.31, -83.31), customer]
            speeds = [10.0, 10.0, 0.0, 0.0, 50.0, 10.0]
            rows += [(day + 0.3, veh, trip, i * 30_000, lat, lon, v, 1.0, 900.0, 0.1)
                     for i, ((lat, lon), v) in enumerate(zip(path, speeds))]
    got = spatial.stop_location_clusters(samples(spark, rows)).collect()
    assert [(r.visits, r.vehicles, r.days, r.cells) for r in got] == [(2 * days, 2, days, 2)]
    assert got[0].center_latitude == pytest.approx(42.1006) and got[0].center_longitude == pytest.approx(-83.1001)


def test_long_stops_within_a_trip_are_parking(spark):
    # Made-up deliveries: each trip stands for 20 minutes at the same yard and ends elsewhere.
    rows = []
    for day in range(1, 5):
        spots = [(41.0 + day, 80.0, 0, 50.0), (42.0005, -83.0005, 60_000, 0.0), (42.0005, -83.0005, 1_260_000, 0.0),
                 (43.0 + day, 81.0, 1_300_000, 50.0)]
        rows += [(float(day), 1, day, ts, lat, lon, v, 1.0, 900.0, 0.1) for lat, lon, ts, v in spots]
    got = spatial.stop_location_clusters(samples(spark, rows)).collect()
    assert [(r.visits, r.cells) for r in got] == [(4, 1)]


def test_repeated_rows_do_not_change_distinct_estimates(readings):
    once = approx.approx_distinct_counts(readings).first()
    twice = approx.approx_distinct_counts(readings.unionByName(readings)).first()
    assert tuple(once) == tuple(twice)


def test_energy_model_split_and_fit_are_repeatable(readings):
    first = models.energy_consumption_model(readings).select("held_out", "predicted").collect()
    second = models.energy_consumption_model(readings.repartition(5)).select("held_out", "predicted").collect()
    assert sorted((r.held_out, round(r.predicted, 9)) for r in first) == sorted(
        (r.held_out, round(r.predicted, 9)) for r in second)
