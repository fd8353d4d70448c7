"""Fleet traffic on small made-up tables that the shared ones do not cover, and the air flow model."""

from __future__ import annotations

import random
import statistics

import pytest

from fleetlens.operators.models import maf_gap_fill
from fleetlens.operators.traffic import DAY_MS, exact_medians, peak_vehicles_on_road
from fleetlens.plans import jobs
from fleetlens.sources.readings import read_samples

from .conftest import data_root
from .rows import samples


def test_peak_equals_a_walk_over_trips_that_cross_midnight(spark):
    drawn = random.Random(4)
    trips = [(drawn.randrange(12), trip, 1 + drawn.randrange(48) / 16, drawn.choice([0, 5_000_000, 60_000_000])) for trip in range(160)]
    rows = [(veh, trip, day, ts) for veh, trip, day, length in trips for ts in (0, length)]
    table = samples(spark, rows * 2, ["veh_id", "trip_id", "day_num", "timestamp_ms"])
    times = [(veh, round(day * DAY_MS), round(day * DAY_MS) + length) for veh, _, day, length in trips]
    expected = {}
    for _, now, _ in times:
        on_road = len({veh for veh, a, b in times if a <= now <= b})
        trips_then, best = expected.get(now // DAY_MS, (0, (0, 0)))
        expected[now // DAY_MS] = trips_then + 1, max(best, (on_road, -now))
    got = {row.day: (row.trips, (row.peak_vehicles, -row.peak_ms)) for row in peak_vehicles_on_road(table).collect()}
    assert got == expected and len(got) == 3


def test_medians_of_groups_of_any_size(spark):
    drawn = random.Random(6)
    groups = {key: [drawn.choice([7, drawn.randrange(10**7)]) for _ in range(size)] for key, size in enumerate([1, 2, 3, 40, 2001])}
    table = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "key int, value long")
    got = dict(map(tuple, exact_medians(table, ["key"], "value").collect()))
    assert got == {key: statistics.median(values) for key, values in groups.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_air_flow_estimates_explain_the_readings(spark, folder):
    table = read_samples(spark, f"{data_root()}/{folder}/readings.parquet")
    rows = maf_gap_fill(table).collect()
    assert len(rows) == table.filter("engine_rpm is not null and absolute_load_pct is not null").count()
    assert all(row.estimated_maf_g_sec >= 0 for row in rows)
    pairs = [(row.maf_g_sec, row.estimated_maf_g_sec) for row in rows if row.maf_g_sec is not None and row.maf_g_sec >= 0]
    mean = sum(maf for maf, _ in pairs) / len(pairs)
    assert 1 - sum((a - b) ** 2 for a, b in pairs) / sum((a - mean) ** 2 for a, _ in pairs) >= 0.95


def test_an_own_reading_does_not_change_its_estimate(spark):
    drawn = random.Random(8)
    columns = ["veh_id", "trip_id", "timestamp_ms", "engine_rpm", "absolute_load_pct", "maf_g_sec"]
    rows = [(1, 1, i, drawn.uniform(800, 4000), drawn.uniform(10, 90), drawn.uniform(0, 40)) for i in range(60)]

    def first(maf):
        table = samples(spark, [(*rows[0][:5], maf), *rows[1:]], columns)
        return maf_gap_fill(table).filter("timestamp_ms = 0").first().estimated_maf_g_sec

    assert first(1.0) == pytest.approx(first(1e9), rel=1e-9) == pytest.approx(first(None), rel=1e-9)
    assert maf_gap_fill(samples(spark, rows[:1], columns)).first().estimated_maf_g_sec == 0


@pytest.mark.parametrize("job", [jobs.top_speeding_vehicle, jobs.approx_top_speeding_vehicles, jobs.speeding_hotspots])
def test_speed_thresholds_reach_the_scan(spark, job):
    plan = job(spark, f"{data_root()}/sf0.01")._jdf.queryExecution().toString()
    assert "GreaterThan(speed_kmh,80.0)" in plan
