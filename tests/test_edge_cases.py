"""The analyses on a small hand-built table whose answers can be read off the rows."""

import pytest

from fleetlens.operators import quality, rankings, timelines, tracks

from .rows import EDGE_ROWS, samples


@pytest.fixture(scope="module")
def edge(spark):
    return samples(spark, EDGE_ROWS)


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def by_key(df, key="veh_id"):
    return {r[key]: tuple(r) for r in df.collect()}


def test_cleaning_keeps_eleven_rows(edge):
    assert quality.clean_samples(edge).count() == 11
    reasons = sorted(r.reason for r in quality.rejected_samples(edge).collect())
    assert reasons == ["energy_missing", "speed_missing", "speed_negative"]


def test_trip_summary(edge):
    got = by_key(tracks.trip_summary(edge), "trip_id")
    assert got[10] == (10, 1, 0, 4000, 1.938, 64.0)
    assert got[11] == (11, 1, 0, 0, None, 85.0)
    assert got[20] == (20, 2, 0, 2000, 0.0, 108.33)
    assert got[50] == (50, 5, 0, 500, 111.195, 25.0)
    pairs = sorted(rows_of(tracks.vehicle_trip_summary(edge).filter("trip_id = 50")))
    assert pairs == [(5, 50, 0, 0, None, 20.0), (6, 50, 500, 500, None, 30.0)]


def test_speeding_events(edge):
    assert rows_of(rankings.speeding_events(edge)) == [
        (2, 20, 2.0, 3, 120.0, 108.33),
        (1, 10, 1.25, 2, 100.0, 95.0),
        (1, 11, 2.5, 1, 85.0, 85.0),
    ]
    assert rows_of(rankings.speeding_events(edge, day_max=2)) == [
        (2, 20, 2.0, 3, 120.0, 108.33),
        (1, 10, 1.25, 2, 100.0, 95.0),
    ]


def test_high_rpm_driving(edge):
    assert rows_of(rankings.high_rpm_driving(edge)) == [
        (2, 20, 2, 5000.0, 4750.0, 115.0),
        (1, 10, 1, 4000.0, 4000.0, 100.0),
        (1, 11, 1, 3600.0, 3600.0, 85.0),
    ]


def test_timeline_keeps_nulls_in_place(edge):
    got = rows_of(timelines.trip_timeline_arrays(edge, limit=3).filter("trip_id = 10"))
    assert got == [(10, 3, [0, 1000, 2000], [0.0, 80.0, 90.0], [6500.0, 3500.0, None], [10.0, 20.0, None])]


def test_bad_parameters_raise(edge):
    with pytest.raises(ValueError):
        rankings.speeding_events(edge, threshold=-1)
    with pytest.raises(ValueError):
        rankings.high_rpm_driving(edge, limit=0)
    with pytest.raises(ValueError):
        timelines.trip_timeline(edge, limit=0)


def test_timeline_beyond_the_window_limit_threshold(spark):
    from collections import Counter

    from fleetlens.plans import jobs

    from .conftest import data_root

    readings = jobs.readings(spark, f"{data_root()}/odd")
    small = timelines.trip_timeline(readings, limit=900)
    big = timelines.trip_timeline(readings, limit=1500)
    assert Counter(map(tuple, big.filter("seq <= 900").collect())) == Counter(map(tuple, small.collect()))
    longest = readings.groupBy("trip_id").count().filter("trip_id is not null").agg({"count": "max"}).first()[0]
    assert big.groupBy("trip_id").count().agg({"count": "max"}).first()[0] == min(1500, longest)


def test_bucketed_timeline_matches_reference_sql(spark):
    from fleetlens.plans import jobs

    from .conftest import data_root
    from .oracle import assert_same

    data_dir = f"{data_root()}/odd"
    sql = timelines.TRIP_TIMELINE_SQL.replace("WHERE seq <= 500", "WHERE seq <= 1500")
    assert_same(timelines.trip_timeline(jobs.readings(spark, data_dir), limit=1500), data_dir, sql)
