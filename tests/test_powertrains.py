"""Charging between trips and shifts of the fuel trim on small made-up samples."""

import pytest

from fleetlens.operators.powertrains import battery_charging_stops, fuel_trim_shifts, powertrain_comparison

from .rows import samples


def test_charging_between_trips(spark):
    columns = ["veh_id", "trip_id", "day_num", "timestamp_ms", "hv_battery_soc_pct", "latitude", "longitude"]
    rows = [
        (1, 5, 1.0, 0, 80.0, 42.0, -83.0),
        (1, 5, 1.0, 10, 40.0, 42.1, -83.1),
        (1, 5, 1.0, 10, 35.0, None, None),
        (1, 5, 1.0, 20, None, 0.0, 0.0),
        (1, 6, 1.5, 0, None, 42.5, -83.5),
        (1, 2, 2.0, 0, 90.0, 42.2, -83.2),
        (1, 3, 2.0, 0, 110.0, 42.3, -83.3),
        (None, 4, 3.0, 0, 200.0, 42.3, -83.3),
    ]
    found = battery_charging_stops(samples(spark, rows + rows[:2], columns)).collect()
    assert [tuple(row) for row in found] == [(1, 5, 1.0, 2.0, 35.0, 90.0, 42.1, -83.1)]


def test_fuel_trim_changes_level(spark):
    columns = ["veh_id", "day_num", "long_term_fuel_trim_b1_pct", "long_term_fuel_trim_b2_pct"]
    rows = [(1, day + 0.5, 2.0 if day < 8 else 9.0, 3.0) for day in range(20)]
    rows += [(2, float(day), float(day), float("inf")) for day in range(9)]
    found = fuel_trim_shifts(samples(spark, rows, columns)).collect()
    assert [tuple(row)[:4] for row in found] == [(1, 1, 20, 8)]
    assert tuple(found[0])[4:] == pytest.approx((2.0, 9.0, 1.0))


def test_powertrains_by_what_their_samples_hold(spark):
    columns = ["veh_id", "trip_id", "timestamp_ms", "latitude", "longitude", "engine_rpm", "hv_battery_soc_pct"]
    rows = [
        (1, 1, 0, 42.0, -83.0, 900.0, None),
        (1, 1, 1, 0.0, 0.0, None, None),
        (1, 1, 2, 42.1, -83.0, None, None),
        (2, 1, 0, 42.0, -83.0, 900.0, None),
        (2, 1, 1, 42.1, -83.0, None, 50.0),
        (3, None, 0, None, None, None, None),
    ]
    found = {row.powertrain: row for row in powertrain_comparison(samples(spark, rows, columns)).collect()}
    assert {kind: row.vehicles for kind, row in found.items()} == {"combustion": 1, "hybrid": 1, "unknown": 1}
    assert found["combustion"].distance_km == 0 and found["hybrid"].distance_km == pytest.approx(11.12, abs=0.01)
    assert found["combustion"].l_per_100km is None
