"""Shared text for the reference SQL that tests run in DuckDB against the analyses.

``READINGS_CTE`` is the readings table with NaN turned into NULL, the same view
the analyses see; ``ROUND_HALF_UP`` rounds a double half away from zero on its
shortest decimal form, as Spark's ``round`` does.
"""

_DOUBLES = [
    "day_num", "latitude", "longitude", "speed_kmh", "maf_g_sec", "engine_rpm", "absolute_load_pct",
    "outside_air_temp_c", "fuel_rate_l_hr", "ac_power_kw", "ac_power_w", "heater_power_w",
    "hv_battery_soc_pct", "elevation_smoothed_m", "gradient", "energy_consumption",
    "matched_latitude", "matched_longitude", "speed_limit_kmh",
]

READINGS_CTE = "r AS (SELECT veh_id, trip_id, timestamp_ms, " + ", ".join(
    f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in _DOUBLES
) + " FROM readings)"


def _all_columns() -> str:
    from fleetlens.schema import EXPORT_COLUMNS

    return ", ".join(
        f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if kind == "double" else name
        for _, name, kind in EXPORT_COLUMNS
    )


# All 35 columns of readings with NaN turned into NULL, in canonical order.
FULL_READINGS_CTE = "f AS (SELECT " + _all_columns() + " FROM readings)"


def round_half_up(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


def haversine_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"CASE WHEN {lat1} IS NOT NULL AND {lon1} IS NOT NULL AND {lat2} IS NOT NULL AND {lon2} IS NOT NULL "
        f"THEN 2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians({lat2} - {lat1}) / 2), 2) "
        f"+ cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)))) END"
    )
