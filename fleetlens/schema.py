"""The sample table: one row per sensor reading of a vehicle logger.

The export format has 35 columns.  Files arrive with the logger's raw headers;
everything after parsing uses the canonical snake_case names below.  Ids and
times are stored as bigint, all other readings as double, and three free-text
tags as string.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 35 columns of the logger export, in file order: (raw header, canonical name, type).
# The raw headers must match the export byte for byte, including the misspelt
# "Matchted Latitude[deg]" that the export format uses.
EXPORT_COLUMNS: list[tuple[str, str, str]] = [
    ("DayNum", "day_num", "double"),
    ("VehId", "veh_id", "bigint"),
    ("Trip", "trip_id", "bigint"),
    ("Timestamp(ms)", "timestamp_ms", "bigint"),
    ("Latitude[deg]", "latitude", "double"),
    ("Longitude[deg]", "longitude", "double"),
    ("Vehicle Speed[km/h]", "speed_kmh", "double"),
    ("MAF[g/sec]", "maf_g_sec", "double"),
    ("Engine RPM[RPM]", "engine_rpm", "double"),
    ("Absolute Load[%]", "absolute_load_pct", "double"),
    ("OAT[DegC]", "outside_air_temp_c", "double"),
    ("Fuel Rate[L/hr]", "fuel_rate_l_hr", "double"),
    ("Air Conditioning Power[kW]", "ac_power_kw", "double"),
    ("Air Conditioning Power[Watts]", "ac_power_w", "double"),
    ("Heater Power[Watts]", "heater_power_w", "double"),
    ("HV Battery Current[A]", "hv_battery_current_a", "double"),
    ("HV Battery SOC[%]", "hv_battery_soc_pct", "double"),
    ("HV Battery Voltage[V]", "hv_battery_voltage_v", "double"),
    ("Short Term Fuel Trim Bank 1[%]", "short_term_fuel_trim_b1_pct", "double"),
    ("Short Term Fuel Trim Bank 2[%]", "short_term_fuel_trim_b2_pct", "double"),
    ("Long Term Fuel Trim Bank 1[%]", "long_term_fuel_trim_b1_pct", "double"),
    ("Long Term Fuel Trim Bank 2[%]", "long_term_fuel_trim_b2_pct", "double"),
    ("Elevation Raw[m]", "elevation_raw_m", "double"),
    ("Elevation Smoothed[m]", "elevation_smoothed_m", "double"),
    ("Gradient", "gradient", "double"),
    ("Energy_Consumption", "energy_consumption", "double"),
    ("Matchted Latitude[deg]", "matched_latitude", "double"),
    ("Matched Longitude[deg]", "matched_longitude", "double"),
    ("Match Type", "match_type", "double"),
    ("Class of Speed Limit", "speed_limit_class", "double"),
    ("Speed Limit[km/h]", "speed_limit_kmh", "double"),
    ("Speed Limit with Direction[km/h]", "speed_limit_dir_kmh", "double"),
    ("Intersection", "intersection", "string"),
    ("Bus Stops", "bus_stops", "string"),
    ("Focus Points", "focus_points", "string"),
]

RAW_HEADERS: list[str] = [raw for raw, _, _ in EXPORT_COLUMNS]
CANONICAL_COLUMNS: list[str] = [name for _, name, _ in EXPORT_COLUMNS]
HEADER_RENAMES: dict[str, str] = {raw: name for raw, name, _ in EXPORT_COLUMNS}
COLUMN_TYPES: dict[str, str] = {name: kind for _, name, kind in EXPORT_COLUMNS}

ID_COLUMNS = ["veh_id", "trip_id", "timestamp_ms"]
DOUBLE_COLUMNS = [n for n, k in COLUMN_TYPES.items() if k == "double"]
TEXT_COLUMNS = [n for n, k in COLUMN_TYPES.items() if k == "string"]
NUMERIC_COLUMNS = [n for n, k in COLUMN_TYPES.items() if k != "string"]

# The header line a well-formed export starts with.
EXPORT_HEADER_LINE = ",".join(RAW_HEADERS)

_SPARK_TYPES = {"double": T.DoubleType(), "bigint": T.LongType(), "string": T.StringType()}

SAMPLE_SCHEMA = T.StructType(
    [T.StructField(name, _SPARK_TYPES[kind], True) for _, name, kind in EXPORT_COLUMNS]
)
