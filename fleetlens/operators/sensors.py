"""Per-vehicle sensor reports: speed bands, idling, posted limits, climate, battery, map matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import count_where, haversine_km, litres_factor, round_half_up, usable_maf
from fleetlens.sql_common import READINGS_CTE, haversine_sql, round_half_up as rsql


def speed_histogram(df: DataFrame, band_kmh: int = 10) -> DataFrame:
    """Samples per vehicle in each speed band; 80 falls in band 80, 79 in band 70."""
    rows = df.filter(F.col("veh_id").isNotNull() & (F.col("speed_kmh") >= 0))
    band = (F.floor(F.col("speed_kmh") / band_kmh) * band_kmh).cast("bigint")
    return rows.groupBy("veh_id", band.alias("bin_kmh")).agg(F.count(F.lit(1)).alias("samples"))


def idle_share_by_vehicle(df: DataFrame) -> DataFrame:
    """Share of rated samples where the vehicle stands still with the engine turning."""
    rows = df.filter(F.col("veh_id").isNotNull() & F.col("speed_kmh").isNotNull() & F.col("engine_rpm").isNotNull())
    out = rows.groupBy("veh_id").agg(
        F.count(F.lit(1)).alias("rated_samples"),
        count_where((F.col("speed_kmh") == 0) & (F.col("engine_rpm") > 0)).alias("idle_samples"),
    )
    return out.withColumn("idle_share", round_half_up(F.col("idle_samples") / F.col("rated_samples"), 4))


def trip_idle_fuel(df: DataFrame, sample_interval_s: float = 1.0) -> DataFrame:
    """Per vehicle-trip: fuel burnt while idling (stationary with the engine turning) and its share.

    Fuel is the MAF-based estimate of the analyses (usable MAF samples at the fixed
    gasoline constants).  ``idle_share_of_fuel`` is NULL when the trip burnt nothing.
    """
    keys = ["veh_id", "trip_id"]
    rows = df.filter(F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull())
    idle = (F.col("speed_kmh") == 0) & (F.col("engine_rpm") > 0)
    factor = F.lit(litres_factor(sample_interval_s))
    per_trip = rows.groupBy(*keys).agg(
        count_where(idle).alias("idle_samples"),
        (F.sum(F.when(idle, usable_maf())) * factor).alias("_idle_l"),
        (F.sum(usable_maf()) * factor).alias("_fuel_l"),
    )
    share = F.when(F.col("_fuel_l") > 0, F.coalesce(F.col("_idle_l"), F.lit(0.0)) / F.col("_fuel_l"))
    return per_trip.select(
        *keys,
        "idle_samples",
        round_half_up(F.coalesce(F.col("_idle_l"), F.lit(0.0)), 4).alias("idle_fuel_l"),
        round_half_up("_fuel_l", 4).alias("fuel_l"),
        round_half_up(share, 4).alias("idle_share_of_fuel"),
    )


def posted_limit_speeding(df: DataFrame) -> DataFrame:
    """Per vehicle-trip: samples above the posted limit recorded with them, and the worst excess."""
    keys = ["veh_id", "trip_id"]
    rows = df.filter(
        F.col("veh_id").isNotNull()
        & F.col("trip_id").isNotNull()
        & F.col("speed_kmh").isNotNull()
        & F.col("speed_limit_kmh").isNotNull()
    )
    over = F.col("speed_kmh") > F.col("speed_limit_kmh")
    out = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rated_samples"),
        count_where(over).alias("over_samples"),
        F.max(F.col("speed_kmh") - F.col("speed_limit_kmh")).alias("max_excess_kmh"),
    )
    return out.filter(F.col("over_samples") > 0).withColumn(
        "over_share", round_half_up(F.col("over_samples") / F.col("rated_samples"), 4)
    )


def climate_power_by_vehicle(df: DataFrame) -> DataFrame:
    """Mean air-conditioning power (kW, or W/1000 when only watts are reported), heater power and outside temperature."""
    ac_kw = F.coalesce(F.col("ac_power_kw"), F.col("ac_power_w") / 1000.0)
    return (
        df.filter(F.col("veh_id").isNotNull())
        .groupBy("veh_id")
        .agg(
            F.count(ac_kw).alias("ac_samples"),
            F.avg(ac_kw).alias("mean_ac_kw"),
            F.avg("heater_power_w").alias("mean_heater_w"),
            F.avg("outside_air_temp_c").alias("mean_oat_c"),
        )
    )


def map_match_offsets(df: DataFrame) -> DataFrame:
    """Per vehicle: distance in metres between raw GPS fixes and their map-matched positions."""
    offset = haversine_km("latitude", "longitude", "matched_latitude", "matched_longitude") * 1000.0
    rows = df.filter(F.col("veh_id").isNotNull()).withColumn("_off", offset).filter(F.col("_off").isNotNull())
    return rows.groupBy("veh_id").agg(
        F.count(F.lit(1)).alias("matched_samples"),
        F.avg("_off").alias("mean_offset_m"),
        F.max("_off").alias("max_offset_m"),
    )


def hv_battery_trip_usage(df: DataFrame) -> DataFrame:
    """Per vehicle-trip with battery data: state of charge at start and end, its drop and range.

    Start is the row with the smallest timestamp and end the greatest, a NULL
    timestamp chosen only when no other exists; ties go to the smaller charge.
    """
    keys = ["veh_id", "trip_id"]
    rows = df.filter(
        F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("hv_battery_soc_pct").isNotNull()
    )
    ts, soc = F.col("timestamp_ms"), F.col("hv_battery_soc_pct")
    out = rows.groupBy(*keys).agg(
        F.min_by(soc, F.struct(ts.isNull(), ts, soc)).alias("soc_start"),
        F.max_by(soc, F.struct(ts.isNotNull(), ts, -soc)).alias("soc_end"),
        F.min(soc).alias("min_soc"),
        F.max(soc).alias("max_soc"),
    )
    return out.select(
        *keys,
        "soc_start",
        "soc_end",
        (F.col("soc_start") - F.col("soc_end")).alias("soc_drop"),
        "min_soc",
        "max_soc",
    )


# Reference SQL (DuckDB) for the per-vehicle sensor reports.
SPEED_HISTOGRAM_SQL = f"""
WITH {READINGS_CTE}
SELECT veh_id, CAST(10 * floor(speed_kmh / 10) AS BIGINT) AS bin_kmh, count(*) AS samples
FROM r WHERE veh_id IS NOT NULL AND speed_kmh >= 0 GROUP BY 1, 2
"""

IDLE_SHARE_BY_VEHICLE_SQL = f"""
WITH {READINGS_CTE}
SELECT veh_id, count(*) AS rated_samples, count(*) FILTER (WHERE speed_kmh = 0 AND engine_rpm > 0) AS idle_samples,
       {rsql("(count(*) FILTER (WHERE speed_kmh = 0 AND engine_rpm > 0)) * 1.0 / count(*)", 4)} AS idle_share
FROM r WHERE veh_id IS NOT NULL AND speed_kmh IS NOT NULL AND engine_rpm IS NOT NULL GROUP BY veh_id
"""

POSTED_LIMIT_SPEEDING_SQL = f"""
WITH {READINGS_CTE}
SELECT veh_id, trip_id, count(*) AS rated_samples, count(*) FILTER (WHERE speed_kmh > speed_limit_kmh) AS over_samples,
       max(speed_kmh - speed_limit_kmh) AS max_excess_kmh,
       {rsql("(count(*) FILTER (WHERE speed_kmh > speed_limit_kmh)) * 1.0 / count(*)", 4)} AS over_share
FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND speed_kmh IS NOT NULL AND speed_limit_kmh IS NOT NULL
GROUP BY veh_id, trip_id HAVING count(*) FILTER (WHERE speed_kmh > speed_limit_kmh) > 0
"""

CLIMATE_POWER_BY_VEHICLE_SQL = f"""
WITH {READINGS_CTE}
SELECT veh_id, count(coalesce(ac_power_kw, ac_power_w / 1000.0)) AS ac_samples,
       avg(coalesce(ac_power_kw, ac_power_w / 1000.0)) AS mean_ac_kw,
       avg(heater_power_w) AS mean_heater_w, avg(outside_air_temp_c) AS mean_oat_c
FROM r WHERE veh_id IS NOT NULL GROUP BY veh_id
"""

MAP_MATCH_OFFSETS_SQL = f"""
WITH {READINGS_CTE}, o AS (
  SELECT veh_id, {haversine_sql("latitude", "longitude", "matched_latitude", "matched_longitude")} * 1000.0 AS off
  FROM r WHERE veh_id IS NOT NULL)
SELECT veh_id, count(*) AS matched_samples, avg(off) AS mean_offset_m, max(off) AS max_offset_m
FROM o WHERE off IS NOT NULL GROUP BY veh_id
"""


# Reference SQL (DuckDB) for battery use per vehicle-trip.
HV_BATTERY_TRIP_USAGE_SQL = f"""
WITH {READINGS_CTE}, u AS (
  SELECT veh_id, trip_id,
         first(hv_battery_soc_pct ORDER BY timestamp_ms ASC NULLS LAST, hv_battery_soc_pct ASC) AS soc_start,
         first(hv_battery_soc_pct ORDER BY timestamp_ms DESC NULLS LAST, hv_battery_soc_pct ASC) AS soc_end,
         min(hv_battery_soc_pct) AS min_soc, max(hv_battery_soc_pct) AS max_soc
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND hv_battery_soc_pct IS NOT NULL GROUP BY 1, 2)
SELECT veh_id, trip_id, soc_start, soc_end, soc_start - soc_end AS soc_drop, min_soc, max_soc FROM u
"""

# Reference SQL (DuckDB) for idle fuel per vehicle-trip.
TRIP_IDLE_FUEL_SQL = f"""
WITH {READINGS_CTE}, t AS (
  SELECT veh_id, trip_id, count(*) FILTER (WHERE speed_kmh = 0 AND engine_rpm > 0) AS idle_samples,
         sum(CASE WHEN speed_kmh = 0 AND engine_rpm > 0 AND maf_g_sec >= 0 THEN maf_g_sec END)
           * (1.0 / 14.7 / 740.0) AS idle_l,
         sum(CASE WHEN maf_g_sec >= 0 THEN maf_g_sec END) * (1.0 / 14.7 / 740.0) AS fuel_l
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL GROUP BY 1, 2)
SELECT veh_id, trip_id, idle_samples, {rsql("coalesce(idle_l, 0.0)", 4)} AS idle_fuel_l, {rsql("fuel_l", 4)} AS fuel_l,
       {rsql("CASE WHEN fuel_l > 0 THEN coalesce(idle_l, 0.0) / fuel_l END", 4)} AS idle_share_of_fuel
FROM t
"""
