"""Engines and batteries: use by kind of powertrain, charging between trips, and shifts of the fuel trim."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import day_of, fuel_litres
from fleetlens.operators.tracks import TRACK_ORDER, segments
from fleetlens.sql_common import FULL_READINGS_CTE, READINGS_CTE, haversine_sql


def _at_origin(latitude: str, longitude: str) -> Column:
    """Whether a fix is (0, 0), which loggers report when they have none."""
    return (F.col(latitude) == 0) & (F.col(longitude) == 0)


def powertrain_comparison(df: DataFrame) -> DataFrame:
    """Vehicles, GPS distance, fuel and energy by kind of powertrain, also per 100 km.

    A vehicle has an engine if any sample has an engine speed, and a battery if any has a state of charge.
    Segments that begin or end at a missing or (0, 0) fix have no length.
    """
    rows = df.filter(F.col("veh_id").isNotNull())
    used = rows.groupBy("veh_id").agg(
        (F.count("engine_rpm") > 0).alias("engine"),
        (F.count("hv_battery_soc_pct") > 0).alias("battery"),
        fuel_litres().alias("fuel_l"),
        F.sum("energy_consumption").alias("energy"),
    )
    timed = rows.filter(F.col("timestamp_ms").isNotNull()).select("veh_id", "trip_id", *TRACK_ORDER)
    void = _at_origin("latitude", "longitude") | _at_origin("prev_latitude", "prev_longitude")
    driven = segments(timed, ["veh_id", "trip_id"]).filter(~void).groupBy("veh_id").agg(F.sum("segment_km").alias("km"))
    kind = (
        F.when(F.col("engine") & F.col("battery"), "hybrid")
        .when(F.col("engine"), "combustion")
        .when(F.col("battery"), "electric")
        .otherwise("unknown")
    )
    by_kind = used.join(driven, "veh_id", "left").groupBy(kind.alias("powertrain")).agg(
        F.count(F.lit(1)).alias("vehicles"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
        F.sum("fuel_l").alias("fuel_l"),
        F.sum("energy").alias("energy"),
    )
    hundreds = F.when(F.col("distance_km") != 0, F.col("distance_km") / 100)
    return by_kind.select(
        "*",
        (F.col("fuel_l") / hundreds).alias("l_per_100km"),
        (F.col("energy") / hundreds).alias("energy_per_100km"),
    )


def battery_charging_stops(df: DataFrame, min_rise: float = 20.0) -> DataFrame:
    """Stops between two trips of a vehicle over which its battery gained more than `min_rise` points.

    The trips with a state of charge follow each other by day and trip number.  The place is the last fix of
    the trip before the stop.  Smaller gains are left out, as a hybrid's own engine can explain them.
    """
    trip = ["veh_id", "trip_id", "day_num"]
    time, charge = F.col("timestamp_ms"), F.col("hv_battery_soc_pct")
    known = charge.isNotNull()
    has_place = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~_at_origin("latitude", "longitude")
    trips = (
        df.dropna(subset=[*trip, "timestamp_ms"])
        .groupBy(*trip)
        .agg(
            F.min(F.when(known, F.struct(time, charge.alias("soc"))))["soc"].alias("soc_first"),
            (-F.max(F.when(known, F.struct(time, (-charge).alias("less"))))["less"]).alias("soc_before"),
            F.min(F.when(has_place, F.struct(-time, "latitude", "longitude"))).alias("left_at"),
        )
        .filter(F.col("soc_before").isNotNull())
    )
    order = Window.partitionBy("veh_id").orderBy("day_num", "trip_id")
    followed = trips.select(
        "*", F.lead("day_num").over(order).alias("next_day_num"), F.lead("soc_first").over(order).alias("soc_after")
    )
    return followed.filter(F.col("soc_after") - F.col("soc_before") > min_rise).select(
        *trip, "next_day_num", "soc_before", "soc_after", "left_at.latitude", "left_at.longitude"
    )


def fuel_trim_shifts(df: DataFrame, min_days: int = 5, least_range: float = 0.001) -> DataFrame:
    """Per vehicle and cylinder bank: the day that best divides its long-term fuel trim into two levels.

    A day counts by its mean trim.  The division leaves the smallest squared differences from the mean of
    either side, each of at least `min_days` days; `explained` is the share of the differences it removes.
    Of equally good days the first one is given.  Trims that range over less than `least_range` have no shift.
    Only a row for each vehicle and day is shuffled for the search.
    """
    def finite(c: str) -> Column:
        return F.when(F.abs(c) < float("inf"), F.col(c))

    banks = [finite(f"long_term_fuel_trim_b{bank}_pct") for bank in (1, 2)]
    daily = (
        df.filter(F.col("veh_id").isNotNull() & finite("day_num").isNotNull())
        .groupBy("veh_id", day_of().alias("day"))
        .agg(F.array(*[F.avg(trim) for trim in banks]).alias("levels"))
    )
    levels = daily.select("veh_id", "day", F.posexplode("levels").alias("at", "level")).filter("level is not null")
    key = ["veh_id", "at"]
    every = Window.partitionBy(*key)
    earlier = every.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    centred = levels.select(
        "*",
        F.count(F.lit(1)).over(every).alias("days"),
        F.avg("level").over(every).alias("mean"),
        (F.max("level").over(every) - F.min("level").over(every)).alias("range"),
    ).withColumn("apart", F.col("level") - F.col("mean"))
    sums = centred.select(
        "*",
        F.count(F.lit(1)).over(earlier).alias("before"),
        F.sum("apart").over(earlier).alias("sum_before"),
        F.sum(F.col("apart") ** 2).over(every).alias("unsplit"),
    ).withColumn("after", F.col("days") - F.col("before"))
    possible = sums.filter(
        (F.col("before") >= min_days) & (F.col("after") >= min_days) & (F.col("range") >= least_range)
    )
    gained = F.col("sum_before") ** 2 * (1 / F.col("before") + 1 / F.col("after"))
    rated = possible.withColumn("gained", gained).withColumn("most", F.max("gained").over(every))
    first = F.min(F.struct("day", "days", "mean", "sum_before", "before", "after", "gained", "unsplit")).alias("split")
    found = rated.filter(F.col("gained") > F.col("most") - 1e-9 * F.col("unsplit")).groupBy(*key).agg(first)
    return found.select("veh_id", "at", "split.*").select(
        "veh_id",
        (F.col("at") + 1).alias("bank"),
        "days",
        F.col("day").alias("shift_day"),
        (F.col("mean") + F.col("sum_before") / F.col("before")).alias("mean_before"),
        (F.col("mean") - F.col("sum_before") / F.col("after")).alias("mean_after"),
        (F.col("gained") / F.col("unsplit")).alias("explained"),
    )


# Reference SQL (DuckDB) for the comparison of powertrains.
POWERTRAIN_COMPARISON_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, latitude, longitude, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL
  WINDOW w AS (PARTITION BY veh_id, trip_id ORDER BY timestamp_ms, latitude NULLS FIRST, longitude NULLS FIRST)),
d AS (SELECT veh_id, sum({haversine_sql("lat0", "lon0", "latitude", "longitude")}) AS km FROM s
      WHERE NOT (latitude = 0 AND longitude = 0) AND NOT (lat0 = 0 AND lon0 = 0) GROUP BY veh_id),
v AS (SELECT veh_id, count(engine_rpm) > 0 AS engine, count(hv_battery_soc_pct) > 0 AS battery,
             sum(maf_g_sec) FILTER (WHERE maf_g_sec >= 0) / 14.7 / 740.0 AS l, sum(energy_consumption) AS e
      FROM r WHERE veh_id IS NOT NULL GROUP BY veh_id),
p AS (SELECT CASE WHEN engine AND battery THEN 'hybrid' WHEN engine THEN 'combustion'
                  WHEN battery THEN 'electric' ELSE 'unknown' END AS powertrain,
             count(*) AS vehicles, coalesce(sum(km), 0.0) AS distance_km, sum(l) AS fuel_l, sum(e) AS energy
      FROM v LEFT JOIN d USING (veh_id) GROUP BY 1)
SELECT *, 100 * fuel_l / nullif(distance_km, 0) AS l_per_100km, 100 * energy / nullif(distance_km, 0) AS energy_per_100km
FROM p
"""

# Reference SQL (DuckDB) for charging between trips.
BATTERY_CHARGING_STOPS_SQL = f"""
WITH {READINGS_CTE}, k AS (
  SELECT * FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND day_num IS NOT NULL AND timestamp_ms IS NOT NULL),
c AS (SELECT veh_id, trip_id, day_num, first(hv_battery_soc_pct ORDER BY timestamp_ms, hv_battery_soc_pct) AS soc_first,
             first(hv_battery_soc_pct ORDER BY timestamp_ms DESC, hv_battery_soc_pct) AS soc_before
      FROM k WHERE hv_battery_soc_pct IS NOT NULL GROUP BY ALL),
p AS (SELECT veh_id, trip_id, day_num, first(latitude ORDER BY timestamp_ms DESC, latitude, longitude) AS latitude,
             first(longitude ORDER BY timestamp_ms DESC, latitude, longitude) AS longitude
      FROM k WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0) GROUP BY ALL),
n AS (SELECT *, lead(day_num) OVER w AS next_day_num, lead(soc_first) OVER w AS soc_after FROM c
      WINDOW w AS (PARTITION BY veh_id ORDER BY day_num, trip_id))
SELECT veh_id, trip_id, day_num, next_day_num, soc_before, soc_after, latitude, longitude
FROM n LEFT JOIN p USING (veh_id, trip_id, day_num) WHERE soc_after - soc_before > 20
"""

# Reference SQL (DuckDB) for shifts of the fuel trim: every division of the days is tried.
FUEL_TRIM_SHIFTS_SQL = f"""
WITH {FULL_READINGS_CTE}, b AS (
  SELECT veh_id, day_num, 1 AS bank, long_term_fuel_trim_b1_pct AS trim_pct FROM f
  UNION ALL SELECT veh_id, day_num, 2, long_term_fuel_trim_b2_pct FROM f),
l AS (SELECT veh_id, bank, CAST(floor(day_num) AS BIGINT) AS day, avg(trim_pct) AS level FROM b
      WHERE veh_id IS NOT NULL AND isfinite(day_num) AND isfinite(trim_pct) GROUP BY ALL),
u AS (SELECT veh_id, bank, count(*) AS days, var_pop(level) * count(*) AS unsplit FROM l
      GROUP BY ALL HAVING max(level) - min(level) >= 0.001),
s AS (SELECT veh_id, bank, c.day AS shift_day, avg(l.level) FILTER (WHERE l.day < c.day) AS mean_before,
             avg(l.level) FILTER (WHERE l.day >= c.day) AS mean_after,
             var_pop(l.level) FILTER (WHERE l.day < c.day) * count(*) FILTER (WHERE l.day < c.day)
               + var_pop(l.level) FILTER (WHERE l.day >= c.day) * count(*) FILTER (WHERE l.day >= c.day) AS split
      FROM l JOIN l AS c USING (veh_id, bank) GROUP BY ALL
      HAVING count(*) FILTER (WHERE l.day < c.day) >= 5 AND count(*) FILTER (WHERE l.day >= c.day) >= 5),
t AS (SELECT *, min(split) OVER (PARTITION BY veh_id, bank) AS least FROM s JOIN u USING (veh_id, bank))
SELECT veh_id, bank, days, shift_day, mean_before, mean_after, 1 - split / unsplit AS explained
FROM t WHERE split < least + 1e-9 * unsplit
QUALIFY row_number() OVER (PARTITION BY veh_id, bank ORDER BY shift_day) = 1
"""
