"""GPS tracks: segments, trip summaries, distance-based reports and elevation profiles.

All consecutive-row work goes through ``sequences``, which splits each trip into
time buckets so no single task sorts a whole trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    count_where,
    day_of,
    fuel_litres,
    has_fix,
    haversine_km,
    round_half_up,
)
from fleetlens.operators.sequences import DEFAULT_BUCKET_MS, DEFAULT_BUCKET_ROWS, sequence_context, with_previous

TRACK_ORDER = ["timestamp_ms", "latitude", "longitude"]
from fleetlens.sql_common import READINGS_CTE, haversine_sql, round_half_up as rsql


def _non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def segments(
    df: DataFrame,
    keys: list[str] = ("trip_id",),
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Every row with non-NULL keys, with the previous row's coordinates and the segment length.

    All input columns are kept, so callers can aggregate other readings alongside.
    A segment is void (NULL) when any of its four coordinates is missing, so gaps
    are never bridged.
    """
    keys = list(keys)
    rows = _non_null(df, keys)
    # Rows tied on time and position (two vehicles sharing a trip number, or repeated
    # keys with different readings) are ordered by their other columns, so every run
    # gives the same segments.
    order = TRACK_ORDER + [c for c in df.columns if c not in keys and c not in TRACK_ORDER]
    out = with_previous(rows, keys, order, ["latitude", "longitude"], bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    return out.withColumn(
        "segment_km", haversine_km("prev_latitude", "prev_longitude", "latitude", "longitude")
    )


def trip_segments(
    df: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Every GPS segment of every trip number, unrounded."""
    return segments(df.select("trip_id", "veh_id", *TRACK_ORDER), ["trip_id"], bucket_ms, bucket_rows).select(
        "trip_id",
        "veh_id",
        "timestamp_ms",
        "latitude",
        "longitude",
        "prev_latitude",
        "prev_longitude",
        "segment_km",
    )


def trip_summary(df: DataFrame, keys: list[str] = ("trip_id",), trip_id: int | None = None,
                 bucket_ms: int = DEFAULT_BUCKET_MS, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per trip: vehicle, first and last timestamp, GPS distance and mean speed.

    ``keys=("trip_id",)`` merges vehicles sharing a trip number and reports the
    smallest vehicle id; ``keys=("veh_id", "trip_id")`` keeps them apart.
    """
    keys = list(keys)
    rows = df.select("veh_id", "trip_id", "speed_kmh", *TRACK_ORDER)
    if trip_id is not None:
        rows = rows.filter(F.col("trip_id") == F.lit(trip_id))
    segs = segments(rows, keys, bucket_ms, bucket_rows)
    aggs = [] if "veh_id" in keys else [F.min("veh_id").alias("veh_id")]
    out = segs.groupBy(*keys).agg(
        *aggs,
        F.min("timestamp_ms").alias("start_time"),
        F.max("timestamp_ms").alias("end_time"),
        round_half_up(F.sum("segment_km"), 3).alias("distance_km"),
        round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed"),
    )
    lead = ["trip_id", "veh_id"] if keys == ["trip_id"] else ["veh_id", "trip_id"]
    return out.select(*lead, "start_time", "end_time", "distance_km", "avg_speed")


def vehicle_trip_summary(
    df: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per (vehicle, trip number): times, GPS distance and mean speed, without merging vehicles."""
    return trip_summary(df, ["veh_id", "trip_id"], bucket_ms=bucket_ms, bucket_rows=bucket_rows)


def trip_extremes(df: DataFrame) -> DataFrame:
    """Per trip number: samples, first and last timestamp, peak speed and RPM."""
    return (
        df.filter(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(
            F.count(F.lit(1)).alias("samples"),
            F.min("timestamp_ms").alias("start_time"),
            F.max("timestamp_ms").alias("end_time"),
            F.max("speed_kmh").alias("max_speed_kmh"),
            F.max("engine_rpm").alias("max_rpm"),
        )
    )


def trip_fuel_efficiency(df: DataFrame, sample_interval_s: float = 1.0,
                         bucket_ms: int = DEFAULT_BUCKET_MS, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per trip number: GPS distance, estimated fuel and litres per 100 km."""
    segs = segments(df.select("trip_id", "maf_g_sec", *TRACK_ORDER), ["trip_id"], bucket_ms, bucket_rows)
    per_trip = segs.groupBy("trip_id").agg(
        F.sum("segment_km").alias("_km"),
        fuel_litres("maf_g_sec", sample_interval_s).alias("_l"),
    )
    rate = F.when(F.col("_km") != 0, F.lit(100.0) * F.col("_l") / F.col("_km"))
    return per_trip.select(
        "trip_id",
        round_half_up("_km", 3).alias("distance_km"),
        round_half_up("_l", 4).alias("fuel_l"),
        round_half_up(rate, 2).alias("l_per_100km"),
    )


def daily_vehicle_activity(df: DataFrame, sample_interval_s: float = 1.0,
                           bucket_ms: int = DEFAULT_BUCKET_MS, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Per vehicle and calendar day: samples, trips, GPS distance and estimated fuel.

    Segments come from trips keyed by trip number and count towards the vehicle and
    day of their later row.  Rows without a trip number have no segment but still
    count as samples, so they join the segment rows through a union, not a join.
    """
    cols = ["veh_id", "trip_id", "day_num", "maf_g_sec", *TRACK_ORDER]
    rows = df.select(*cols)
    with_trip = segments(rows, ["trip_id"], bucket_ms, bucket_rows).select(*cols, "segment_km")
    without_trip = rows.filter(F.col("trip_id").isNull()).withColumn(
        "segment_km", F.lit(None).cast("double")
    )
    both = with_trip.unionByName(without_trip).withColumn("day", day_of("day_num"))
    out = both.filter(F.col("veh_id").isNotNull() & F.col("day").isNotNull()).groupBy("veh_id", "day").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("trip_id").alias("trips"),
        F.coalesce(round_half_up(F.sum("segment_km"), 3), F.lit(0.0)).alias("distance_km"),
        round_half_up(fuel_litres("maf_g_sec", sample_interval_s), 4).alias("fuel_l"),
    )
    return out


def gps_gap_report(
    df: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per trip number: samples, samples without a fix, void segments and the longest fix-less run."""
    rows = df.filter(F.col("trip_id").isNotNull()).select("trip_id", *TRACK_ORDER)
    rows = rows.withColumns({"_fix": has_fix(), "_row": F.lit(True)})
    ctx = sequence_context(
        rows, ["trip_id"], TRACK_ORDER, previous=["_fix", "_row"], flag=~F.col("_fix"), bucket_ms=bucket_ms,
        bucket_rows=bucket_rows,
    )
    void = F.col("prev__row").isNotNull() & (~F.col("_fix") | ~F.col("prev__fix"))
    totals = ctx.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("samples"),
        count_where(~F.col("_fix")).alias("no_fix_samples"),
        count_where(void).alias("void_segments"),
    )
    runs = (
        ctx.filter(F.col("_flag"))
        .groupBy("trip_id", "run_id")
        .agg(F.count(F.lit(1)).alias("_len"))
        .groupBy("trip_id")
        .agg(F.max("_len").alias("_longest"))
    )
    return totals.join(runs, on="trip_id", how="left").select(
        "trip_id",
        "samples",
        "no_fix_samples",
        "void_segments",
        F.coalesce("_longest", F.lit(0)).cast("bigint").alias("longest_gap"),
    )


def trip_elevation_gain(
    df: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Per (vehicle, trip): climb and descent along the smoothed elevation, and its range."""
    keys = ["veh_id", "trip_id"]
    rows = _non_null(df.select(*keys, "timestamp_ms", "elevation_smoothed_m"), keys)
    seq = with_previous(rows, keys, ["timestamp_ms", "elevation_smoothed_m"], ["elevation_smoothed_m"],
                        bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    diff = F.col("elevation_smoothed_m") - F.col("prev_elevation_smoothed_m")
    return seq.groupBy(*keys).agg(
        F.coalesce(F.sum(F.when(diff > 0, diff)), F.lit(0.0)).alias("gain_m"),
        F.coalesce(F.sum(F.when(diff < 0, -diff)), F.lit(0.0)).alias("loss_m"),
        F.min("elevation_smoothed_m").alias("min_m"),
        F.max("elevation_smoothed_m").alias("max_m"),
    )


def _segments_sql(keys: str, ties: str = "veh_id") -> str:
    return f"""
{READINGS_CTE}, s AS (
  SELECT *, lag(latitude) OVER w AS prev_latitude, lag(longitude) OVER w AS prev_longitude
  FROM r WHERE {" AND ".join(k + " IS NOT NULL" for k in keys.split(", "))}
  WINDOW w AS (PARTITION BY {keys} ORDER BY timestamp_ms ASC NULLS FIRST, latitude ASC NULLS FIRST,
               longitude ASC NULLS FIRST, {", ".join(t + " ASC NULLS FIRST" for t in ties.split(", "))})),
g AS (SELECT *, {haversine_sql("prev_latitude", "prev_longitude", "latitude", "longitude")} AS segment_km FROM s)"""


# Reference SQL (DuckDB) for segments and trip summaries.
TRIP_SEGMENTS_SQL = f"""
WITH {_segments_sql("trip_id")}
SELECT trip_id, veh_id, timestamp_ms, latitude, longitude, prev_latitude, prev_longitude, segment_km FROM g
"""

TRIP_SUMMARY_SQL = f"""
WITH {_segments_sql("trip_id", "veh_id, speed_kmh")}
SELECT trip_id, min(veh_id) AS veh_id, min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
       {rsql("sum(segment_km)", 3)} AS distance_km, {rsql("avg(speed_kmh)", 2)} AS avg_speed
FROM g GROUP BY trip_id
"""

VEHICLE_TRIP_SUMMARY_SQL = f"""
WITH {_segments_sql("veh_id, trip_id", "speed_kmh")}
SELECT veh_id, trip_id, min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
       {rsql("sum(segment_km)", 3)} AS distance_km, {rsql("avg(speed_kmh)", 2)} AS avg_speed
FROM g GROUP BY veh_id, trip_id
"""

TRIP_FUEL_EFFICIENCY_SQL = f"""
WITH {_segments_sql("trip_id", "maf_g_sec")}, t AS (
  SELECT trip_id, sum(segment_km) AS km, sum(CASE WHEN maf_g_sec >= 0 THEN maf_g_sec END) * (1.0 / 14.7 / 740.0) AS l
  FROM g GROUP BY trip_id)
SELECT trip_id, {rsql("km", 3)} AS distance_km, {rsql("l", 4)} AS fuel_l,
       {rsql("CASE WHEN km <> 0 THEN 100.0 * l / km END", 2)} AS l_per_100km FROM t
"""

# Reference SQL (DuckDB) for per-trip extremes.
TRIP_EXTREMES_SQL = f"""
WITH {READINGS_CTE}
SELECT trip_id, count(*) AS samples, min(timestamp_ms) AS start_time, max(timestamp_ms) AS end_time,
       max(speed_kmh) AS max_speed_kmh, max(engine_rpm) AS max_rpm
FROM r WHERE trip_id IS NOT NULL GROUP BY trip_id
"""

# Reference SQL (DuckDB) for the elevation profile per vehicle-trip.
TRIP_ELEVATION_GAIN_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, trip_id, elevation_smoothed_m AS e,
         elevation_smoothed_m - lag(elevation_smoothed_m) OVER (PARTITION BY veh_id, trip_id
           ORDER BY timestamp_ms ASC NULLS FIRST, elevation_smoothed_m ASC NULLS FIRST) AS d
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL)
SELECT veh_id, trip_id, coalesce(sum(CASE WHEN d > 0 THEN d END), 0.0) AS gain_m,
       coalesce(sum(CASE WHEN d < 0 THEN -d END), 0.0) AS loss_m, min(e) AS min_m, max(e) AS max_m
FROM s GROUP BY veh_id, trip_id
"""


# Reference SQL (DuckDB) for the GPS gap report per trip number.
GPS_GAP_REPORT_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT trip_id, (latitude IS NOT NULL AND longitude IS NOT NULL) AS fix, row_number() OVER w AS rn,
         lag(latitude IS NOT NULL AND longitude IS NOT NULL) OVER w AS pfix
  FROM r WHERE trip_id IS NOT NULL
  WINDOW w AS (PARTITION BY trip_id ORDER BY timestamp_ms ASC NULLS FIRST, latitude ASC NULLS FIRST,
               longitude ASC NULLS FIRST)),
runs AS (SELECT trip_id, rn - row_number() OVER (PARTITION BY trip_id ORDER BY rn) AS g FROM s WHERE NOT fix),
longest AS (SELECT trip_id, max(c) AS longest FROM (SELECT trip_id, g, count(*) AS c FROM runs GROUP BY trip_id, g)
            GROUP BY trip_id),
totals AS (SELECT trip_id, count(*) AS samples, count(*) FILTER (WHERE NOT fix) AS no_fix_samples,
           count(*) FILTER (WHERE pfix IS NOT NULL AND (NOT fix OR NOT pfix)) AS void_segments
           FROM s GROUP BY trip_id)
SELECT totals.*, coalesce(longest.longest, 0) AS longest_gap FROM totals LEFT JOIN longest USING (trip_id)
"""

# Reference SQL (DuckDB) for activity per vehicle and calendar day.
DAILY_VEHICLE_ACTIVITY_SQL = f"""
WITH {_segments_sql("trip_id", "veh_id, day_num, maf_g_sec")}, a AS (
  SELECT veh_id, trip_id, day_num, maf_g_sec, segment_km FROM g
  UNION ALL SELECT veh_id, trip_id, day_num, maf_g_sec, NULL FROM r WHERE trip_id IS NULL)
SELECT veh_id, CAST(floor(day_num) AS BIGINT) AS day, count(*) AS samples, count(DISTINCT trip_id) AS trips,
       coalesce({rsql("sum(segment_km)", 3)}, 0.0) AS distance_km,
       {rsql("sum(CASE WHEN maf_g_sec >= 0 THEN maf_g_sec END) * (1.0 / 14.7 / 740.0)", 4)} AS fuel_l
FROM a WHERE veh_id IS NOT NULL AND day_num IS NOT NULL GROUP BY 1, 2
"""
