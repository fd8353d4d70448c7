"""Driving episodes found between consecutive samples of a vehicle-trip.

Sequences are keyed by ``(veh_id, trip_id)`` and ordered by timestamp; rows with
equal timestamps are ordered by the other columns an analysis uses, so results do
not depend on input order.  Runs (stops, sustained high RPM) are numbered by
``sequences.with_runs`` and then summarised by a hash aggregate per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import high_rpm_moving
from fleetlens.operators.sequences import DEFAULT_BUCKET_MS, DEFAULT_BUCKET_ROWS, with_previous, with_runs

from fleetlens.sql_common import READINGS_CTE

SEQUENCE_KEYS = ["veh_id", "trip_id"]


def _keyed(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("timestamp_ms").isNotNull()
    )


def sustained_high_rpm_runs(
    df: DataFrame,
    rpm_threshold: float = 3500.0,
    min_samples: int = 3,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Maximal runs of consecutive moving samples above the RPM threshold, at least ``min_samples`` long."""
    if min_samples < 1:
        raise ValueError("min_samples must be at least 1")
    order = ["timestamp_ms", "engine_rpm", "speed_kmh"]
    rows = _keyed(df.select(*SEQUENCE_KEYS, *order))
    runs = with_runs(rows, SEQUENCE_KEYS, order, high_rpm_moving(rpm_threshold),
                     bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    out = runs.groupBy(*SEQUENCE_KEYS, "run_id").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("samples"),
        F.max("engine_rpm").alias("max_rpm"),
    )
    return out.filter(F.col("samples") >= min_samples).select(
        *SEQUENCE_KEYS, "start_ms", "end_ms", "samples", "max_rpm"
    )


def stop_events(
    df: DataFrame,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Maximal runs of stationary samples (speed exactly 0), with duration and first position."""
    order = ["timestamp_ms", "speed_kmh", "latitude", "longitude"]
    rows = _keyed(df.select(*SEQUENCE_KEYS, *order))
    runs = with_runs(rows, SEQUENCE_KEYS, order, F.col("speed_kmh") == 0,
                     bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    out = runs.groupBy(*SEQUENCE_KEYS, "run_id").agg(
        F.min("timestamp_ms").alias("start_ms"),
        F.max("timestamp_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("samples"),
        F.min_by(F.struct("latitude", "longitude"), F.struct(*order)).alias("_first"),
    )
    return out.select(
        *SEQUENCE_KEYS,
        "start_ms",
        "end_ms",
        (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"),
        "samples",
        F.col("_first.latitude").alias("latitude"),
        F.col("_first.longitude").alias("longitude"),
    )


def harsh_braking_events(
    df: DataFrame,
    threshold: float = 3.0,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Consecutive sample pairs decelerating at ``threshold`` m/s² or more, keyed by the later sample."""
    order = ["timestamp_ms", "speed_kmh"]
    rows = _keyed(df.select(*SEQUENCE_KEYS, *order))
    seq = with_previous(rows, SEQUENCE_KEYS, order, ["timestamp_ms", "speed_kmh"],
                        bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    dt_s = (F.col("timestamp_ms") - F.col("prev_timestamp_ms")) / 1000.0
    decel = (F.col("prev_speed_kmh") - F.col("speed_kmh")) / 3.6 / dt_s
    valid = (
        F.col("prev_speed_kmh").isNotNull()
        & F.col("speed_kmh").isNotNull()
        & (F.col("timestamp_ms") > F.col("prev_timestamp_ms"))
    )
    out = seq.filter(valid).withColumn("decel_mps2", decel).filter(F.col("decel_mps2") >= F.lit(float(threshold)))
    return out.select(
        *SEQUENCE_KEYS,
        "timestamp_ms",
        F.col("prev_speed_kmh").alias("speed_before"),
        F.col("speed_kmh").alias("speed_after"),
        "decel_mps2",
    )


def sampling_gaps(
    df: DataFrame,
    gap_ms: int = 5000,
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Consecutive samples of a vehicle-trip more than ``gap_ms`` apart."""
    rows = _keyed(df.select(*SEQUENCE_KEYS, "timestamp_ms"))
    seq = with_previous(rows, SEQUENCE_KEYS, ["timestamp_ms"], ["timestamp_ms"],
                        bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    gap = F.col("timestamp_ms") - F.col("prev_timestamp_ms")
    return seq.filter(gap > F.lit(int(gap_ms))).select(
        *SEQUENCE_KEYS,
        F.col("prev_timestamp_ms").alias("gap_start_ms"),
        F.col("timestamp_ms").alias("gap_end_ms"),
        gap.alias("gap_ms"),
    )


# Reference SQL (DuckDB) for gaps between consecutive samples.
SAMPLING_GAPS_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, trip_id, timestamp_ms,
         lag(timestamp_ms) OVER (PARTITION BY veh_id, trip_id ORDER BY timestamp_ms) AS p
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL)
SELECT veh_id, trip_id, p AS gap_start_ms, timestamp_ms AS gap_end_ms, timestamp_ms - p AS gap_ms
FROM s WHERE timestamp_ms - p > 5000
"""

# Reference SQL (DuckDB) for harsh braking at 3 m/s².
HARSH_BRAKING_EVENTS_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, trip_id, timestamp_ms, speed_kmh,
         lag(timestamp_ms) OVER w AS pt, lag(speed_kmh) OVER w AS ps
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL
  WINDOW w AS (PARTITION BY veh_id, trip_id ORDER BY timestamp_ms ASC, speed_kmh ASC NULLS FIRST))
SELECT veh_id, trip_id, timestamp_ms, ps AS speed_before, speed_kmh AS speed_after,
       (ps - speed_kmh) / 3.6 / ((timestamp_ms - pt) / 1000.0) AS decel_mps2
FROM s WHERE ps IS NOT NULL AND speed_kmh IS NOT NULL AND timestamp_ms > pt
  AND (ps - speed_kmh) / 3.6 / ((timestamp_ms - pt) / 1000.0) >= 3.0
"""

# Reference SQL (DuckDB) for stops: gaps-and-islands over stationary rows.
STOP_EVENTS_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, trip_id, timestamp_ms, speed_kmh, latitude, longitude,
         row_number() OVER w AS rn,
         CASE WHEN speed_kmh = 0 THEN 1 ELSE 0 END AS f
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL
  WINDOW w AS (PARTITION BY veh_id, trip_id ORDER BY timestamp_ms ASC, speed_kmh ASC NULLS FIRST,
               latitude ASC NULLS FIRST, longitude ASC NULLS FIRST)),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY veh_id, trip_id, f ORDER BY rn) AS grp FROM s WHERE f = 1)
SELECT veh_id, trip_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms,
       max(timestamp_ms) - min(timestamp_ms) AS duration_ms, count(*) AS samples,
       (list(latitude ORDER BY rn))[1] AS latitude, (list(longitude ORDER BY rn))[1] AS longitude
FROM g GROUP BY veh_id, trip_id, grp
"""

# Reference SQL (DuckDB) for sustained high-RPM runs (3500 RPM, at least 3 samples).
SUSTAINED_HIGH_RPM_RUNS_SQL = f"""
WITH {READINGS_CTE}, s AS (
  SELECT veh_id, trip_id, timestamp_ms, engine_rpm,
         row_number() OVER (PARTITION BY veh_id, trip_id ORDER BY timestamp_ms ASC,
           engine_rpm ASC NULLS FIRST, speed_kmh ASC NULLS FIRST) AS rn,
         CASE WHEN engine_rpm > 3500 AND speed_kmh > 0 THEN 1 ELSE 0 END AS f
  FROM r WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL),
g AS (SELECT *, rn - row_number() OVER (PARTITION BY veh_id, trip_id, f ORDER BY rn) AS grp FROM s WHERE f = 1)
SELECT veh_id, trip_id, min(timestamp_ms) AS start_ms, max(timestamp_ms) AS end_ms, count(*) AS samples,
       max(engine_rpm) AS max_rpm
FROM g GROUP BY veh_id, trip_id, grp HAVING count(*) >= 3
"""
