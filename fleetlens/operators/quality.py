"""Data quality: cleaning, quarantine, repeats, key conflicts and shared trip numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import ANOMALY_RULES, clean_sample, rejection_reason
from fleetlens.schema import CANONICAL_COLUMNS
from fleetlens.sql_common import FULL_READINGS_CTE, READINGS_CTE


def clean_samples(df: DataFrame) -> DataFrame:
    """Keep rows with an energy reading and a non-negative speed; nothing is deduplicated."""
    return df.filter(clean_sample())


def rejected_samples(df: DataFrame) -> DataFrame:
    """The rows cleaning drops, each with the first failing test as ``reason``."""
    return (
        df.withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("veh_id", "trip_id", "timestamp_ms", "day_num", "speed_kmh", "energy_consumption", "reason")
    )


def dedup_samples(df: DataFrame) -> DataFrame:
    """One copy of every distinct row; NULLs compare equal, text compares exactly."""
    return df.select(*CANONICAL_COLUMNS).dropDuplicates()


def sample_key_conflicts(df: DataFrame) -> DataFrame:
    """(vehicle, trip, timestamp) keys whose rows are not all exact copies of each other.

    Identical rows are first folded into one row with a count (a hash aggregate
    with map-side combine), so a key's copies never travel individually.
    """
    keys = ["veh_id", "trip_id", "timestamp_ms"]
    rows = df.filter(F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull() & F.col("timestamp_ms").isNotNull())
    distinct_rows = rows.groupBy(*CANONICAL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_key = distinct_rows.groupBy(*keys).agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.filter(F.col("distinct_rows") > 1)


def shared_trip_numbers(df: DataFrame) -> DataFrame:
    """Trip numbers carried by two or more vehicles, with the vehicles and the rows involved."""
    pairs = (
        df.filter(F.col("trip_id").isNotNull() & F.col("veh_id").isNotNull())
        .groupBy("trip_id", "veh_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_trip = pairs.groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("n_vehicles"),
        F.sort_array(F.collect_list("veh_id")).alias("veh_ids"),
        F.sum("n").alias("samples"),
    )
    return per_trip.filter(F.col("n_vehicles") >= 2)


def anomaly_samples(df: DataFrame) -> DataFrame:
    """Every row breaking at least one anomaly rule, with one flag per rule and the hit count."""
    flags = {name: rule() for name, rule in ANOMALY_RULES.items()}
    hits = sum((F.col(n).cast("int") for n in flags), F.lit(0))
    return (
        df.select("veh_id", "trip_id", "timestamp_ms", "speed_kmh", "engine_rpm", "maf_g_sec")
        .withColumns(flags)
        .withColumn("hits", hits)
        .filter(F.col("hits") > 0)
    )


# Reference SQL (DuckDB) for the rows cleaning drops.
REJECTED_SAMPLES_SQL = f"""
WITH {READINGS_CTE}, x AS (
  SELECT veh_id, trip_id, timestamp_ms, day_num, speed_kmh, energy_consumption,
         CASE WHEN energy_consumption IS NULL THEN 'energy_missing' WHEN speed_kmh IS NULL THEN 'speed_missing'
              WHEN speed_kmh < 0 THEN 'speed_negative' END AS reason FROM r)
SELECT * FROM x WHERE reason IS NOT NULL
"""

# Reference SQL (DuckDB) for trip numbers shared by vehicles.
SHARED_TRIP_NUMBERS_SQL = f"""
WITH {READINGS_CTE}
SELECT trip_id, count(DISTINCT veh_id) AS n_vehicles, list_sort(list(DISTINCT veh_id)) AS veh_ids, count(*) AS samples
FROM r WHERE trip_id IS NOT NULL AND veh_id IS NOT NULL GROUP BY trip_id HAVING count(DISTINCT veh_id) >= 2
"""


# Reference SQL (DuckDB) for the row-level quality queries over all 35 columns.
CLEAN_SAMPLES_SQL = f"""
WITH {FULL_READINGS_CTE}
SELECT * FROM f WHERE energy_consumption IS NOT NULL AND speed_kmh >= 0
"""

DEDUP_SAMPLES_SQL = f"""
WITH {FULL_READINGS_CTE}
SELECT DISTINCT * FROM f
"""

SAMPLE_KEY_CONFLICTS_SQL = f"""
WITH {FULL_READINGS_CTE}, d AS (
  SELECT *, count(*) AS copies FROM f
  WHERE veh_id IS NOT NULL AND trip_id IS NOT NULL AND timestamp_ms IS NOT NULL GROUP BY ALL)
SELECT veh_id, trip_id, timestamp_ms, sum(copies) AS rows, count(*) AS distinct_rows
FROM d GROUP BY 1, 2, 3 HAVING count(*) > 1
"""

ANOMALY_SAMPLES_SQL = f"""
WITH {READINGS_CTE}, a AS (
  SELECT veh_id, trip_id, timestamp_ms, speed_kmh, engine_rpm, maf_g_sec,
         coalesce(engine_rpm > 6000 AND speed_kmh = 0, false) AS high_rpm_stopped,
         coalesce(speed_kmh > 0 AND engine_rpm IS NULL, false) AS speed_without_rpm,
         coalesce(speed_kmh > 0 AND engine_rpm = 0, false) AS speed_with_zero_rpm,
         maf_g_sec IS NULL AS missing_maf FROM r)
SELECT *, CAST(high_rpm_stopped AS INTEGER) + CAST(speed_without_rpm AS INTEGER)
          + CAST(speed_with_zero_rpm AS INTEGER) + CAST(missing_maf AS INTEGER) AS hits
FROM a WHERE high_rpm_stopped OR speed_without_rpm OR speed_with_zero_rpm OR missing_maf
"""
