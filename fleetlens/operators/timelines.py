"""The first samples of every trip, as rows or as aligned lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.sequences import BUCKET, DEFAULT_BUCKET_MS, DEFAULT_BUCKET_ROWS, bucketed
from fleetlens.sql_common import READINGS_CTE

TIMELINE_ORDER = ["timestamp_ms", "speed_kmh", "engine_rpm", "maf_g_sec"]


def trip_timeline(df: DataFrame, limit: int = 500, trip_id: int | None = None) -> DataFrame:
    """The earliest ``limit`` samples of each trip number, with their 1-based position ``seq``.

    Trips are keyed by trip number alone, so vehicles sharing a number share a
    timeline.  Rows order by timestamp, then speed, RPM and MAF, NULLs first; NULL
    readings keep their place.  Up to Spark's window group limit threshold, each map
    task keeps only the first ``limit`` rows per trip before the shuffle; above it,
    samples are numbered per time bucket of a trip (see ``_timeline_by_buckets``),
    so a very long trip is never sorted in one task.
    """
    if limit is None or limit < 1:
        raise ValueError("limit must be at least 1")
    rows = df.filter(F.col("trip_id").isNotNull())
    if trip_id is not None:
        rows = rows.filter(F.col("trip_id") == F.lit(trip_id))
    rows = rows.select("trip_id", *TIMELINE_ORDER)
    threshold = int(df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold", "1000"))
    if limit > threshold:
        return _timeline_by_buckets(rows, limit)
    w = Window.partitionBy("trip_id").orderBy(*[F.col(c).asc_nulls_first() for c in TIMELINE_ORDER])
    return (
        rows.withColumn("seq", F.row_number().over(w))
        .filter(F.col("seq") <= limit)
        .select("trip_id", "seq", *TIMELINE_ORDER)
    )


def _timeline_by_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """First ``limit`` samples per trip without a trip-wide sort.

    Rows are cut into time buckets per trip; a bucket-level table (one row per trip
    and bucket) gives each bucket the number of rows before it, keeps only buckets
    that start before position ``limit``, and rows are numbered within their bucket.
    """
    staged = bucketed(rows, ["trip_id"], "timestamp_ms", DEFAULT_BUCKET_MS, DEFAULT_BUCKET_ROWS)
    counts = staged.groupBy("trip_id", BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("trip_id").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    kept = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).filter(
        F.col("_before") < limit
    )
    within = Window.partitionBy("trip_id", BUCKET).orderBy(*[F.col(c).asc_nulls_first() for c in TIMELINE_ORDER])
    numbered = staged.join(kept.select("trip_id", BUCKET, "_before"), on=["trip_id", BUCKET]).withColumn(
        "seq", (F.col("_before") + F.row_number().over(within)).cast("int")
    )
    return numbered.filter(F.col("seq") <= limit).select("trip_id", "seq", *TIMELINE_ORDER)


def pack_timeline(timeline: DataFrame) -> DataFrame:
    """Pack timeline rows into four aligned lists per trip.

    The rows are collected as structs and sorted by ``seq``: collecting the readings
    directly would drop NULLs and misalign the lists.  Each list holds at most the
    timeline's limit.
    """
    packed = timeline.groupBy("trip_id").agg(
        F.sort_array(F.collect_list(F.struct("seq", *TIMELINE_ORDER))).alias("s")
    )
    return packed.select(
        "trip_id",
        F.size("s").alias("count"),
        F.transform("s", lambda x: x["timestamp_ms"]).alias("timestamps"),
        F.transform("s", lambda x: x["speed_kmh"]).alias("speed_kmh"),
        F.transform("s", lambda x: x["engine_rpm"]).alias("rpm"),
        F.transform("s", lambda x: x["maf_g_sec"]).alias("maf_g_per_s"),
    )


def trip_timeline_arrays(df: DataFrame, limit: int = 500, trip_id: int | None = None) -> DataFrame:
    """Each trip's first samples as aligned lists: timestamps, speed, RPM and MAF."""
    return pack_timeline(trip_timeline(df, limit, trip_id))


_TIMELINE_ROWS = f"""
WITH {READINGS_CTE}, t AS (
  SELECT trip_id, row_number() OVER (PARTITION BY trip_id ORDER BY timestamp_ms ASC NULLS FIRST,
           speed_kmh ASC NULLS FIRST, engine_rpm ASC NULLS FIRST, maf_g_sec ASC NULLS FIRST) AS seq,
         timestamp_ms, speed_kmh, engine_rpm, maf_g_sec
  FROM r WHERE trip_id IS NOT NULL)"""

# Reference SQL (DuckDB) for the first 500 samples of every trip, as rows and as lists.
TRIP_TIMELINE_SQL = _TIMELINE_ROWS + """
SELECT trip_id, CAST(seq AS INTEGER) AS seq, timestamp_ms, speed_kmh, engine_rpm, maf_g_sec FROM t WHERE seq <= 500
"""

TRIP_TIMELINE_ARRAYS_SQL = _TIMELINE_ROWS + """
SELECT trip_id, CAST(count(*) AS INTEGER) AS count, list(timestamp_ms ORDER BY seq) AS timestamps,
       list(speed_kmh ORDER BY seq) AS speed_kmh, list(engine_rpm ORDER BY seq) AS rpm,
       list(maf_g_sec ORDER BY seq) AS maf_g_per_s
FROM t WHERE seq <= 500 GROUP BY trip_id
"""
