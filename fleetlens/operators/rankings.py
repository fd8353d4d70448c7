"""Driving behaviour rankings: speeding and high-RPM groups.

Filter, then a hash aggregate with map-side combine, then ``orderBy().limit()``
which Spark plans as a top-k (``TakeOrderedAndProject``) without a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import high_rpm_moving, round_half_up, speeding
from fleetlens.sql_common import READINGS_CTE, round_half_up as rsql


def _check(threshold: float, name: str, limit: int) -> None:
    if threshold is None or threshold < 0:
        raise ValueError(f"{name} must be at least 0")
    if limit is None or limit < 1:
        raise ValueError("limit must be at least 1")


def speeding_events(
    df: DataFrame,
    threshold: float = 80.0,
    veh_id: int | None = None,
    day_min: float | None = None,
    day_max: float | None = None,
    limit: int = 200,
) -> DataFrame:
    """Vehicle-trip-day groups ranked by samples strictly above ``threshold`` km/h.

    Optional filters: one vehicle (0 is a real id) and an inclusive day range compared
    with the fractional day.  NULL keys form groups of their own.  Ties rank by the
    keys ascending, NULLs first.
    """
    _check(threshold, "threshold", limit)
    rows = df
    if veh_id is not None:
        rows = rows.filter(F.col("veh_id") == F.lit(veh_id))
    if day_min is not None:
        rows = rows.filter(F.col("day_num") >= F.lit(float(day_min)))
    if day_max is not None:
        rows = rows.filter(F.col("day_num") <= F.lit(float(day_max)))
    keys = ["veh_id", "trip_id", "day_num"]
    groups = rows.filter(speeding(threshold)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("speeding_records"),
        round_half_up(F.max("speed_kmh"), 2).alias("max_speed_kmh"),
        round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed_kmh"),
    )
    return groups.orderBy(
        F.col("speeding_records").desc(), *[F.col(k).asc_nulls_first() for k in keys]
    ).limit(limit)


def high_rpm_driving(
    df: DataFrame,
    rpm_threshold: float = 3500.0,
    veh_id: int | None = None,
    limit: int = 200,
) -> DataFrame:
    """Vehicle-trips ranked by moving samples with engine RPM strictly above the threshold.

    One sample is enough for a group to appear; there is no run-length condition
    (see ``sustained_high_rpm_runs`` for that).
    """
    _check(rpm_threshold, "rpm_threshold", limit)
    rows = df
    if veh_id is not None:
        rows = rows.filter(F.col("veh_id") == F.lit(veh_id))
    keys = ["veh_id", "trip_id"]
    groups = rows.filter(high_rpm_moving(rpm_threshold)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("high_rpm_samples"),
        round_half_up(F.max("engine_rpm"), 1).alias("max_rpm"),
        round_half_up(F.avg("engine_rpm"), 1).alias("avg_rpm"),
        round_half_up(F.avg("speed_kmh"), 2).alias("avg_speed_kmh"),
    )
    return groups.orderBy(
        F.col("high_rpm_samples").desc(), *[F.col(k).asc_nulls_first() for k in keys]
    ).limit(limit)


def _speeding_sql(threshold: float, where: str, limit: int) -> str:
    return f"""
WITH {READINGS_CTE}
SELECT veh_id, trip_id, day_num, count(*) AS speeding_records,
       {rsql("max(speed_kmh)", 2)} AS max_speed_kmh, {rsql("avg(speed_kmh)", 2)} AS avg_speed_kmh
FROM r WHERE speed_kmh > {threshold} {where}
GROUP BY veh_id, trip_id, day_num
ORDER BY speeding_records DESC, veh_id ASC NULLS FIRST, trip_id ASC NULLS FIRST, day_num ASC NULLS FIRST
LIMIT {limit}
"""


def _high_rpm_sql(threshold: float, where: str, limit: int) -> str:
    return f"""
WITH {READINGS_CTE}
SELECT veh_id, trip_id, count(*) AS high_rpm_samples, {rsql("max(engine_rpm)", 1)} AS max_rpm,
       {rsql("avg(engine_rpm)", 1)} AS avg_rpm, {rsql("avg(speed_kmh)", 2)} AS avg_speed_kmh
FROM r WHERE engine_rpm > {threshold} AND speed_kmh > 0 {where}
GROUP BY veh_id, trip_id
ORDER BY high_rpm_samples DESC, veh_id ASC NULLS FIRST, trip_id ASC NULLS FIRST
LIMIT {limit}
"""


# Reference SQL (DuckDB) for the speeding and high-RPM rankings, default and filtered.
SPEEDING_EVENTS_SQL = _speeding_sql(80.0, "", 200)
SPEEDING_EVENTS_FILTERED_SQL = _speeding_sql(90.0, "AND veh_id = 10 AND day_num >= 30 AND day_num <= 120", 1000)
HIGH_RPM_DRIVING_SQL = _high_rpm_sql(3500.0, "", 200)
HIGH_RPM_DRIVING_FILTERED_SQL = _high_rpm_sql(3000.0, "AND veh_id = 10", 50)
