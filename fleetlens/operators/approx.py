"""Cheap fleet-scale estimates: distinct counts, speed percentiles and the top speeders.

All three are mergeable aggregates: each map task builds a partial sketch or
count and only those partials are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import speeding


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct vehicles, trip numbers and vehicle-trip pairs."""
    pair = F.when(F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull(), F.struct("veh_id", "trip_id"))
    return df.agg(
        F.approx_count_distinct("veh_id", rsd).alias("vehicles"),
        F.approx_count_distinct("trip_id", rsd).alias("trips"),
        F.approx_count_distinct(pair, rsd).alias("vehicle_trips"),
    )


def speed_percentiles_by_vehicle(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speed per vehicle.

    ``percentile_approx`` returns values that occur in the data, with a rank error
    of at most n/accuracy.
    """
    rows = df.filter(F.col("veh_id").isNotNull() & F.col("speed_kmh").isNotNull())
    out = rows.groupBy("veh_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("speed_kmh", [0.5, 0.9, 0.99], accuracy).alias("_p"),
    )
    return out.select("veh_id", "n", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])])


def approx_top_speeding_vehicles(df: DataFrame, threshold: float = 80.0, k: int = 10) -> DataFrame:
    """The ``k`` vehicles with most samples above ``threshold``, ranked.

    Per-vehicle counts are combined inside each map task before the shuffle, so the
    shuffle carries at most one row per vehicle per task; that makes the exact count
    as cheap as a sketch, and the estimate carries no error.
    """
    counts = (
        df.filter(F.col("veh_id").isNotNull() & speeding(threshold))
        .groupBy("veh_id")
        .agg(F.count(F.lit(1)).alias("est_events"))
    )
    top = counts.orderBy(F.col("est_events").desc(), F.col("veh_id").asc()).limit(k)
    # The top-k holds at most k rows, so numbering them in one ordered pass is bounded.
    order = Window.orderBy(F.col("est_events").desc(), F.col("veh_id").asc())
    return top.withColumn("rank", F.row_number().over(order))
