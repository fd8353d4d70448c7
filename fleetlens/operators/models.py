"""Learned models over the samples: fuel-rate calibration, energy consumption, sensor abnormality.

Training reduces the data to small sufficient statistics with distributed
aggregates (sums, cross-products, covariances); only those statistics (a handful
of numbers per vehicle, or a k-by-k matrix) reach the driver.  Scoring is then a
plain column expression evaluated where the data lives.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import AIR_FUEL_RATIO, FUEL_DENSITY_G_PER_L
from fleetlens.operators.sequences import BUCKET, sequence_context


# --- Fuel-rate calibration ----------------------------------------------------------------

def assumed_fuel_slope() -> float:
    """L/h of fuel per g/s of air that the MAF-based fuel estimate assumes."""
    return 3600.0 / AIR_FUEL_RATIO / FUEL_DENSITY_G_PER_L


def fuel_rate_calibration(df: DataFrame, min_samples: int = 100) -> DataFrame:
    """Per vehicle, the least-squares slope through the origin from MAF to reported fuel rate.

    ``k = sum(maf*fuel) / sum(maf^2)``; ``ratio`` compares it with the slope the
    fixed constants assume; ``r2`` is the share of the label's variance explained,
    NULL when the label is constant.  Everything comes from one hash aggregate of
    per-vehicle sums.
    """
    maf, fuel = F.col("maf_g_sec"), F.col("fuel_rate_l_hr")
    rows = df.filter(F.col("veh_id").isNotNull() & fuel.isNotNull() & maf.isNotNull() & (maf >= 0))
    sums = rows.groupBy("veh_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.sum(maf * fuel).alias("_sxy"),
        F.sum(maf * maf).alias("_sxx"),
        F.sum(fuel * fuel).alias("_syy"),
        F.var_pop(fuel).alias("_var"),
        (F.max(fuel) == F.min(fuel)).alias("_constant"),
    ).filter(F.col("samples") >= min_samples)
    k = F.try_divide(F.col("_sxy"), F.col("_sxx"))
    # Residual sum of squares of the through-origin fit: syy - sxy^2 / sxx.
    sse = F.col("_syy") - F.col("_sxy") * k
    sst = F.col("_var") * F.col("samples")
    r2 = F.when(~F.col("_constant"), F.lit(1.0) - F.try_divide(sse, sst))
    return sums.select(
        "veh_id",
        "samples",
        k.alias("k"),
        (k / F.lit(assumed_fuel_slope())).alias("ratio"),
        r2.alias("r2"),
    )


# --- Energy consumption model --------------------------------------------------------------

def energy_features() -> dict[str, Column]:
    """The engineered inputs of the energy model, by name."""
    return {
        "speed": F.col("speed_kmh"),
        "speed_sq": F.col("speed_kmh") * F.col("speed_kmh"),
        "speed_cube": F.col("speed_kmh") * F.col("speed_kmh") * F.col("speed_kmh"),
        "climb": F.col("gradient") * F.col("speed_kmh"),
        "ac_kw": F.coalesce(F.col("ac_power_kw"), F.col("ac_power_w") / 1000.0, F.lit(0.0)),
        "heater_kw": F.coalesce(F.col("heater_power_w") / 1000.0, F.lit(0.0)),
        "temp_dev": F.abs(F.col("outside_air_temp_c") - F.lit(20.0)),
    }


def holdout_flag(fraction: float = 0.2) -> Column:
    """A deterministic train/test split: a row is held out when its content hash falls in the fraction."""
    bucket = F.pmod(F.xxhash64("veh_id", "trip_id", "timestamp_ms", "day_num", "energy_consumption"), F.lit(1000))
    return bucket < F.lit(int(fraction * 1000))


def with_elapsed_seconds(df: DataFrame) -> DataFrame:
    """Each row with ``elapsed_s``, the seconds since the last earlier timestamp of its vehicle-trip.

    Rows sharing a timestamp, such as repeated rows, get the same value.  It is NULL on a
    trip's first timestamp and where the vehicle, trip or timestamp is missing.
    """
    keys = ["veh_id", "trip_id"]
    rows = sequence_context(df, keys, ["timestamp_ms"], previous=["timestamp_ms"])
    # Only the first row of a timestamp follows an earlier one; the others take its value.
    # They share its bucket, so the data keeps its partitioning.
    earlier = F.when(F.col("prev_timestamp_ms") < F.col("timestamp_ms"), F.col("prev_timestamp_ms"))
    same_time = Window.partitionBy(*keys, BUCKET, "timestamp_ms")
    known = F.col("veh_id").isNotNull() & F.col("trip_id").isNotNull()
    elapsed = F.when(known, (F.col("timestamp_ms") - F.max(earlier).over(same_time)) / 1000.0)
    return rows.withColumn("elapsed_s", elapsed).drop("prev_timestamp_ms", BUCKET)


def _solve_least_squares(stats: Row, n: int, ridge: float) -> np.ndarray:
    """Coefficients from the sums ``xx_i_j`` and ``xy_i`` of the normal equations over ``n`` features."""
    xtx = np.zeros((n, n))
    xty = np.zeros(n)
    for i in range(n):
        xty[i] = stats[f"xy_{i}"] or 0.0
        for j in range(i, n):
            xtx[i, j] = xtx[j, i] = stats[f"xx_{i}_{j}"] or 0.0
    # Standardise the diagonal so that the small ridge term is scale-free.
    scale = np.sqrt(np.maximum(np.diag(xtx), 1e-300))
    a = xtx / np.outer(scale, scale) + ridge * np.eye(n)
    beta = np.linalg.solve(a, xty / scale)
    return beta / scale


def energy_consumption_model(df: DataFrame, holdout: float = 0.2, ridge: float = 1e-9) -> DataFrame:
    """A model of a sample's energy consumption from speed, climb, auxiliaries and temperature.

    A sample's reading is the energy used since the previous sample, so the model
    predicts power and multiplies it by the time since then.  Power is linear in speed
    and its square and cube (rolling and air resistance), gradient times speed
    (climbing), air-conditioning and heater power, and the distance of the outside
    temperature from 20 °C.  A trip's first sample has no previous one and counts the
    fleet's median interval.

    Rows need an energy reading, speed and gradient.  About ``holdout`` of the rows,
    chosen by hashing, are held out from training.  Returns every usable row with its
    prediction, residual and split, so accuracy on the held-out rows can be measured.
    """
    ids = ["veh_id", "trip_id", "timestamp_ms"]
    inputs = ["day_num", "energy_consumption", "speed_kmh", "gradient", "ac_power_kw", "ac_power_w",
              "heater_power_w", "outside_air_temp_c"]
    base = with_elapsed_seconds(df.select(*ids, *inputs)).filter(
        F.col("energy_consumption").isNotNull() & F.col("speed_kmh").isNotNull() & F.col("gradient").isNotNull()
    )
    power = [F.lit(1.0), *(F.coalesce(c, F.lit(0.0)) for c in energy_features().values())]
    rows = base.select(
        *ids, "energy_consumption", "elapsed_s", holdout_flag(holdout).alias("held_out"),
        *[c.alias(f"f_{i}") for i, c in enumerate(power)],
    )
    n = len(power)
    x = [F.col(f"f_{i}") * F.col("elapsed_s") for i in range(n)]
    stats = rows.filter(~F.col("held_out") & F.col("elapsed_s").isNotNull()).agg(
        F.percentile_approx("elapsed_s", 0.5).alias("median_s"),
        *[F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(n) for j in range(i, n)],
        *[F.sum(x[i] * F.col("energy_consumption")).alias(f"xy_{i}") for i in range(n)],
    ).first()
    beta = _solve_least_squares(stats, n, ridge)
    elapsed = F.coalesce("elapsed_s", F.lit(float(stats["median_s"] or 0.0)))
    total = sum((F.lit(float(b)) * F.col(f"f_{i}") for i, b in enumerate(beta)), F.lit(0.0))
    scored = rows.withColumn("predicted", total * elapsed)
    return scored.select(
        *ids, "energy_consumption", "predicted",
        (F.col("energy_consumption") - F.col("predicted")).alias("residual"), "held_out",
    )


# --- Air flow model --------------------------------------------------------------------------

def maf_gap_fill(df: DataFrame, folds: int = 5, ridge: float = 1e-9) -> DataFrame:
    """Estimate every sample's mass air flow from engine speed and load, so that gaps can be filled.

    Air flow is about engine speed times load; products of both up to the third degree
    describe the rest.  Samples are dealt to ``folds`` by vehicle, trip and time, and each is
    estimated by a model learned from the other folds, so neither its own reading nor that
    of a repeated row is used.  Rows need both inputs; an estimate is never below 0, and is 0
    where there is nothing to learn from.
    """
    ids = ["veh_id", "trip_id", "timestamp_ms"]
    rpm, load = F.col("engine_rpm") / 1000.0, F.col("absolute_load_pct") / 100.0
    terms = [F.lit(1.0), rpm, load, rpm * load, rpm * rpm, load * load, rpm * rpm * load, rpm * load * load]
    n = len(terms)
    fold = F.pmod(F.xxhash64(*ids), F.lit(folds)).cast("int")
    rows = df.filter(F.col("engine_rpm").isNotNull() & F.col("absolute_load_pct").isNotNull()).select(
        *ids, "maf_g_sec", fold.alias("fold"), *[term.alias(f"f_{i}") for i, term in enumerate(terms)]
    )
    finite = sum((F.abs(f"f_{i}") for i in range(n)), F.lit(0.0)) < float("inf")
    x = [F.col(f"f_{i}") for i in range(n)]
    stats = rows.filter((F.col("maf_g_sec") >= 0) & (F.col("maf_g_sec") < float("inf")) & finite).groupBy("fold").agg(
        *[F.sum(x[i] * x[j]).alias(f"xx_{i}_{j}") for i in range(n) for j in range(i, n)],
        *[F.sum(x[i] * F.col("maf_g_sec")).alias(f"xy_{i}") for i in range(n)],
    ).collect()  # one row per fold
    estimate = F.lit(0.0)
    for own in range(folds):
        others = [row.asDict() for row in stats if row["fold"] != own]
        if others:
            beta = _solve_least_squares({k: sum(row[k] for row in others) for k in others[0]}, n, ridge)
            value = sum((F.lit(float(b)) * c for b, c in zip(beta, x)), F.lit(0.0))
            estimate = F.when((F.col("fold") == own) & finite, F.greatest(value, F.lit(0.0))).otherwise(estimate)
    return rows.select(*ids, "maf_g_sec", estimate.alias("estimated_maf_g_sec"))


# --- Sensor abnormality ------------------------------------------------------------------------

ANOMALY_FEATURES = ["speed_kmh", "engine_rpm", "maf_g_sec", "absolute_load_pct"]


def _chi2_quantile(p: float, k: int) -> float:
    """Chi-square quantile by the Wilson-Hilferty approximation."""
    # The normal quantile comes from bisection on the error function.
    lo, hi = -10.0, 10.0
    for _ in range(80):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < p:
            lo = mid
        else:
            hi = mid
    z = (lo + hi) / 2
    return k * (1 - 2 / (9 * k) + z * math.sqrt(2 / (9 * k))) ** 3


def _pooled(groups: list[Row], chosen: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Mean vector and covariance matrix of the chosen readings over groups that all have them."""
    n = np.array([g["n"] for g in groups], dtype=float)
    means = np.array([[g[f"m_{i}"] for i in chosen] for g in groups])
    mean = n @ means / n.sum()
    cov = np.zeros((len(chosen), len(chosen)))
    for size, m, g in zip(n, means, groups):
        within = np.array([[g[f"c_{min(i, j)}_{max(i, j)}"] for j in chosen] for i in chosen])
        cov += size * (within + np.outer(m - mean, m - mean))
    return mean, cov / n.sum()


def sample_anomaly_model(df: DataFrame, features: list[str] = ANOMALY_FEATURES, p: float = 0.999) -> DataFrame:
    """Score how unusual each sample's combination of readings is (squared Mahalanobis distance).

    A sample is scored on the readings that it has: an electric vehicle, for example,
    has no engine readings.  For every set of available readings, their mean vector and
    covariance matrix come from all samples that have at least these.  One aggregate
    learns them, with a row per set; the inverse covariances become a quadratic-form
    column expression, so scoring runs inside code generation.  ``is_anomaly`` marks
    scores above the ``p`` quantile of a chi-square distribution with one degree of
    freedom per reading, the score's distribution for normally distributed readings.
    Every input row is returned; one without any of the readings has a NULL score and
    a NULL ``is_anomaly``.
    """
    k = len(features)
    available = sum((F.when(F.col(f).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0))
                     for i, f in enumerate(features)), F.lit(0))
    rows = df.select("veh_id", "trip_id", "timestamp_ms", *features, available.alias("_available"))
    groups = rows.groupBy("_available").agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)],
        *[F.covar_pop(features[i], features[j]).alias(f"c_{i}_{j}") for i in range(k) for j in range(i, k)],
    ).collect()  # at most 2 ** k rows
    score = F.lit(None).cast("double")
    cutoff = F.lit(None).cast("double")
    for have in sorted(g["_available"] for g in groups if g["_available"]):
        chosen = [i for i in range(k) if have >> i & 1]
        mean, cov = _pooled([g for g in groups if g["_available"] & have == have], chosen)
        precision = np.linalg.pinv(cov)
        centred = [F.col(features[i]) - F.lit(float(m)) for i, m in zip(chosen, mean)]
        distance = sum((F.lit(float(precision[i, j])) * a * b
                        for i, a in enumerate(centred) for j, b in enumerate(centred)), F.lit(0.0))
        matches = F.col("_available") == have
        score = F.when(matches, distance).otherwise(score)
        cutoff = F.when(matches, F.lit(_chi2_quantile(p, len(chosen)))).otherwise(cutoff)
    scored = rows.withColumn("score", score).withColumn("is_anomaly", F.col("score") > cutoff)
    return scored.drop("_available")
