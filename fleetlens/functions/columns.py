"""Column expressions shared by the analyses.

Everything here is a plain ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fuel estimate constants for gasoline: stoichiometric air-fuel ratio and fuel density.
AIR_FUEL_RATIO = 14.7
FUEL_DENSITY_G_PER_L = 740.0
# The logger is assumed to write one sample per second.
SAMPLE_INTERVAL_S = 1.0

EARTH_RADIUS_KM = 6371.0

# Anomaly rule thresholds.
HIGH_RPM_STOPPED_RPM = 6000.0


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(col(c), F.lit(None).cast("double"))


def round_half_up(c: str | Column, digits: int) -> Column:
    """Round half away from zero, as reports show figures."""
    return F.round(col(c), digits)


def litres_factor(sample_interval_s: float = SAMPLE_INTERVAL_S) -> float:
    """Litres of fuel per (g/s of mass air flow) sample."""
    return sample_interval_s / AIR_FUEL_RATIO / FUEL_DENSITY_G_PER_L


def usable_maf(maf: str | Column = "maf_g_sec") -> Column:
    """Mass air flow that counts towards fuel: readings at least 0, else NULL."""
    m = col(maf)
    return F.when(m >= 0, m)


def fuel_litres(maf: str | Column = "maf_g_sec", sample_interval_s: float = SAMPLE_INTERVAL_S) -> Column:
    """Aggregate: litres burnt, from the sum of usable MAF samples; NULL when none qualifies."""
    return F.sum(usable_maf(maf)) * F.lit(litres_factor(sample_interval_s))


def haversine_km(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in km; NULL when any coordinate is NULL.

    ``least`` skips NULLs, so the explicit guard keeps a missing coordinate from
    turning into a half-circumference segment.
    """
    a1, o1, a2, o2 = col(lat1), col(lon1), col(lat2), col(lon2)
    p1, p2 = F.radians(a1), F.radians(a2)
    dlat = F.radians(a2 - a1)
    dlon = F.radians(o2 - o1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    dist = F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), h)))
    present = a1.isNotNull() & o1.isNotNull() & a2.isNotNull() & o2.isNotNull()
    return F.when(present, dist)


def grid_cell(c: str | Column, cells_per_degree: int = 100) -> Column:
    """Index of the grid cell a coordinate falls in (0.01 degree cells by default)."""
    return F.floor(col(c) * cells_per_degree).cast("bigint")


def day_of(day_num: str | Column = "day_num") -> Column:
    """Calendar day number of a fractional day."""
    return F.floor(col(day_num)).cast("bigint")


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true; NULL counts as false, never NULL itself."""
    return F.count(F.when(cond, F.lit(1)))


# --- Sensor anomaly rules -------------------------------------------------------------
# A comparison with NULL is false, so each rule is false rather than NULL on missing data.

def high_rpm_stopped(rpm: str = "engine_rpm", speed: str = "speed_kmh") -> Column:
    """Engine revving above 6000 RPM while the vehicle stands still."""
    return F.coalesce((col(rpm) > HIGH_RPM_STOPPED_RPM) & (col(speed) == 0), F.lit(False))


def speed_without_rpm(rpm: str = "engine_rpm", speed: str = "speed_kmh") -> Column:
    """Moving with no engine RPM reading at all."""
    return F.coalesce((col(speed) > 0) & col(rpm).isNull(), F.lit(False))


def speed_with_zero_rpm(rpm: str = "engine_rpm", speed: str = "speed_kmh") -> Column:
    """Moving while the engine reports 0 RPM."""
    return F.coalesce((col(speed) > 0) & (col(rpm) == 0), F.lit(False))


def missing_maf(maf: str = "maf_g_sec") -> Column:
    """No mass air flow reading (a negative reading is a glitch, not a missing one)."""
    return col(maf).isNull()


ANOMALY_RULES = {
    "high_rpm_stopped": high_rpm_stopped,
    "speed_without_rpm": speed_without_rpm,
    "speed_with_zero_rpm": speed_with_zero_rpm,
    "missing_maf": missing_maf,
}


def anomaly_hits() -> Column:
    """Number of anomaly rules a row breaks, 0 to 4."""
    total = F.lit(0)
    for rule in ANOMALY_RULES.values():
        total = total + rule().cast("int")
    return total


# --- Driving predicates -----------------------------------------------------------------

def speeding(threshold: float, speed: str = "speed_kmh") -> Column:
    """Strictly above the threshold; exactly the threshold is not speeding."""
    return col(speed) > F.lit(float(threshold))


def high_rpm_moving(rpm_threshold: float, rpm: str = "engine_rpm", speed: str = "speed_kmh") -> Column:
    """Engine strictly above the RPM threshold while the vehicle moves."""
    return (col(rpm) > F.lit(float(rpm_threshold))) & (col(speed) > 0)


def has_fix(lat: str = "latitude", lon: str = "longitude") -> Column:
    """Both GPS coordinates present; (0, 0) counts as a fix."""
    return col(lat).isNotNull() & col(lon).isNotNull()


def clean_sample() -> Column:
    """The ingest cleaning rule: energy present and a non-negative speed."""
    return F.coalesce(
        col("energy_consumption").isNotNull() & col("speed_kmh").isNotNull() & (col("speed_kmh") >= 0),
        F.lit(False),
    )


def rejection_reason() -> Column:
    """Why cleaning drops a row: the first failing test, or NULL for a kept row."""
    return (
        F.when(col("energy_consumption").isNull(), F.lit("energy_missing"))
        .when(col("speed_kmh").isNull(), F.lit("speed_missing"))
        .when(col("speed_kmh") < 0, F.lit("speed_negative"))
    )
