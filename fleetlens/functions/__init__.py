"""Column expressions: rounding, NaN handling, haversine distance, fuel and rule predicates."""

from fleetlens.functions.columns import (
    ANOMALY_RULES,
    anomaly_hits,
    clean_sample,
    count_where,
    day_of,
    fuel_litres,
    grid_cell,
    has_fix,
    haversine_km,
    high_rpm_moving,
    litres_factor,
    nan_to_null,
    rejection_reason,
    round_half_up,
    speeding,
    usable_maf,
)

__all__ = [
    "ANOMALY_RULES",
    "anomaly_hits",
    "clean_sample",
    "count_where",
    "day_of",
    "fuel_litres",
    "grid_cell",
    "has_fix",
    "haversine_km",
    "high_rpm_moving",
    "litres_factor",
    "nan_to_null",
    "rejection_reason",
    "round_half_up",
    "speeding",
    "usable_maf",
]
