"""Small sample tables built by the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.schema import CANONICAL_COLUMNS, SAMPLE_SCHEMA

CORE = ["day_num", "veh_id", "trip_id", "timestamp_ms", "latitude", "longitude",
        "speed_kmh", "maf_g_sec", "engine_rpm", "energy_consumption"]

# Fourteen made-up rows that reach every rule: a GPS gap, a missing RPM, negative
# MAF, a NULL trip, two vehicles sharing trip 50, exactly 80 km/h and 3500 RPM.
EDGE_ROWS = [
    (1.25, 1, 10, 0, 42.00, -83.00, 0.0, 10.0, 6500.0, 0.1),
    (1.25, 1, 10, 1000, 42.01, -83.00, 80.0, 20.0, 3500.0, 0.1),
    (1.25, 1, 10, 2000, None, -83.00, 90.0, None, None, 0.1),
    (1.25, 1, 10, 3000, 42.03, -83.00, 100.0, 30.0, 4000.0, 0.1),
    (1.25, 1, 10, 4000, 42.03, -83.01, 50.0, -1.0, 0.0, None),
    (2.5, 1, 11, 0, 42.10, -83.10, 85.0, 15.0, 3600.0, 0.1),
    (2.0, 2, 20, 0, 42.20, -83.20, 120.0, None, 5000.0, 0.1),
    (2.0, 2, 20, 1000, 42.20, -83.20, 110.0, None, 4500.0, 0.1),
    (2.0, 2, 20, 2000, 42.21, None, 95.0, None, 3000.0, 0.1),
    (3.0, 3, 30, 0, None, None, None, 5.0, 800.0, 0.1),
    (3.0, 3, 30, 1000, None, None, -5.0, 5.0, 6000.0, 0.1),
    (4.0, 4, None, 0, 42.40, -83.40, 10.0, 1.0, 900.0, 0.1),
    (5.0, 5, 50, 0, 42.50, -83.50, 20.0, 2.0, 1000.0, 0.1),
    (6.0, 6, 50, 500, 43.50, -83.50, 30.0, 2.0, 1000.0, 0.1),
]


def samples(spark: SparkSession, rows: list[tuple], columns: list[str] = CORE) -> DataFrame:
    """A full 35-column sample table from rows of the given columns; the rest are NULL."""
    types = {f.name: f.dataType.simpleString() for f in SAMPLE_SCHEMA.fields}
    df = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))
    missing = [F.lit(None).cast(types[c]).alias(c) for c in CANONICAL_COLUMNS if c not in columns]
    return df.select(*columns, *missing).select(*CANONICAL_COLUMNS)
