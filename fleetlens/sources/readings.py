"""Reading the sample table.

Analyses expect the canonical 35-column schema with NaN already turned into
NULL: a logger writes NaN for a missing reading, and NaN would otherwise pass
``>= 0`` and ``> 80`` and poison sums and means.  Only double columns are
wrapped, so filters on the bigint ids still reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from fleetlens.functions.columns import nan_to_null
from fleetlens.schema import CANONICAL_COLUMNS


def normalise_missing(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column; all other columns pass through."""
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    return df.select(
        *[nan_to_null(f.name).alias(f.name) if f.name in doubles else f.name for f in df.schema.fields]
    )


def read_samples(spark: SparkSession, path: str, where: Column | None = None) -> DataFrame:
    """Load a Parquet sample table (seed readings or a processed table) with NaN as NULL.

    ``where`` is applied to the stored values before NaN is turned into NULL, so that
    Parquet can use it to skip row groups and files.  Write it so that NaN does not
    pass: a bounded range such as ``day_num.between(30, 120)`` already excludes NaN,
    which compares above every number.
    """
    raw = spark.read.parquet(path).select(*CANONICAL_COLUMNS)
    if where is not None:
        raw = raw.filter(where)
    return normalise_missing(raw)
