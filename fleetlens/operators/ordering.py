"""Global ordering helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order: list[Column], band: Column, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... in a total order without sorting them all in one task.

    ``band`` must never fall along ``order`` and take few values, thousands at most.  Rows are
    numbered within their band, and the sizes of the bands before it are added.
    """
    rows = df.withColumn("_band", band)
    sizes = rows.groupBy("_band").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_band").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_band", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_band").orderBy(*order))
    numbered = rows.withColumn("_place", place).join(offsets, on="_band")
    return numbered.withColumn(name, (F.col("_before") + F.col("_place")).cast("int")).drop("_band", "_before", "_place")
