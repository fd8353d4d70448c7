"""Ordered sequences of samples: previous-row values and runs of consecutive rows.

Many analyses walk a trip's samples in time order: GPS segments join each row to
the previous one, stops and high-RPM stretches are runs of consecutive rows.  The
obvious plan, ``Window.partitionBy(trip)``, sorts a whole trip in one task, so a
single very long or widely shared trip number would serialise the job.

Here a sequence is cut into time buckets (``floor(timestamp / width)``) and the
window runs per ``(keys, bucket)``.  The width is ``bucket_ms``, or narrower for
keys so dense that a bucket would hold more than ``bucket_rows`` rows.  Only the first row of each bucket needs
information from outside its bucket: the previous bucket's last row, and for
runs, how many runs started before the bucket.  Those come from a bucket-level
table (one row per key and bucket, orders of magnitude smaller than the data),
whose own window is cheap, and are joined back on ``(keys, bucket)``: the same
columns the big side is already partitioned by, so the data is shuffled once.

The order is given as column names sorted ascending with NULLs first; the first
must be the timestamp, so that bucket order agrees with row order.  A NULL
timestamp sorts first, and gets the smallest bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 600_000  # ten minutes of samples per bucket
# A key with more rows than this gets buckets narrower than bucket_ms, sized to
# hold about this many rows each.
DEFAULT_BUCKET_ROWS = 2_000_000
_NULL_BUCKET = -(2**63)

BUCKET = "_seq_bucket"
_RN = "_seq_rn"


def time_bucket(ts_col: str, bucket_ms: int | Column) -> Column:
    """Monotone bucket of a timestamp; NULL timestamps get the smallest bucket."""
    if isinstance(bucket_ms, int) and bucket_ms <= 0:
        raise ValueError("bucket_ms must be positive")
    width = F.lit(int(bucket_ms)) if isinstance(bucket_ms, int) else bucket_ms
    return F.coalesce(F.floor(F.col(ts_col) / width).cast("bigint"), F.lit(_NULL_BUCKET))


def bucketed(df: DataFrame, keys: list[str], ts_col: str, bucket_ms: int, bucket_rows: int) -> DataFrame:
    """``df`` with its time bucket; keys too dense for ``bucket_ms`` get a narrower width.

    Per-key row counts and time spans come from a map-side-combined aggregate.  Only
    keys with more than ``bucket_rows`` rows have a width of their own, at most one for
    every ``bucket_rows`` rows of the table: half a million, a few megabytes, for a
    trillion samples.  So their widths are broadcast and the data is not shuffled for
    them.  Rows sharing one timestamp cannot be split, so a key is spread over at most
    as many buckets as it has distinct timestamps.
    """
    stats = (
        df.filter(F.col(ts_col).isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"), F.min(ts_col).alias("_lo"), F.max(ts_col).alias("_hi"))
        .filter(F.col("_n") > bucket_rows)
    )
    span = (F.col("_hi") - F.col("_lo") + 1).cast("double")
    narrower = F.least(F.lit(bucket_ms), F.floor(span * bucket_rows / F.col("_n")))
    widths = stats.select(*keys, F.greatest(F.lit(1), narrower).cast("bigint").alias("_width"))
    joined = df.join(F.broadcast(widths), on=keys, how="left")
    width = F.coalesce(F.col("_width"), F.lit(bucket_ms))
    return joined.withColumn(BUCKET, time_bucket(ts_col, width)).drop("_width")


def sequence_context(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    previous: list[str] = (),
    flag: Column | None = None,
    run_col: str = "run_id",
    prefix: str = "prev_",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Add, for every row, the previous row's values and optionally a run number.

    ``previous``: columns whose value on the previous row of the sequence is added as
    ``prefix + name`` (NULL on a sequence's first row; NULLs are not skipped).
    ``flag``: a boolean condition; when given, ``run_col`` numbers the maximal runs of
    consecutive rows where it holds (NULL counts as false), 1-based within each
    sequence.  Its value is only meaningful on rows where the flag holds; the flag
    itself is returned as ``_flag``.
    """
    keys, order, previous = list(keys), list(order), list(previous)
    if not order:
        raise ValueError("order needs at least the timestamp column")
    sort = [F.col(c).asc_nulls_first() for c in order]
    within = Window.partitionBy(*keys, BUCKET).orderBy(*sort)
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = bucketed(df, keys, order[0], bucket_ms, bucket_rows)
    passthrough = [c for c in df.columns if c not in keys]
    if flag is not None:
        staged = staged.withColumn("_flag", F.coalesce(flag, F.lit(False)))
    exprs = {_RN: F.row_number().over(within)}
    for c in previous:
        exprs[prefix + c] = F.lag(c).over(within)
    if flag is not None:
        exprs["_lag_flag"] = F.lag("_flag").over(within)
    staged = staged.withColumns(exprs)

    carried = [F.col(c).alias(f"v{i}") for i, c in enumerate(previous)]
    bucket_aggs = []
    if flag is not None:
        start_in = (F.col(_RN) > 1) & F.col("_flag") & ~F.col("_lag_flag")
        staged = staged.withColumn("_start_in", start_in.cast("long"))
        staged = staged.withColumn("_starts_in", F.sum("_start_in").over(running))
        carried.append(F.col("_flag").alias("flag"))
        bucket_aggs += [
            F.min_by("_flag", _RN).alias("_first_flag"),
            F.sum("_start_in").alias("_n_in"),
        ]
    if not carried:
        return staged.drop(_RN)

    # One row per (keys, bucket): its last row's values, and for runs its start counts.
    # The last row keeps every input column, so this branch reads exactly the columns
    # the row-level branch reads and Spark reuses one shuffle of the data for both.
    every = [F.col(c).alias(f"_all_{i}") for i, c in enumerate(passthrough)]
    buckets = staged.groupBy(*keys, BUCKET).agg(
        F.max_by(F.struct(*carried, *every), _RN).alias("_last"), *bucket_aggs
    )
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    carry = buckets.withColumn("_prev_last", F.lag("_last").over(by_bucket))
    keep = [*keys, BUCKET, "_prev_last"]
    if flag is not None:
        carry = carry.withColumn(
            "_first_start",
            (F.col("_first_flag") & ~F.coalesce(F.col("_prev_last.flag"), F.lit(False))).cast("long"),
        )
        carry = carry.withColumn(
            "_offset",
            F.coalesce(
                F.sum(F.col("_n_in") + F.col("_first_start")).over(
                    by_bucket.rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        keep += ["_first_start", "_offset"]
    joined = staged.join(carry.select(*keep), on=[*keys, BUCKET], how="left")

    first = F.col(_RN) == 1
    out = {prefix + c: F.when(first, F.col(f"_prev_last.v{i}")).otherwise(F.col(prefix + c))
           for i, c in enumerate(previous)}
    if flag is not None:
        out[run_col] = F.col("_offset") + F.col("_first_start") + F.col("_starts_in")
    joined = joined.withColumns(out)
    drop = [_RN, "_prev_last"]
    if flag is not None:
        drop += ["_lag_flag", "_start_in", "_starts_in", "_first_start", "_offset"]
    return joined.drop(*drop)


def with_previous(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    previous: list[str],
    prefix: str = "prev_",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Each row with ``prefix + c``: the value of ``c`` on the previous row of its sequence."""
    return sequence_context(
        df, keys, order, previous, prefix=prefix, bucket_ms=bucket_ms, bucket_rows=bucket_rows
    ).drop(BUCKET)


def with_runs(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    flag: Column,
    run_col: str = "run_id",
    bucket_ms: int = DEFAULT_BUCKET_MS,
    bucket_rows: int = DEFAULT_BUCKET_ROWS,
) -> DataFrame:
    """Rows where ``flag`` holds, each with the number of the run of consecutive flagged rows it is in."""
    out = sequence_context(df, keys, order, flag=flag, run_col=run_col, bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    return out.filter(F.col("_flag")).drop("_flag", BUCKET)
