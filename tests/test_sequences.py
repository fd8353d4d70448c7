"""The bucketed sequence operator equals a plain in-memory walk over each sorted sequence."""

import random

import pytest

from fleetlens.operators.sequences import with_previous, with_runs
from pyspark.sql import functions as F


def _rows(seed: int, n: int = 600):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = rng.choice([1, 1, 1, 1, 2, 3])  # key 1 holds most rows
        ts = None if rng.random() < 0.05 else rng.randrange(0, 5000, 100)
        v = None if rng.random() < 0.1 else float(rng.randrange(0, 4))
        rows.append((key, ts, v))
    rows += rows[:20]  # exact repeats
    return rows


def _sort_key(row):
    _, ts, v = row
    return (ts is not None, ts if ts is not None else 0, v is not None, v if v is not None else 0.0)


def _walk(rows):
    by_key = {}
    for r in rows:
        by_key.setdefault(r[0], []).append(r)
    prev, runs = [], []
    for key, seq in by_key.items():
        seq.sort(key=_sort_key)
        run, last_flag = 0, False
        for i, r in enumerate(seq):
            prev.append((key, r[1], r[2], seq[i - 1][2] if i else None, i > 0))
            flag = r[2] == 0.0
            if flag and not last_flag:
                run += 1
            if flag:
                runs.append((key, r[1], run))
            last_flag = flag
    return prev, runs


@pytest.mark.parametrize("seed,bucket_ms,bucket_rows", [(1, 300, 10**9), (2, 700, 10**9), (3, 100_000, 10**9),
                                                         (4, 100_000, 40), (5, 2_000, 5)])
def test_previous_and_runs_match_brute_force(spark, seed, bucket_ms, bucket_rows):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k long, ts long, v double").withColumn("one", F.lit(1))
    exp_prev, exp_runs = _walk(rows)

    got = with_previous(df, ["k"], ["ts", "v"], ["v", "one"], bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    got_prev = sorted(
        ((r.k, r.ts, r.v, r.prev_v, r.prev_one is not None) for r in got.collect()),
        key=lambda t: tuple((x is None, x) for x in t),
    )
    assert got_prev == sorted(exp_prev, key=lambda t: tuple((x is None, x) for x in t))

    runs = with_runs(df, ["k"], ["ts", "v"], F.col("v") == 0.0, bucket_ms=bucket_ms, bucket_rows=bucket_rows)
    got_runs = sorted(((r.k, r.ts, r.run_id) for r in runs.collect()), key=lambda t: tuple((x is None, x) for x in t))
    assert got_runs == sorted(exp_runs, key=lambda t: tuple((x is None, x) for x in t))


def test_hot_sequence_is_split_across_buckets(spark):
    rows = [(1, t, float(t % 3)) for t in range(0, 200_000, 100)]
    df = spark.createDataFrame(rows, "k long, ts long, v double")
    out = with_previous(df, ["k"], ["ts"], ["ts"], bucket_ms=10_000)
    bad = out.filter((F.col("prev_ts").isNull() & (F.col("ts") != 0)) | (F.col("ts") - F.col("prev_ts") != 100))
    assert bad.count() == 0


def test_dense_keys_get_narrower_buckets(spark):
    from fleetlens.operators.sequences import BUCKET, sequence_context

    # Key 1 holds 2000 rows within one default bucket; key 2 holds 10.
    rows = [(1, t, 0.0) for t in range(0, 200_000, 100)] + [(2, t * 1000, 0.0) for t in range(10)]
    df = spark.createDataFrame(rows, "k long, ts long, v double")
    out = sequence_context(df, ["k"], ["ts"], ["ts"], bucket_ms=600_000, bucket_rows=100)
    buckets = {r.k: r.n for r in out.groupBy("k").agg(F.count_distinct(BUCKET).alias("n")).collect()}
    assert buckets[1] >= 15 and buckets[2] == 1
    assert out.filter((F.col("k") == 1) & (F.col("ts") > 0) & (F.col("ts") - F.col("prev_ts") != 100)).count() == 0
