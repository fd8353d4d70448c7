"""Run a job over a data folder and write its result as Parquet.

    python -m fleetlens JOB DATA_DIR OUTPUT [--show N]
    python -m fleetlens --list

``DATA_DIR`` holds ``readings.parquet``, ``landing_files.parquet`` and
``landing_lines.parquet``.  The session comes from ``spark-submit`` or the
environment; jobs that write intermediate tables use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from fleetlens.plans import jobs

_HELPERS = {"readings", "landing_files", "landing_lines", "read_samples", "scratch_path"}


def available_jobs() -> dict:
    """Every ``(spark, data_dir)`` job of ``fleetlens.plans.jobs`` by name."""
    out = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or name in _HELPERS or not inspect.isfunction(fn):
            continue
        if fn.__module__ == jobs.__name__ and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m fleetlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--show", type=int, default=0, help="also print the first N rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list:
        for name in sorted(known):
            print(name)
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in known:
        parser.error("give a known JOB, DATA_DIR and OUTPUT (see --list)")
    spark = SparkSession.builder.appName(f"fleetlens-{args.job}").getOrCreate()
    result = known[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        spark.read.parquet(args.output).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
