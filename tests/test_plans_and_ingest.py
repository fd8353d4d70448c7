"""Plan shape at scale, and the batch ingest, append and fallback behaviour."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import quality, rankings, timelines
from fleetlens.plans import ingest, jobs

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def data_dir():
    return f"{data_root()}/sf0.01"


def test_vehicle_filter_reaches_the_scan(spark, data_dir):
    df = rankings.speeding_events(jobs.readings(spark, data_dir), veh_id=10, day_min=30, day_max=120)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(veh_id), EqualTo(veh_id,10)" in plan
    assert "ReadSchema: struct<day_num:double,veh_id:bigint,trip_id:bigint,speed_kmh:double>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", [
    "vehicle_summary", "fleet_summary", "trip_summary", "stop_events", "vehicle_last_position",
    "trip_timeline_arrays", "csv_scan", "daily_vehicle_activity", "sample_key_conflicts",
])
def test_no_python_in_hot_paths(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_day_range_reaches_the_scan(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = plan_of(jobs.speeding_events_filtered(spark, data_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(day_num,30.0), LessThanOrEqual(day_num,120.0)" in plan


def test_timeline_limits_rows_before_the_shuffle(spark, data_dir):
    plan = plan_of(timelines.trip_timeline(jobs.readings(spark, data_dir), limit=500))
    assert "WindowGroupLimit" in plan


def test_last_position_uses_partial_aggregation(spark, data_dir):
    plan = plan_of(jobs.vehicle_last_position(spark, data_dir))
    assert "Window" not in plan and "partial_max_by" in plan and "partial_max(timestamp_ms" in plan
    assert "BroadcastHashJoin" in plan


def test_parquet_append_unions_rows(spark, data_dir):
    appended = jobs.parquet_append(spark, data_dir)
    clean = quality.clean_samples(jobs.readings(spark, data_dir)).count()
    landed = ingest.batch_ingest(jobs.landing_lines(spark, data_dir)).count()
    assert appended.count() == clean + landed


def test_source_fallback(spark, data_dir):
    readings_path = f"{data_dir}/readings.parquet"
    scratch = tempfile.mkdtemp(prefix="fallback-")
    n_readings = spark.read.parquet(readings_path).count()
    assert ingest.source_fallback(spark, f"{scratch}/missing", readings_path).count() == n_readings
    os.makedirs(f"{scratch}/empty")
    assert ingest.source_fallback(spark, f"{scratch}/empty", readings_path).count() == n_readings
    os.makedirs(f"{scratch}/corrupt")
    with open(f"{scratch}/corrupt/part-0.parquet", "wb") as fh:
        fh.write(b"this is not parquet")  # made-up broken file
    with pytest.raises(Exception):
        ingest.source_fallback(spark, f"{scratch}/corrupt", readings_path).count()
    processed = jobs.source_fallback(spark, data_dir)
    assert processed.count() == ingest.batch_ingest(jobs.landing_lines(spark, data_dir)).count()


def test_nan_is_null_after_reading(spark):
    df = jobs.readings(spark, f"{data_root()}/odd")
    assert df.filter(F.isnan("speed_kmh") | F.isnan("energy_consumption")).count() == 0


def test_each_landed_line_is_parsed_once(spark, data_dir):
    plan = plan_of(ingest.batch_ingest(jobs.landing_lines(spark, data_dir)))
    assert plan.count("from_csv(") == 1


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from fleetlens.__main__ import available_jobs, main

    assert {"fleet_summary", "csv_scan", "trip_summary"} <= set(available_jobs())
    assert main(["fleet_summary", data_dir, str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() == 1


def test_ingest_writes_quarantine_beside_the_table(spark, data_dir, tmp_path):
    lines = jobs.landing_lines(spark, data_dir)
    table = str(tmp_path / "processed")
    ingest.ingest_landing(lines, table)
    kept = ingest.read_processed(spark, table).count()
    rejected = spark.read.parquet(ingest.quarantine_path(table)).count()
    assert kept == ingest.batch_ingest(lines).count()
    assert kept + rejected == ingest.csv_scan(lines).count()


def test_partitioned_append_keeps_rows(spark, data_dir, tmp_path):
    from collections import Counter

    rows = ingest.batch_ingest(jobs.landing_lines(spark, data_dir))
    flat, by_vehicle = str(tmp_path / "flat"), str(tmp_path / "by_vehicle")
    ingest.append_samples(rows, flat)
    ingest.append_samples(rows, by_vehicle, partition_by=["veh_id"])
    read = lambda path: Counter(tuple(r) for r in ingest.read_processed(spark, path).collect())
    assert read(flat) == read(by_vehicle)
    assert ingest.read_processed(spark, by_vehicle).filter("veh_id = 566").count() == rows.filter("veh_id = 566").count()
