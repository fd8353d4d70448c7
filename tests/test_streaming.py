"""The ingest stream on a folder of made-up export files."""

import os
import tempfile

import pytest

from fleetlens.plans import ingest as batch
from fleetlens.plans.files import write_json
from fleetlens.schema import EXPORT_HEADER_LINE
from fleetlens.streaming import ingest


def line(veh, trip, ts, speed, energy="0.1", day="2.5"):
    tail = ",".join(["1"] * 16 + [energy] + ["42.1", "-83.1", "1", "2", "50", "50", "", "", ""])
    return f"{day},{veh},{trip},{ts},42.{ts % 97},-83.1,{speed},3.0,2000,{tail}"


# Made-up export files, written in this order with increasing modification times.
FILES = [
    ("f1.csv", [EXPORT_HEADER_LINE, line(1, 10, 100, 90), line(1, 10, 200, -1)]),
    ("f2.csv", []),
    ("f3.csv", [EXPORT_HEADER_LINE]),
    ("f4.csv", [EXPORT_HEADER_LINE.replace("VehId", "Vehicle"), line(2, 20, 100, 50)]),
    ("f5.csv", [EXPORT_HEADER_LINE, line(2, 20, 100, 85), line(2, 20, 300, 40, energy="")]),
]


def write_files(folder, files, start):
    for i, (name, lines) in enumerate(files):
        path = os.path.join(folder, name)
        with open(path, "w") as fh:
            fh.write("\n".join(lines) + ("\n" if lines else ""))
        os.utime(path, (start + i, start + i))


@pytest.fixture()
def folders():
    root = tempfile.mkdtemp(prefix="stream-test-")
    os.makedirs(f"{root}/landing")
    return root


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_one_file_per_batch_and_restart(spark, folders):
    landing, table, ckpt = f"{folders}/landing", f"{folders}/table", f"{folders}/ckpt"
    write_files(landing, FILES[:3], 1_000_000)
    run(ingest.start_ingest(spark, landing, table, ckpt, available_now=True))
    run(ingest.start_ingest(spark, landing, table, ckpt, available_now=True))  # nothing new
    write_files(landing, FILES[3:], 2_000_000)
    run(ingest.start_ingest(spark, landing, table, ckpt, available_now=True))

    rows = batch.read_processed(spark, table).select("veh_id", "timestamp_ms", "speed_kmh").collect()
    assert sorted(tuple(r) for r in rows) == [(1, 100, 90.0), (2, 100, 85.0)]
    log = sorted(tuple(r) for r in ingest.ingest_log(spark, table, landing).drop("seconds").collect())
    assert log == [
        (0, "f1.csv", True, 1),
        (1, "f2.csv", False, 0),
        (2, "f3.csv", True, 0),
        (3, "f4.csv", False, 0),
        (4, "f5.csv", True, 1),
    ]
    written = [n for n in os.listdir(table) if n.endswith(".parquet")]
    assert len(written) == 2  # batches without clean rows wrote nothing


def test_replayed_batch_adds_nothing(spark, folders):
    landing, table = f"{folders}/landing", f"{folders}/table"
    write_files(landing, FILES[:1], 1_000_000)
    files = spark.read.format("binaryFile").load(landing)
    ingest.write_batch(files, 7, table)
    ingest.write_batch(files, 7, table)
    assert batch.read_processed(spark, table).count() == 1


def test_every_staged_file_reaches_the_table(spark, folders):
    landing, table, ckpt = f"{folders}/landing", f"{folders}/table", f"{folders}/ckpt"
    write_files(landing, [("big.csv", [EXPORT_HEADER_LINE, *(line(1, 10, 100 * i, 50) for i in range(25))])], 1_000_000)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        run(ingest.start_ingest(spark, landing, table, ckpt, available_now=True))
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert batch.read_processed(spark, table).count() == 25


def test_a_repeated_batch_finishes_an_interrupted_commit(spark, folders, monkeypatch):
    landing, table = f"{folders}/landing", f"{folders}/table"
    write_files(landing, [("big.csv", [EXPORT_HEADER_LINE, *(line(1, 10, 100 * i, 50) for i in range(25))])], 1_000_000)
    files = spark.read.format("binaryFile").load(landing)
    spark.conf.set("spark.sql.files.maxRecordsPerFile", 10)
    try:
        entries, staging = ingest._stage_batch(files, 0, table)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    write_json(spark, f"{table}/{ingest.STAGING_DIR}/{ingest._batch_folder(0)}.json", [{"staging": staging}, *entries])
    first = min(name for name in os.listdir(staging) if name.startswith("part-"))
    os.rename(f"{staging}/{first}", f"{table}/part-{ingest._batch_folder(0)}-{first[5:]}")
    assert ingest.write_batch(files, 0, table) == entries  # divided into one file, were it staged again
    assert ingest.write_batch(files, 0, table) == entries
    assert batch.read_processed(spark, table).count() == 25


def test_several_files_per_batch_are_logged_one_by_one(spark, folders):
    landing, table = f"{folders}/landing", f"{folders}/table"
    again = ("f6 [copy].csv", FILES[0][1] * 2)  # repeats a file, its header included
    write_files(landing, [*FILES, again], 1_000_000)
    run(ingest.start_ingest(spark, landing, table, f"{folders}/ckpt", available_now=True, max_files_per_trigger=4))
    log = sorted(tuple(r) for r in ingest.ingest_log(spark, table, landing, 4).drop("seconds").collect())
    assert log == [
        (0, "f1.csv", True, 1),
        (0, "f2.csv", False, 0),
        (0, "f3.csv", True, 0),
        (0, "f4.csv", False, 0),
        (1, "f5.csv", True, 1),
        (1, "f6 [copy].csv", True, 2),
    ]
    files = spark.read.format("binaryFile").load(landing).filter("path like '%f1%' or path like '%f5%'")
    assert ingest.write_batch(files, 1, table) and batch.read_processed(spark, table).count() == 4


def test_a_large_file_is_read_by_many_tasks(spark, folders):
    landing = f"{folders}/landing"
    write_files(landing, [("big.csv", [EXPORT_HEADER_LINE, *(line(1, 10, 100 * i, 50) for i in range(4_000))])], 1_000_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        rows = ingest.clean_landed_rows(spark.read.format("binaryFile").load(landing))
        assert rows.rdd.getNumPartitions() > 4
        assert rows.count() == rows.distinct().count() == 4_000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")


def test_local_checkpoint_settings_end_with_the_start(spark, folders):
    landing, ckpt = f"{folders}/landing", f"{folders}/ckpt"
    write_files(landing, FILES[:2], 1_000_000)
    run(ingest.start_ingest(spark, landing, f"{folders}/table", ckpt, available_now=True))
    # Files with checksums would each have started a process.
    assert len(os.listdir(f"{ckpt}/sources/0")) == len(os.listdir(f"{ckpt}/commits")) == 2
    assert {spark.conf.get(name, None) for name in ingest.LOCAL_CHECKPOINT} == {None}
