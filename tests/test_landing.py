"""Parsing and auditing landed CSV exports, on made-up files."""

import datetime as dt

import pytest

from fleetlens.plans import ingest
from fleetlens.schema import EXPORT_HEADER_LINE, RAW_HEADERS

# All file contents below are made up for the tests.


def data_line(veh="8", trip="80", ts="100", speed="50", energy="0.2", day="3.25"):
    return f"{day},{veh},{trip},{ts},42.1,-83.1,{speed},3.5,1500,{tail_cells(energy)}"


def tail_cells(energy):
    cells = ["20"] * 16  # columns 10 to 25
    cells.append(energy)  # energy_consumption, column 26
    cells += ["42.1", "-83.1", "1", "2", "48-56", "50"]  # columns 27 to 32
    cells += ['" Main St "', "", '"cafe, ""the"" park"']
    return ",".join(cells)


FILES = {
    "a.csv": ["﻿" + EXPORT_HEADER_LINE + "\r", data_line() + "\r", data_line(veh="8.0", speed="NaN") + "\r",
              data_line(ts="1.5", speed="abc"), "", data_line(speed="-1"), data_line(energy="")],
    "b.csv": [EXPORT_HEADER_LINE.replace("Latitude[deg],Longitude[deg]", "Longitude[deg],Latitude[deg]"),
              data_line()],
    "c.csv": [EXPORT_HEADER_LINE],
    "d.csv": ["﻿" + EXPORT_HEADER_LINE + "\r", data_line() + "\r", data_line(veh="8.0", speed="NaN") + "\r",
              data_line(ts="1.5", speed="abc"), "", data_line(speed="-1"), data_line(energy="")],
    "e.csv": [",".join(RAW_HEADERS[:32]), "1,2,3"],
}
LANDED = {"a.csv": 1, "b.csv": 2, "c.csv": 3, "d.csv": 4, "e.csv": 5, "f.csv": 6}


@pytest.fixture(scope="module")
def landing(spark):
    lines = [(name, i + 1, text) for name, texts in FILES.items() for i, text in enumerate(texts)]
    lines_df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    files = [(name, dt.datetime(2026, 1, day), 10) for name, day in LANDED.items()]
    files_df = spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz, n_bytes long")
    return files_df, lines_df


def test_csv_scan_reads_cells_strictly(landing):
    _, lines = landing
    rows = {(r.file_name, r.line_no): r for r in ingest.csv_scan(lines).collect()}
    assert set(f for f, _ in rows) == {"a.csv", "d.csv"}
    first = rows[("a.csv", 2)]
    assert (first.veh_id, first.trip_id, first.timestamp_ms, first.speed_kmh) == (8, 80, 100, 50.0)
    assert first.speed_limit_kmh is None and first.speed_limit_dir_kmh == 50.0
    assert first.intersection == " Main St " and first.bus_stops is None
    assert first.focus_points == 'cafe, "the" park'
    assert rows[("a.csv", 3)].veh_id == 8 and rows[("a.csv", 3)].speed_kmh is None
    assert rows[("a.csv", 4)].timestamp_ms is None and rows[("a.csv", 4)].speed_kmh is None
    assert ("a.csv", 5) not in rows


def test_batch_ingest_cleans(landing):
    _, lines = landing
    kept = ingest.batch_ingest(lines).collect()
    assert len(kept) == 2  # one clean line in each of the two accepted copies


def test_audit_and_rejections(landing):
    files, lines = landing
    audit = {r.file_name: (r.header_ok, r.data_lines, r.clean_rows, r.dropped_rows)
             for r in ingest.landing_file_audit(files, lines).collect()}
    assert audit["a.csv"] == (True, 5, 1, 4)
    assert audit["b.csv"] == (False, 1, 0, 1)
    assert audit["c.csv"] == (True, 0, 0, 0)
    assert audit["f.csv"] == (False, 0, 0, 0)
    reasons = sorted((r.line_no, r.reason) for r in ingest.rejected_landing_rows(lines).collect()
                     if r.file_name == "a.csv")
    assert reasons == [(3, "speed_missing"), (4, "speed_missing"), (6, "speed_negative"), (7, "energy_missing")]


def test_header_mismatches(landing):
    _, lines = landing
    got = {r.file_name: tuple(r)[1:] for r in ingest.header_mismatches(lines).collect()}
    assert got == {
        "b.csv": (35, 5, "Latitude[deg]", "Longitude[deg]"),
        "e.csv": (32, 33, "Intersection", None),
    }


def test_cell_parse_failures(landing):
    _, lines = landing
    got = {(r.file_name, r.column_name): (r.failures, r.example)
           for r in ingest.cell_parse_failures(lines).collect() if r.file_name == "a.csv"}
    assert got[("a.csv", "speed_limit_kmh")] == (5, "48-56")
    assert got[("a.csv", "timestamp_ms")] == (1, "1.5")
    assert got[("a.csv", "speed_kmh")] == (1, "abc")


def test_duplicate_files(landing):
    files, lines = landing
    assert [tuple(r) for r in ingest.duplicate_landing_files(files, lines).collect()] == [("d.csv", "a.csv", 2)]


def test_late_landed_rows(spark):
    # Made-up files: vehicle 8's day 9.5 lands first, then two rows of its day 4.25.
    lines = [
        ("early.csv", 1, EXPORT_HEADER_LINE), ("early.csv", 2, data_line(day="9.5")),
        ("late.csv", 1, EXPORT_HEADER_LINE), ("late.csv", 2, data_line(day="4.25")),
        ("late.csv", 3, data_line(day="4.25", ts="200")), ("late.csv", 4, data_line(veh="9", day="1.0")),
        ("same.csv", 1, EXPORT_HEADER_LINE), ("same.csv", 2, data_line(day="2.0")),
    ]
    files = [("early.csv", dt.datetime(2026, 2, 1), 1), ("late.csv", dt.datetime(2026, 3, 1), 1),
             ("same.csv", dt.datetime(2026, 2, 1), 1)]
    lines_df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    files_df = spark.createDataFrame(files, "file_name string, landed_at timestamp_ntz, n_bytes long")
    got = sorted(tuple(r) for r in ingest.late_landed_rows(files_df, lines_df).collect())
    assert got == [("late.csv", 2, 5.25)]


def test_read_export_folder_and_header_renames(spark, tmp_path):
    from fleetlens.sources.landing import normalize_headers, read_export_folder

    # Made-up export files: one well-formed with CRLF line ends, one with a bad header.
    (tmp_path / "good.csv").write_text("\r\n".join([EXPORT_HEADER_LINE, data_line(), data_line(ts="200")]) + "\r\n")
    (tmp_path / "bad.csv").write_text("\n".join([EXPORT_HEADER_LINE.replace("Trip", "Tour"), data_line()]) + "\n")
    rows = read_export_folder(spark, str(tmp_path)).select("file_name", "timestamp_ms").collect()
    assert sorted(tuple(r) for r in rows) == [("good.csv", 100), ("good.csv", 200)]

    raw = spark.createDataFrame([(1.0, 2.0, "x")], "`Vehicle Speed[km/h]` double, `Matchted Latitude[deg]` double, other string")
    assert normalize_headers(raw).columns == ["speed_kmh", "matched_latitude", "other"]
