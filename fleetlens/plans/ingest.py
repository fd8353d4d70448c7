"""Batch ingest of landed CSV exports and the audits around it.

``batch_ingest`` parses every accepted landing file, cleans the rows and appends
them to the processed Parquet table.  The audits answer the questions an
operator asks about a landing folder: which files were rejected and why, how
many rows each file lost to cleaning, which files are re-uploads, which rows
arrived late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.columns import clean_sample, count_where, rejection_reason, round_half_up
from fleetlens.plans.compaction import current_paths
from fleetlens.plans.workspace import ensure_checkpoint_dir
from fleetlens.schema import CANONICAL_COLUMNS, EXPORT_COLUMNS, RAW_HEADERS, SAMPLE_SCHEMA
from fleetlens.sources.landing import (
    cell_failures,
    csv_scan,
    header_text,
    parse_accepted,
    split_cells,
    strip_line,
    typed_cell,
    with_header_status,
)
from fleetlens.sources.readings import normalise_missing


def cleaned_landing_rows(lines: DataFrame) -> DataFrame:
    """Cleaned rows of accepted files, still carrying ``file_name`` and ``line_no``."""
    return csv_scan(lines).filter(clean_sample())


def batch_ingest(lines: DataFrame) -> DataFrame:
    """The cleaned rows of every accepted landing file, in the 35 canonical columns."""
    return cleaned_landing_rows(lines).select(*CANONICAL_COLUMNS)


def append_samples(rows: DataFrame, table_path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet sample table; existing files are never rewritten.

    The table keeps the canonical schema.  It is unpartitioned unless partition
    columns are given (for example a calendar day, so that day filters prune files).
    """
    writer = rows.select(*CANONICAL_COLUMNS).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path)


def quarantine_path(table_path: str) -> str:
    """Where the rows cleaning drops are kept: a side table next to the processed table."""
    return table_path.rstrip("/") + "_rejected"


def ingest_landing(lines: DataFrame, table_path: str, partition_by: list[str] | None = None) -> None:
    """Append the clean rows of landed lines to the processed table and quarantine the rest beside it.

    The quarantine holds ``(file_name, line_no, veh_id, trip_id, timestamp_ms,
    reason)`` for every parsed row of an accepted file that cleaning drops.
    """
    append_samples(batch_ingest(lines), table_path, partition_by)
    rejected_landing_rows(lines).write.mode("append").parquet(quarantine_path(table_path))


def read_processed(spark: SparkSession, table_path: str) -> DataFrame:
    """The processed table with its fixed schema (an empty folder reads as zero rows).

    Reads the newest version if the table was compacted.  Columns come back in canonical
    order also when the table is partitioned, where Spark would otherwise list partition
    columns last.
    """
    paths = current_paths(spark, table_path)
    return spark.read.schema(SAMPLE_SCHEMA).parquet(*paths).select(*CANONICAL_COLUMNS)


def source_fallback(spark: SparkSession, table_path: str, readings_path: str) -> DataFrame:
    """The analyses' input: the processed table when it has a row, else the seed readings.

    The two are never combined.  A missing or empty processed table falls back to
    the uncleaned readings with NaN turned into NULL; a table that exists but cannot
    be read raises.
    """
    try:
        processed = read_processed(spark, table_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        processed = None
    if processed is not None and not processed.isEmpty():
        return processed
    return normalise_missing(spark.read.parquet(readings_path).select(*CANONICAL_COLUMNS))


def landing_file_audit(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file: header check, data lines, rows kept by cleaning and rows dropped.

    One aggregate over the lines counts both data lines and clean rows; only data
    lines of accepted files are parsed.
    """
    is_data = (F.col("line_no") > 1) & (strip_line("line") != "")
    marked = with_header_status(lines).withColumn("_data", is_data)
    cells = split_cells(marked)
    row = F.struct(*[typed_cell(name, F.col(f"_cells.c{i}")).alias(name)
                     for i, (_, name, _) in enumerate(EXPORT_COLUMNS) if name in ("speed_kmh", "energy_consumption")])
    clean = (
        F.coalesce(F.col("header_ok"), F.lit(False))
        & F.col("_data")
        & row["energy_consumption"].isNotNull()
        & F.coalesce(row["speed_kmh"] >= 0, F.lit(False))
    )
    counts = cells.groupBy("file_name").agg(
        F.max("header_ok").alias("header_ok"),
        count_where(F.col("_data")).alias("data_lines"),
        count_where(clean).alias("clean_rows"),
    )
    audit = files.select("file_name", "landed_at", "n_bytes").join(counts, on="file_name", how="left")
    ok = F.coalesce("header_ok", F.lit(False))
    n_data = F.coalesce("data_lines", F.lit(0)).cast("bigint")
    n_clean = F.coalesce("clean_rows", F.lit(0)).cast("bigint")
    return audit.select(
        "file_name",
        "landed_at",
        "n_bytes",
        ok.alias("header_ok"),
        n_data.alias("data_lines"),
        n_clean.alias("clean_rows"),
        (n_data - n_clean).alias("dropped_rows"),
    )


def rejected_landing_rows(lines: DataFrame) -> DataFrame:
    """Parsed rows of accepted files that cleaning drops, with the first failing test."""
    return (
        csv_scan(lines)
        .withColumn("reason", rejection_reason())
        .filter(F.col("reason").isNotNull())
        .select("file_name", "line_no", "veh_id", "trip_id", "timestamp_ms", "reason")
    )


def header_mismatches(lines: DataFrame) -> DataFrame:
    """Each rejected header: its number of names and where it first departs from the export format."""
    expected = F.array(*[F.lit(h) for h in RAW_HEADERS])
    first = lines.filter(F.col("line_no") == 1).select(
        "file_name", F.split(header_text("line"), ",", -1).alias("names")
    )
    n_expected = len(RAW_HEADERS)
    positions = F.sequence(F.lit(1), F.greatest(F.size("names"), F.lit(n_expected)))
    differs = F.filter(
        positions,
        lambda i: ~F.coalesce(
            F.try_element_at("names", i) == F.try_element_at(expected, i), F.lit(False)
        ),
    )
    found = first.withColumn("_first", F.try_element_at(differs, F.lit(1))).filter(F.col("_first").isNotNull())
    return found.select(
        "file_name",
        F.size("names").alias("found_columns"),
        F.col("_first").cast("int").alias("first_diff"),
        F.try_element_at(expected, F.col("_first")).alias("expected_name"),
        F.try_element_at("names", F.col("_first")).alias("found_name"),
    )


def cell_parse_failures(lines: DataFrame) -> DataFrame:
    """Per accepted file and numeric column: cells that could not be read as numbers."""
    return cell_failures(lines).groupBy("file_name", "column_name").agg(
        F.count(F.lit(1)).alias("failures"),
        F.min("text").alias("example"),
    )


def duplicate_landing_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Landed files whose content repeats an earlier landed file.

    Content is compared through a fingerprint of the file's ``(line_no, line)``
    pairs: two independent 64-bit hashes combined with XOR, plus the line count.
    XOR does not depend on row order, so the fingerprint is a plain hash aggregate
    and no file is ever gathered in one place.  Files with the same fingerprint are
    then checked line by line against the earliest of them, so a hash collision
    cannot produce a false match.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max("line_no").alias("_last"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("fleetlens"))).alias("_h2"),
    ).filter(F.col("_last") >= 2)
    prints = prints.join(files.select("file_name", "landed_at"), on="file_name")
    content = ["n_lines", "_h1", "_h2"]
    # The earliest file and the number of copies per content: a hash aggregate with
    # map-side combine, so a file uploaded very many times is no hot group.
    groups = prints.groupBy(*content).agg(
        F.min_by("file_name", F.struct("landed_at", "file_name")).alias("original_file"),
        F.count(F.lit(1)).alias("copies"),
    ).filter(F.col("copies") > 1)
    ranked = prints.join(groups, on=content).filter(F.col("file_name") != F.col("original_file"))
    # Exact check: every line of the candidate equals the original's line at that number.
    # The candidates feed three joins; writing them once keeps all files from being
    # fingerprinted for each.
    cand = ranked.select("file_name", "original_file", "n_lines", "copies").checkpoint()
    originals = cand.select(F.col("original_file").alias("file_name")).distinct()
    cand_lines = lines.join(cand.select("file_name", "original_file"), on="file_name")
    orig_lines = lines.join(originals, on="file_name", how="left_semi").select(
        F.col("file_name").alias("original_file"), "line_no", F.col("line").alias("_orig_line")
    )
    matched = (
        cand_lines.join(orig_lines, on=["original_file", "line_no"], how="inner")
        .filter(F.col("line") == F.col("_orig_line"))
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("_matched"))
    )
    verified = cand.join(matched, on="file_name").filter(F.col("_matched") == F.col("n_lines"))
    return verified.select("file_name", "original_file", F.col("copies").cast("bigint").alias("copies"))


def late_landed_rows(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per landed file, cleaned rows that arrived after a file carrying a later day for the same vehicle.

    Rows are first folded into one row per (file, vehicle, day) with a count, a
    small table since a trip's samples share their day.  For each vehicle, the
    greatest day seen in files landed strictly earlier is a running maximum over a
    per-(vehicle, landing time) table, joined back to the folded rows.
    """
    rows = (
        cleaned_landing_rows(lines)
        .select("file_name", "veh_id", "day_num")
        .filter(F.col("veh_id").isNotNull() & F.col("day_num").isNotNull())
        .join(files.select("file_name", "landed_at"), on="file_name")
    )
    per_day = rows.groupBy("file_name", "landed_at", "veh_id", "day_num").agg(F.count(F.lit(1)).alias("n"))
    per_landing = per_day.groupBy("veh_id", "landed_at").agg(F.max("day_num").alias("_day_max"))
    earlier = Window.partitionBy("veh_id").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_landing.select("veh_id", "landed_at", F.max("_day_max").over(earlier).alias("_prior_max"))
    late = per_day.join(prior, on=["veh_id", "landed_at"]).filter(F.col("day_num") < F.col("_prior_max"))
    return late.groupBy("file_name").agg(
        F.sum("n").alias("late_rows"),
        round_half_up(F.max(F.col("_prior_max") - F.col("day_num")), 6).alias("max_lag_days"),
    )


# Reference SQL (DuckDB) for re-uploaded files: whole contents compared as text.
DUPLICATE_LANDING_FILES_SQL = """
WITH c AS (
  SELECT l.file_name, f.landed_at,
         string_agg(CAST(line_no AS VARCHAR) || chr(1) || line, chr(2) ORDER BY line_no) AS content
  FROM landing_lines l JOIN landing_files f USING (file_name)
  GROUP BY l.file_name, f.landed_at HAVING max(line_no) >= 2),
r AS (
  SELECT file_name,
         first(file_name ORDER BY landed_at, file_name) OVER (PARTITION BY content) AS original_file,
         count(*) OVER (PARTITION BY content) AS copies
  FROM c)
SELECT file_name, original_file, copies FROM r WHERE file_name <> original_file
"""

# Reference SQL (DuckDB) for rejected headers and where they depart from the export format.
HEADER_MISMATCHES_SQL = (
    "WITH h AS (SELECT file_name, string_split(regexp_replace(regexp_replace(line, '^' || chr(65279), ''), "
    "chr(13) || '$', ''), ',') AS names FROM landing_lines WHERE line_no = 1), "
    "e AS (SELECT [" + ", ".join("'" + h + "'" for h in RAW_HEADERS) + "] AS exp), "
    "d AS (SELECT file_name, names, exp, min(i) AS i FROM h, e, "
    "range(1, greatest(len(names), len(exp)) + 1) t(i) "
    "WHERE names[i] IS DISTINCT FROM exp[i] GROUP BY file_name, names, exp) "
    "SELECT file_name, CAST(len(names) AS INTEGER) AS found_columns, CAST(i AS INTEGER) AS first_diff, "
    "exp[i] AS expected_name, names[i] AS found_name FROM d"
)


__all__ = [
    "append_samples",
    "ingest_landing",
    "quarantine_path",
    "batch_ingest",
    "cell_parse_failures",
    "cleaned_landing_rows",
    "csv_scan",
    "duplicate_landing_files",
    "header_mismatches",
    "landing_file_audit",
    "late_landed_rows",
    "parse_accepted",
    "read_processed",
    "rejected_landing_rows",
    "source_fallback",
    "with_header_status",
]
