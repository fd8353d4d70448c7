"""Landed CSV exports: header check and strict cell parsing into the sample schema.

A landing file is accepted only when its first line, less a byte-order mark and a
trailing carriage return, is exactly the 35 export headers in order.  Each later
non-empty line of an accepted file is one row.  Cells are split by Spark's CSV
parser (``from_csv``): commas inside double quotes do not split, a doubled quote
is one quote, missing trailing cells are NULL and extra cells are ignored.

Numbers are read strictly: a cell is a number only in plain decimal or exponent
form.  Anything else (empty, ``NaN``, junk such as ``n/a``, ranges such as
``48-56``) is NULL, so no NaN ever reaches the processed table.  Ids and times
take whole numbers written as ``8`` or ``8.0``; a fraction is NULL.

Lines arrive either as a table ``(file_name, line_no, line)`` or as files, which
``read_exports`` reads with Spark's text source: a large file is divided among tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.plans.files import hadoop_path
from fleetlens.schema import (
    CANONICAL_COLUMNS,
    COLUMN_TYPES,
    DOUBLE_COLUMNS,
    EXPORT_COLUMNS,
    EXPORT_HEADER_LINE,
    ID_COLUMNS,
    TEXT_COLUMNS,
)

NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+([.]0*)?$"

# Every cell is read as text first; types are applied by the strict rules below.
_RAW_CELLS = ", ".join(f"c{i} string" for i in range(len(EXPORT_COLUMNS)))
_CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def strip_line(line: str | Column) -> Column:
    """A line without its trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def header_text(line: str | Column) -> Column:
    """A first line without a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(strip_line(line), "^\ufeff", "")


def header_ok(line: str | Column) -> Column:
    """Whether a first line is exactly the export header."""
    return F.coalesce(header_text(line) == F.lit(EXPORT_HEADER_LINE), F.lit(False))


def parse_number(cell: Column) -> Column:
    """A double from a plain decimal or exponent number; NULL for anything else."""
    return F.when(cell.rlike(NUMBER_PATTERN), cell.try_cast("double"))


_NUMBER_PARTS = r"^([+-]?)([0-9]*)(?:[.]([0-9]*))?(?:[eE]([+-]?[0-9]+))?$"


def parse_whole(cell: Column) -> Column:
    """A bigint from a whole number such as ``8``, ``8.0`` or ``8e3``; NULL for fractions and junk.

    Works on the digits as written, so it is exact: the number is whole when every
    digit that lands after the decimal point, once the exponent is applied, is 0.
    """
    sign = F.regexp_extract(cell, _NUMBER_PARTS, 1)
    int_part = F.regexp_extract(cell, _NUMBER_PARTS, 2)
    frac_part = F.regexp_extract(cell, _NUMBER_PARTS, 3)
    exponent_text = F.regexp_extract(cell, _NUMBER_PARTS, 4)
    # An exponent too large for an int stays NULL, so only an all-zero number survives it.
    exponent = F.when(exponent_text == "", F.lit(0)).otherwise(exponent_text.try_cast("int"))
    digits = F.concat(int_part, frac_part)
    # The value is digits * 10^-scale.
    scale = F.length(frac_part) - exponent
    significant = F.regexp_replace(digits, "^0+", "")
    n = F.length(digits)
    kept = F.substring(digits, 1, F.greatest(n - scale, F.lit(0)))
    magnitude = (
        F.when(significant == "", F.lit("0"))
        .when((scale <= 0) & (F.length(significant) - scale <= 19), F.concat(significant, F.repeat(F.lit("0"), -scale)))
        .when(scale <= 0, F.lit(None))
        .when(scale >= n, F.lit(None))
        .when(F.substring(digits, n - scale + 1, scale).rlike("^0*$"), kept)
    )
    whole = F.concat(sign, magnitude).try_cast("bigint")
    # Most cells are plain integers ("8", "8.0"): read those directly, and leave the
    # digit-by-digit path to the other number forms.
    plain = F.regexp_extract(cell, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    return F.when(cell.rlike(WHOLE_PATTERN), plain).when(cell.rlike(NUMBER_PATTERN), whole)


def is_whole(cell: Column) -> Column:
    """Whether a text is a number without a fraction, also one too large for a bigint."""
    fraction = F.regexp_extract(cell, _NUMBER_PARTS, 3)
    exponent_text = F.regexp_extract(cell, _NUMBER_PARTS, 4)
    exponent = F.when(exponent_text == "", F.lit(0.0)).otherwise(exponent_text.try_cast("double"))
    digits = F.concat(F.regexp_extract(cell, _NUMBER_PARTS, 2), fraction)
    last_zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    whole = (last_zeros == F.length(digits)) | (F.length(fraction) - exponent <= last_zeros)
    return cell.rlike(NUMBER_PATTERN) & whole


def typed_cell(name: str, cell: Column) -> Column:
    kind = COLUMN_TYPES[name]
    if kind == "string":
        return F.when(cell != "", cell)
    if name in ID_COLUMNS:
        return parse_whole(cell)
    return parse_number(cell)


def split_cells(lines: DataFrame) -> DataFrame:
    """Add ``_cells``: the 35 raw text cells of each line, split the CSV way.

    The parsed struct is produced once per line by a generator.  Reading its fields
    straight off ``from_csv`` would let the optimizer give every field its own
    pruned ``from_csv``, parsing each line once per column.
    """
    parsed = lines.select(
        "*", F.inline(F.array(F.from_csv(strip_line("line"), _RAW_CELLS, _CSV_OPTIONS)))
    )
    names = [f"c{i}" for i in range(len(EXPORT_COLUMNS))]
    return parsed.select(
        *[c for c in parsed.columns if c not in names], F.struct(*names).alias("_cells")
    )


def with_header_status(lines: DataFrame) -> DataFrame:
    """Attach each file's ``header_ok`` to its lines; a file without a line 1 is not accepted.

    Only the files' first lines are read for it.
    """
    status = lines.filter(F.col("line_no") == 1).groupBy("file_name").agg(F.bool_and(header_ok("line")).alias("header_ok"))
    return lines.join(status, on="file_name", how="left").withColumn(
        "header_ok", F.coalesce("header_ok", F.lit(False))
    )


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty once a trailing carriage return is removed."""
    return lines.filter((F.col("line_no") > 1) & (strip_line("line") != ""))


def parse_accepted(lines: DataFrame) -> DataFrame:
    """Typed rows of accepted files from lines carrying their file's ``header_ok``."""
    cells = split_cells(data_lines(lines.filter(F.col("header_ok"))))
    typed = [typed_cell(name, F.col(f"_cells.c{i}")).alias(name) for i, (_, name, _) in enumerate(EXPORT_COLUMNS)]
    return cells.select("file_name", "line_no", *typed)


def csv_scan(lines: DataFrame) -> DataFrame:
    """Parse landed lines ``(file_name, line_no, line)`` into typed, canonically named rows."""
    return parse_accepted(with_header_status(lines))


def cell_failures(lines: DataFrame) -> DataFrame:
    """Cells of accepted files that hold text but could not be read as numbers.

    One row per failing cell: file, line, canonical column name and the raw text.
    Empty cells, missing trailing cells and the literal ``NaN`` are missing values,
    not failures; nor are whole numbers beyond a bigint, although they become NULL.
    """
    cells = split_cells(data_lines(with_header_status(lines).filter(F.col("header_ok"))))
    checks = []
    for i, (_, name, kind) in enumerate(EXPORT_COLUMNS):
        if name in TEXT_COLUMNS:
            continue
        raw = F.col(f"_cells.c{i}")
        failed = raw.isNotNull() & (raw != "NaN") & typed_cell(name, raw).isNull()
        if name in ID_COLUMNS:
            failed &= ~is_whole(raw)
        checks.append(F.when(failed, F.struct(F.lit(name).alias("column_name"), raw.alias("text"))))
    exploded = cells.select(
        "file_name", "line_no", F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("f")
    )
    return exploded.select("file_name", "line_no", "f.column_name", "f.text")


def accepted_exports(spark: SparkSession, paths: list[str]) -> list[str]:
    """Those of the files whose first line is the export header.

    Only the first bytes of each file are read, no more than an accepted header has.
    """
    most = len(EXPORT_HEADER_LINE.encode()) + len("\ufeff\r\n".encode())

    def accepted(path: str) -> bool:
        source, fs = hadoop_path(spark, path)
        stream = fs.open(source)
        try:
            start = bytes(stream.readNBytes(most)).decode("utf-8", "replace")
        finally:
            stream.close()
        return start.split("\n")[0].removesuffix("\r").removeprefix("\ufeff") == EXPORT_HEADER_LINE

    if len(paths) == 1:
        return paths if accepted(paths[0]) else []
    with ThreadPoolExecutor(16) as pool:
        return [path for path, ok in zip(paths, pool.map(accepted, paths), strict=True) if ok]


@lru_cache(maxsize=1)
def _export_columns(context: SparkContext) -> tuple[list[Column], ...]:
    """Filter, cells, values and typed columns of export files' lines, one step after the other.

    An application builds these few hundred expressions once: for a small file that takes longer than parsing it.
    """
    # Spark gives the name as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("file_name")
    cells = F.inline(F.array(F.from_csv(strip_line("value"), _RAW_CELLS, _CSV_OPTIONS)))

    def parsed(names: list[str], parse: Callable[[Column], Column]) -> Column:
        # One expression for all columns of a kind keeps the plan of a small file short.
        return F.transform(F.array(*[F.col(f"c{CANONICAL_COLUMNS.index(name)}") for name in names]), parse)

    numbers = {"_doubles": DOUBLE_COLUMNS, "_ids": ID_COLUMNS}
    places = {name: F.col(kind)[at].alias(name) for kind, names in numbers.items() for at, name in enumerate(names)}
    texts = [typed_cell(name, F.col(f"c{CANONICAL_COLUMNS.index(name)}")).alias(name) for name in TEXT_COLUMNS]
    values = [parsed(DOUBLE_COLUMNS, parse_number).alias("_doubles"), parsed(ID_COLUMNS, parse_whole).alias("_ids")]
    typed = [places.get(name, F.col(name)) for name in CANONICAL_COLUMNS]
    file_name = F.col("file_name")
    is_row = (strip_line("value") != "") & ~header_ok("value")
    return [is_row], [name, cells], [file_name, *values, *texts], [file_name, *typed]


def read_exports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Typed rows ``(file_name, 35 columns)`` of export files whose header was accepted.

    Lines are read in splits, so neither a task nor a row ever holds a whole file.  A
    line that repeats the header is not a row.
    """
    if not paths:
        return spark.createDataFrame([], "file_name string, " + ", ".join(f"{name} {kind}" for _, name, kind in EXPORT_COLUMNS))
    literal = [re.sub(r"([\\\[\]{}*?])", r"\\\1", path) for path in paths]
    [is_row], cells, values, typed = _export_columns(spark.sparkContext)
    lines = spark.read.option("lineSep", "\n").text(literal).filter(is_row)
    return lines.select(cells).select(values).select(typed)


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename raw export headers to canonical names; columns without a raw header are kept as they are."""
    return df.withColumnsRenamed({raw: name for raw, name, _ in EXPORT_COLUMNS if raw in df.columns})


def read_export_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows ``(file_name, 35 columns)`` of every accepted CSV export in a folder."""
    root, fs = hadoop_path(spark, folder)
    found = [status.getPath() for status in fs.listStatus(root) if status.isFile()]
    paths = sorted(path.toString() for path in found if path.getName().endswith(".csv"))
    return read_exports(spark, accepted_exports(spark, paths))
