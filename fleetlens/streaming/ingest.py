"""Continuous ingest: landed CSV files into the processed Parquet table.

The landing folder is watched with Spark's ``binaryFile`` stream source, of which only
the files' paths, times and sizes are read, in modification-time order.  Their lines are then read with the splittable
text source, so that a large export is parsed by many tasks, and the small files of a backlog by one job.

Each micro-batch is written by ``foreachBatch`` in three steps:

1. files whose first line is the export header are parsed, cleaned and written to a
   fresh staging folder under ``_staging``, each landed file's rows in data files of
   their own if there are several;
2. a commit record names the staged folders and has one line per landed file,
   ``(batch_id, file_name, accepted, clean_rows, seconds)``; the records are also the log;
3. the staged files are renamed into the table.  A repeated micro-batch finds the record
   and moves what is left, so it adds nothing twice.

A micro-batch without clean rows writes nothing into the table, which stays a flat,
unpartitioned Parquet folder; the ``_staging`` folder is hidden from its readers by its
leading underscore.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetlens.functions.columns import clean_sample
from fleetlens.plans.files import hadoop_path, read_json, write_json
from fleetlens.sources.landing import accepted_exports, read_exports
from fleetlens.streaming.read_ahead import FILE_COLUMNS, ReadAhead, landed_files

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
STAGING_DIR = "_staging"
#: Settings for streams whose checkpoint is on a local disk: write its files without starting a process for each,
#: which Hadoop's file system with checksums does, and remove merged logs of landed files soon, as every
#: micro-batch lists them.
LOCAL_CHECKPOINT = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
    "spark.sql.streaming.fileSource.log.cleanupDelay": "1s",
}


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Paths, times and sizes of landed files as a stream, oldest first, ``max_files_per_trigger`` per micro-batch.

    ``maxFileAge`` is raised so that a file landing long after the days it covers is
    still picked up.  Files' contents are not read here.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.csv")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("latestFirst", False)
        .option("maxFileAge", "36500d")
        .load(landing_dir)
        .selectExpr(*FILE_COLUMNS)
    )


def start_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], object], checkpoint_path: str, available_now: bool, trigger_interval: str
) -> StreamingQuery:
    """Start a stream that gives each micro-batch to ``handler``.

    On a local disk Spark's usual way of keeping a checkpoint takes longer than a small landed file.  So the
    session gets the settings of ``LOCAL_CHECKPOINT`` for one there, except those that it has already, until the
    first micro-batch; by then the stream has taken them over.
    """
    spark = stream.sparkSession
    _, fs = hadoop_path(spark, checkpoint_path)
    local = fs.getUri().getScheme() == "file"
    # A stream that found no file has left them set.
    lent = [name for name, value in LOCAL_CHECKPOINT.items() if spark.conf.get(name, None) in (None, value)]

    def handle(files: DataFrame, batch_id: int) -> None:
        while lent:
            spark.conf.unset(lent.pop())
        handler(files, batch_id)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger_interval)
    for name in lent:
        if local:
            spark.conf.set(name, LOCAL_CHECKPOINT[name])
        else:
            spark.conf.unset(name)
    return writer.start()


def clean_landed_rows(files: DataFrame) -> DataFrame:
    """Cleaned, typed rows of a micro-batch's accepted files, with their file name."""
    spark = files.sparkSession
    return read_exports(spark, accepted_exports(spark, [file.path for file in landed_files(files)])).filter(clean_sample())


def _batch_folder(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def _stage_batch(
    files: DataFrame, batch_id: int, table_path: str, ahead: ReadAhead | None = None
) -> tuple[list[dict], str | list[str]]:
    """Write a micro-batch's clean rows to a folder of their own; its log entries and that folder.

    Rows that were read ahead stay in the folders that they have, one for each file with rows.  The rows of
    a single file are counted while they are written.  Those of several are staged apart and counted from
    the data files' footers.
    """
    spark, began = files.sparkSession, time.monotonic()
    landed = landed_files(files)
    paths = [file.path for file in landed]
    staging = f"{table_path}/{STAGING_DIR}/{_batch_folder(batch_id)}-{uuid.uuid4().hex}"
    ready = ahead.take(spark, landed) if ahead and landed else None
    if ready:
        names = [path.rsplit("/", 1)[-1] for path in paths]
        every = {"batch_id": batch_id, "seconds": time.monotonic() - began}
        return [every | {"file_name": n, "accepted": f.accepted, "clean_rows": f.clean_rows}
                for n, f in zip(names, ready, strict=True)], [found.folder for found in ready if found.folder]
    accepted = accepted_exports(spark, paths)
    rows = read_exports(spark, accepted).filter(clean_sample())
    counts: dict[str, int] = {}
    if len(accepted) == 1:
        observation = Observation(f"ingest_{batch_id}")
        rows.drop("file_name").observe(observation, F.count(F.lit(1)).alias("rows")).write.parquet(staging)
        counts[accepted[0].rsplit("/", 1)[-1]] = int(observation.get["rows"])
    elif accepted:
        rows.write.partitionBy("file_name").parquet(staging)
        staged = spark.read.schema(rows.schema).parquet(staging)
        counts = {row["file_name"]: row["count"] for row in staged.groupBy("file_name").count().collect()}
    names = {path.rsplit("/", 1)[-1]: path in accepted for path in paths} or {None: False}
    every = {"batch_id": batch_id, "seconds": time.monotonic() - began}
    return [every | {"file_name": n, "accepted": ok, "clean_rows": counts.get(n, 0)} for n, ok in names.items()], staging


def _staged_files(fs, staged) -> list[tuple[str, object]]:
    """(name in the table, status) of each staged data file; names differ between landed files' folders."""
    found = []
    statuses = sorted(fs.listStatus(staged), key=lambda status: status.getPath().getName())
    for number, status in enumerate(statuses):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("file_name="):
            found += [(f"{number:05d}-{own[5:]}", s) for own, s in
                      ((s.getPath().getName(), s) for s in fs.listStatus(status.getPath())) if own.startswith("part-")]
        elif name.startswith("part-"):
            found.append((name[5:], status))
    return found


def write_batch(files: DataFrame, batch_id: int, table_path: str, ahead: ReadAhead | None = None) -> list[dict]:
    """Append one micro-batch of landed files to the table, exactly once; returns its log, an entry per file.

    The rows are staged first.  A commit record then names the staged folders, and every staged file
    moves into the table under its own name.  A repeated batch finds the record and moves what an
    interrupted attempt left behind, instead of staging the rows again; so it does not matter how many
    files a split writes, or whether a repetition would divide the rows differently.  A table belongs
    to one stream, whose batch numbers name the records.
    """
    spark = files.sparkSession
    record = f"{table_path}/{STAGING_DIR}/{_batch_folder(batch_id)}.json"
    record_path, fs = hadoop_path(spark, record)
    fresh = not fs.exists(record_path)
    if fresh:
        entries, staging = _stage_batch(files, batch_id, table_path, ahead)
        write_json(spark, record, [{"staging": staging}, *entries])
    else:
        first, *entries = read_json(spark, record)
        staging = first["staging"]
    for number, folder in enumerate([staging] if isinstance(staging, str) else staging):
        staged, _ = hadoop_path(spark, folder)
        if sum(entry["clean_rows"] for entry in entries) and (fresh or fs.exists(staged)):
            for name, status in _staged_files(fs, staged):
                # Folders of one job may hold data files of the same name.
                own = name if isinstance(staging, str) else f"{number:05d}-{name}"
                target, _ = hadoop_path(spark, f"{table_path}/part-{_batch_folder(batch_id)}-{own}")
                if not fs.rename(status.getPath(), target):
                    raise OSError(f"cannot move {status.getPath()} to {target}")
        if fresh:
            fs.delete(staged, True)
    return entries


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    trigger_interval: str = "30 seconds",
    max_files_per_trigger: int = 1,
    read_ahead: bool = True,
) -> StreamingQuery:
    """Start the ingest stream; the checkpoint lets a restart skip every committed file.

    With ``read_ahead`` the files of a backlog are parsed together.  Without it each micro-batch
    parses its own, so that the log's ``seconds`` are those of its files alone.
    """
    files = landing_stream(spark, landing_dir, max_files_per_trigger)
    ahead = ReadAhead(f"{table_path}/{STAGING_DIR}", lambda rows: rows.drop("file_name")) if read_ahead else None
    return start_batches(
        files,
        lambda df, batch_id: write_batch(df, batch_id, table_path, ahead),
        checkpoint_path,
        available_now,
        trigger_interval,
    )


def landing_order(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing folder's files in the order the stream admits them: ``(position, file_name)``.

    The file stream source admits files by modification time; names break ties.
    Listing reads file metadata only, as the stream source itself does.
    """
    root, fs = hadoop_path(spark, landing_dir)
    listed = sorted(
        (st.getModificationTime(), st.getPath().getName())
        for st in fs.listStatus(root)
        if st.isFile() and st.getPath().getName().endswith(".csv")
    )
    return spark.createDataFrame([(i, name) for i, (_, name) in enumerate(listed)], "position bigint, file_name string")


def ingest_log(
    spark: SparkSession, table_path: str, landing_dir: str | None = None, files_per_trigger: int = 1
) -> DataFrame:
    """Every landed file with its micro-batch, whether it was accepted, and the clean rows it gave.

    ``seconds`` is how long the file's micro-batch took to parse, clean and write.  An
    empty file gives its micro-batch no row, so the log does not name it.  Given the
    landing folder, empty files are added; their micro-batches follow from the order of
    admission, which holds for streams whose micro-batches were all full but the last.
    """
    log = spark.read.schema(
        "batch_id bigint, file_name string, accepted boolean, clean_rows bigint, seconds double"
    ).json(f"{table_path}/{STAGING_DIR}/batch-*.json").filter("batch_id is not null")
    named = log.filter(F.col("file_name").isNotNull())
    if landing_dir is None:
        return named
    batch_id = F.floor(F.col("position") / files_per_trigger).cast("bigint").alias("batch_id")
    unnamed = landing_order(spark, landing_dir).join(named, "file_name", "left_anti").select(batch_id, "file_name")
    taken = log.groupBy("batch_id").agg(F.max("seconds").alias("seconds"))
    empty = unnamed.join(taken, "batch_id").select(
        "batch_id", "file_name", F.lit(False).alias("accepted"), F.lit(0).cast("bigint").alias("clean_rows"), "seconds"
    )
    return named.union(empty)


def ingest_throughput(log: DataFrame, files: DataFrame) -> DataFrame:
    """Rows per second of an ingest with one file per micro-batch, by size class of the landed files.

    ``files`` lists ``(file_name, n_bytes)``.  ``size_from`` is the greatest power of two
    not above a file's size, or 0 for an empty one.
    """
    size = F.when(F.col("n_bytes") >= 1, F.expr("shiftleft(1L, length(bin(n_bytes)) - 1)")).otherwise(F.lit(0))
    timed = files.select("file_name", size.cast("bigint").alias("size_from")).join(log, "file_name")
    return timed.groupBy("size_from").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("clean_rows").alias("clean_rows"),
        F.sum("seconds").alias("seconds"),
        F.max("seconds").alias("max_seconds"),
        (F.sum("clean_rows") / F.sum("seconds")).alias("rows_per_second"),
    )
