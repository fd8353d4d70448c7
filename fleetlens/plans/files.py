"""File-system access for commits by rename, through the session's Hadoop configuration.

Works for every file system Spark itself can write to (HDFS, local, cloud
connectors); atomic rename is what HDFS and local file systems provide.
"""

from __future__ import annotations

import json
import uuid
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _hadoop(context: SparkContext):
    """Hadoop's ``Path`` class and the session's configuration, looked up once: streams ask for them often."""
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def hadoop_path(spark: SparkSession, path: str):
    """``(Path, FileSystem)`` for a path, resolved with the session's Hadoop configuration."""
    path_class, configuration = _hadoop(spark.sparkContext)
    p = path_class(path)
    return p, p.getFileSystem(configuration)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder; the target must not exist, and the folder that holds it is made if missing."""
    old, fs = hadoop_path(spark, source)
    new, _ = hadoop_path(spark, target)
    fs.mkdirs(new.getParent())
    if not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def write_json(spark: SparkSession, path: str, values: list[dict]) -> None:
    """Write a small file, one value a line, that readers see whole or not at all."""
    target, fs = hadoop_path(spark, path)
    partial, _ = hadoop_path(spark, f"{path}.{uuid.uuid4().hex}.partial")
    # With checksums, as Spark gets it, the local file system starts a process for every file.
    store = fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs
    out = store.create(partial, True)
    out.write(bytearray("".join(json.dumps(value) + "\n" for value in values), "utf-8"))
    out.close()
    if not fs.rename(partial, target) and not fs.exists(target):
        raise OSError(f"cannot write {path}")


def read_json(spark: SparkSession, path: str) -> list[dict]:
    source, fs = hadoop_path(spark, path)
    stream = fs.open(source)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return [json.loads(line) for line in text.splitlines()]
