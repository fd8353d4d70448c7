"""Intermediate tables shared by all executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fleetlens.plans.workspace import scratch_path


def stored(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the session's shared folder and read back, so that later steps and
    lost executors do not compute it again."""
    path = scratch_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
