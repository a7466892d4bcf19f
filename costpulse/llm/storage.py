"""Intermediate tables that outlive the executors that computed them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from costpulse.plans.workspace import new_job_folder, session_setting

#: With it, a query removes its shuffle files as it ends, not when the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(frame: DataFrame, name: str, row_group_bytes: int | None = None) -> DataFrame:
    """Write ``frame`` under the session's shared checkpoint folder and read it back.

    The result no longer depends on how it was computed: a lost executor costs a
    read, and rows whose identity depends on the partitioning stay what they are.
    Its shuffle files go at once, so a chain of tables needs disk for one step at a time.
    """
    folder = new_job_folder(frame.sparkSession, name)
    writer = frame.write.option("compression", "zstd")
    if row_group_bytes:
        writer = writer.option("parquet.block.size", row_group_bytes)
    with session_setting(frame.sparkSession, SHUFFLE_CLEANUP, "true"):
        writer.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
