"""Where jobs that write tables put them when the caller gives no folder.

Jobs write under the session's reliable checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which a cluster points at shared storage.
Each run takes a fresh sub-folder, so concurrent runs never collide and no
existing path is overwritten.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder, as configured by ``spark.checkpoint.dir``.

    Only a single-machine session (``local`` master) with no folder configured
    gets a fresh temporary one; on a cluster a missing setting is an error,
    since a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder:
            sc.setCheckpointDir(folder)
    if not folder and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="costpulse-checkpoints-"))
        folder = sc.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to shared storage on a cluster"
        )
    return folder


def new_job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder for one run of job ``name``."""
    return os.path.join(checkpoint_folder(spark), f"costpulse-{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the queries inside with ``name`` set to ``value``, then give the session its own value back."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)
