"""Read the input tables of a cost-control data folder (one Parquet file per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costpulse.sources import schemas


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name with their declared types.

    Unknown columns are dropped and a missing column fails loudly; casts are
    no-ops when the file already has the declared type, so Parquet pruning and
    filter pushdown still reach the scan.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if df.schema[f.name].dataType != f.dataType:
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def read_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Raw daily telemetry, 16 columns, ``date`` still as text.

    Read with the declared schema, so no file footer is opened to infer one;
    on a table of many files this saves a listing-and-footer job per query.
    """
    return spark.read.schema(schemas.RAW_TELEMETRY).parquet(table_path(folder, "telemetry"))


def read_project_plans(spark: SparkSession, folder: str) -> DataFrame:
    """Contracted project plans, one row per project."""
    return _conform(spark.read.parquet(table_path(folder, "project_plans")), schemas.PROJECT_PLANS)


def read_lifecycle_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Lifecycle stages with the timeline progress at which each is reached."""
    return _conform(
        spark.read.parquet(table_path(folder, "lifecycle_stages")), schemas.LIFECYCLE_STAGES
    )


def read_watchlists(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard watchlist entries, one row per chosen project."""
    return _conform(spark.read.parquet(table_path(folder, "watchlists")), schemas.WATCHLISTS)
