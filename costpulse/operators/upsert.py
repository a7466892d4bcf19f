"""Merging re-sent and restated telemetry into one current row per project and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.operators.cleaning import drop_invalid_dates
from costpulse.operators.windows import TIE_BREAK_COLUMNS
from costpulse.sources.schemas import RAW_TELEMETRY

DAY_KEY = ("project_id", "date")


def latest_per_day(rows: DataFrame, key: tuple[str, ...] = DAY_KEY) -> DataFrame:
    """Keep, for each (project, day), the row that arrived last.

    ``max_by`` is a partial aggregate: every task keeps only its latest row per
    key before the shuffle, so a flood of re-sent copies of one day never
    reaches a single task. Exact copies collapse to one row. Rows that arrived
    at the same time but differ are ordered by their content, so the pick does
    not depend on partitioning.
    """
    others = [c for c in rows.columns if c not in key]
    content = [c for c in TIE_BREAK_COLUMNS if c in others]
    order = F.struct(F.col("received_at"), *[F.col(c) for c in content])
    latest = rows.groupBy(*key).agg(
        F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row")
    )
    return latest.select(*[F.col(k) for k in key], *[F.col(f"_row.{c}").alias(c) for c in others])


def merge_latest(current: DataFrame, arrivals: DataFrame, key: tuple[str, ...] = DAY_KEY) -> DataFrame:
    """Merge new rows into the current table; later arrivals replace earlier ones.

    The merge is a union followed by ``latest_per_day``, so applying the same
    rows twice, or in any order, gives the same table.
    """
    cols = current.columns
    return latest_per_day(current.unionByName(arrivals.select(*cols)), key).select(*cols)


def latest_telemetry(raw: DataFrame) -> DataFrame:
    """Raw telemetry reduced to one current row per (project, real day), 16 columns."""
    cols = RAW_TELEMETRY.fieldNames()
    return latest_per_day(drop_invalid_dates(raw).select(*cols)).select(*cols)
