"""Contracted project plans: the daily plan calendar, lifecycle stages, adherence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.operators.timeline import project_rollup

# A lifecycle-stage table is a small dimension; it is turned into a literal
# expression only below this many rows.
MAX_STAGES = 10_000
# Label used below every threshold.
DEFAULT_STAGE = "Planning"


def plan_calendar(plans: DataFrame) -> DataFrame:
    """One row per plan and day from ``start_date`` up to, not including, ``end_date``.

    ``day_offset`` counts from 0, ``progress`` is offset over the planned days
    (never 1) and ``planned_running_budget`` is (offset + 1) times the daily
    budget. Plans with a missing date or an end on or before the start have no
    rows. The expansion is a narrow ``posexplode``: each task expands its own
    plans without a shuffle.
    """
    valid = plans.filter(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
        & (F.col("end_date") > F.col("start_date"))
    )
    days = valid.select(
        "project_id",
        "planned_daily_budget",
        F.datediff("end_date", "start_date").alias("_span"),
        F.posexplode(F.sequence(F.col("start_date"), F.date_sub(F.col("end_date"), 1))).alias("day_offset", "date"),
    )
    return days.select(
        "project_id",
        "date",
        F.col("day_offset").cast("int").alias("day_offset"),
        (F.col("day_offset").cast("double") / F.col("_span").cast("double")).alias("progress"),
        ((F.col("day_offset") + F.lit(1)).cast("double") * F.col("planned_daily_budget")).alias("planned_running_budget"),
    )


def stage_expression(stages: DataFrame, progress: str = "progress"):
    """Column giving the stage with the largest ``min_progress`` not above ``progress``.

    The stage table is a fixed dimension (eight rows); its size is checked
    before it is read to the driver, and it becomes two literal arrays sorted by
    threshold. The label is picked by counting thresholds at or below the
    progress, a vectorised expression with no join.
    """
    n = stages.count()
    if n > MAX_STAGES:
        raise ValueError(f"lifecycle stage table has {n} rows; at most {MAX_STAGES} are supported")
    rows = stages.select("min_progress", "stage", "stage_order").collect()
    rows = sorted(r for r in rows if r["min_progress"] is not None)
    thresholds = F.array(*[F.lit(float(r["min_progress"])) for r in rows]) if rows else F.array().cast("array<double>")
    labels = F.array(*[F.lit(r["stage"]) for r in rows]) if rows else F.array().cast("array<string>")
    reached = F.size(F.filter(thresholds, lambda t: t <= F.col(progress)))
    return F.when(F.col(progress).isNull(), F.lit(None).cast("string")).when(
        reached == F.lit(0), F.lit(DEFAULT_STAGE)
    ).otherwise(F.element_at(labels, reached))


def lifecycle_stage(calendar: DataFrame, stages: DataFrame) -> DataFrame:
    """Label each planned day with its lifecycle stage from timeline progress."""
    return calendar.select("project_id", "date", "progress", stage_expression(stages).alias("stage"))


def plan_adherence(plans: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """Contracted plan dates against the dates the project's telemetry covers.

    Inner join of the plans with the observed rollup on the exact project id;
    both sides have one row per project.
    """
    rollup = project_rollup(valid_rows).select("project_id", "project_start_date", "project_end_date")
    return plans.select("project_id", "start_date", "end_date").join(rollup, "project_id", "inner").select(
        "project_id",
        "start_date",
        "end_date",
        "project_start_date",
        "project_end_date",
        F.datediff("project_start_date", "start_date").alias("start_delta_days"),
        (F.datediff("project_end_date", "end_date") + F.lit(1)).alias("end_delta_days"),
    )
