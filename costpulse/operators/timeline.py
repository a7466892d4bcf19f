"""Running spend totals and the observed project timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costpulse.functions.numeric import micro_to_cents, money_sum, rnd, to_micro
from costpulse.operators.windows import (
    PROJECT_KEY,
    ROW_ORDER,
    ROW_SEQ,
    accumulation_order,
    project_window,
    running_window,
)


def _running_total(value: str, key: str, order) -> F.Column:
    """Running exact total up to the current row; NULL where this row's value is NULL.

    A missing day does not stop the total: later rows resume from the sum of
    the non-NULL values before them.
    """
    total = micro_to_cents(F.sum(to_micro(value)).over(running_window(key, order)))
    return F.when(F.col(value).isNotNull(), total)


def cumulative_actual(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Replace ``cumulative_actual_usd`` by the running total of cleaned actual spend."""
    order = accumulation_order(df.columns)
    return df.withColumn("cumulative_actual_usd", _running_total("actual_daily_spend_usd", key, order))


def cumulative_planned(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Replace ``cumulative_planned_usd`` by the running total of planned spend."""
    order = accumulation_order(df.columns)
    return df.withColumn("cumulative_planned_usd", _running_total("planned_daily_spend_usd", key, order))


def project_rollup(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Per project: first and last observed date and total planned spend (2 places)."""
    return df.groupBy(key).agg(
        F.min("date").alias("project_start_date"),
        F.max("date").alias("project_end_date"),
        money_sum("planned_daily_spend_usd").alias("total_planned_usd"),
    )


def enrich_project_meta(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Attach the project rollup to every row of the project.

    Written as whole-project windows rather than a join back to
    ``project_rollup``: the rows are already partitioned and sorted by project
    for the running totals, so this costs no extra shuffle.
    """
    w = project_window(key)
    return df.withColumns({
        "project_start_date": F.min("date").over(w),
        "project_end_date": F.max("date").over(w),
        "total_planned_usd": money_sum("planned_daily_spend_usd", over=w),
    })


def accumulate_and_enrich(df: DataFrame, key: str = PROJECT_KEY, with_progress: bool = False) -> DataFrame:
    """Running totals and the project rollup in one projection.

    Same result as ``cumulative_actual``, ``cumulative_planned`` and
    ``enrich_project_meta`` applied in turn, but Spark evaluates all window
    expressions of one level together, in two passes over each project's rows.
    """
    w = project_window(key)
    order = accumulation_order(df.columns)
    out = df.withColumns({
        "cumulative_actual_usd": _running_total("actual_daily_spend_usd", key, order),
        "cumulative_planned_usd": _running_total("planned_daily_spend_usd", key, order),
        "project_start_date": F.min("date").over(w),
        "project_end_date": F.max("date").over(w),
        "total_planned_usd": money_sum("planned_daily_spend_usd", over=w),
        ROW_SEQ: F.row_number().over(Window.partitionBy(key).orderBy(*order)).cast("bigint"),
    })
    return timeline_progress(out) if with_progress else out


def accumulation_sequence(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Recover each row's accumulation position from a written clean table.

    Copies of a day tie on date and arrival time; a validated table has no
    negative actual spend, so among such copies the running totals grow in
    accumulation order and can break the tie.
    """
    order = [*ROW_ORDER, "cumulative_actual_usd", "cumulative_planned_usd"]
    return df.withColumn(ROW_SEQ, F.row_number().over(Window.partitionBy(key).orderBy(*order)))


def timeline_progress(df: DataFrame) -> DataFrame:
    """Days elapsed (first day is 1), duration, and their ratio at 4 places."""
    elapsed = F.datediff("date", "project_start_date") + F.lit(1)
    duration = F.datediff("project_end_date", "project_start_date") + F.lit(1)
    return df.withColumns({
        "days_elapsed": elapsed,
        "project_duration_days": duration,
        "pct_timeline_elapsed": rnd(F.try_divide(elapsed.cast("double"), duration), 4),
    })
