"""The per-project executive summary: latest known values, display columns, status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.functions.numeric import rnd
from costpulse.operators.alerts import last_non_null
from costpulse.operators.ordering import sorted_result
from costpulse.operators.windows import ROW_SEQ, pick_order
from costpulse.sources.schemas import SUMMARY_KPI_COLUMNS

STATUS_CRITICAL = "🔴 CRITICAL"
STATUS_WARNING = "🟡 WARNING"
STATUS_ON_TRACK = "🟢 ON TRACK"


def latest_snapshot(fact: DataFrame, key: str = "project_id") -> DataFrame:
    """One row per project: each column's value on the last row where it is known.

    "Last" is by date, then arrival time; a column missing on the final day is
    taken from an earlier one, so a row may mix days. ``date`` is the last date.
    One partial aggregate; on a fact already partitioned by project it needs no
    shuffle.
    """
    order = pick_order(fact.columns)
    columns = [c for c in fact.columns if c != ROW_SEQ]
    aggs = [F.max("date").alias("date")]
    for c in columns:
        if c in (key, "date"):
            continue
        aggs.append(last_non_null(c, order).alias(c))
    return fact.groupBy(key).agg(*aggs).select(*columns)


def summary_columns(snapshot: DataFrame) -> DataFrame:
    """Keep the fifteen KPI columns of the latest snapshot."""
    return snapshot.select(*SUMMARY_KPI_COLUMNS)


def display_percentages(df: DataFrame) -> DataFrame:
    """Overrun and timeline progress as percentages at one decimal."""
    return df.withColumns({
        "overrun_pct_display": rnd(F.col("overrun_pct") * F.lit(100.0), 1),
        "pct_timeline_display": rnd(F.col("pct_timeline_elapsed") * F.lit(100.0), 1),
    })


def status_flag(df: DataFrame) -> DataFrame:
    """Critical, else warning, else on track, from the latest flags."""
    return df.withColumn(
        "status_flag",
        F.when(F.col("is_critical_overrun"), F.lit(STATUS_CRITICAL))
        .when(F.col("is_warning_overrun"), F.lit(STATUS_WARNING))
        .otherwise(F.lit(STATUS_ON_TRACK)),
    )


def rank_by_overrun(summary: DataFrame) -> DataFrame:
    """Worst overrun first, unknown overrun last, ties by project."""
    return sorted_result(summary, F.col("overrun_pct").desc_nulls_last(), F.col("project_id").asc())


def executive_summary(fact: DataFrame, ordered: bool = True) -> DataFrame:
    """One KPI row per project with display percentages and a status, worst first.

    ``ordered=False`` skips the final global sort, for consumers that join or
    aggregate the summary and have no use for its order.
    """
    rows = (
        latest_snapshot(fact)
        .transform(summary_columns)
        .transform(display_percentages)
        .transform(status_flag)
    )
    return rank_by_overrun(rows) if ordered else rows
