"""Burn-rate scoring of each clean daily row. All narrow projections, no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.functions.numeric import clip, rnd

# Overrun fractions above which a day is critical, and above which (up to and
# including the critical threshold) it is a warning.
CRITICAL_THRESHOLD = 0.10
WARNING_THRESHOLD = 0.05


def burn_rate(df: DataFrame) -> DataFrame:
    """Cumulative actual over cumulative planned, 4 places; NULL on a zero plan."""
    return df.withColumn(
        "burn_rate_pct",
        rnd(F.try_divide(F.col("cumulative_actual_usd"), F.col("cumulative_planned_usd")), 4),
    )


def overrun(df: DataFrame) -> DataFrame:
    """The rounded burn rate minus one, rounded again (so 1.1 gives exactly 0.1)."""
    return df.withColumn("overrun_pct", rnd(F.col("burn_rate_pct") - F.lit(1.0), 4))


def overrun_flags(
    df: DataFrame,
    critical: float = CRITICAL_THRESHOLD,
    warning: float = WARNING_THRESHOLD,
) -> DataFrame:
    """Critical above ``critical``; warning above ``warning`` up to ``critical``.

    Both flags are false when the overrun is unknown.
    """
    o = F.col("overrun_pct")
    return df.withColumns({
        "is_critical_overrun": F.coalesce(o > F.lit(critical), F.lit(False)),
        "is_warning_overrun": F.coalesce((o > F.lit(warning)) & (o <= F.lit(critical)), F.lit(False)),
    })


def projected_final_spend(df: DataFrame) -> DataFrame:
    """Linear forecast at completion: spend so far over the rounded timeline fraction."""
    return df.withColumn(
        "projected_final_spend_usd",
        rnd(F.try_divide(F.col("cumulative_actual_usd"), F.col("pct_timeline_elapsed")), 2),
    )


def projected_overrun(df: DataFrame) -> DataFrame:
    """Forecast at completion minus the project's total plan; negative when under."""
    return df.withColumn(
        "projected_overrun_usd",
        rnd(F.col("projected_final_spend_usd") - F.col("total_planned_usd"), 2),
    )


def health_score(df: DataFrame) -> DataFrame:
    """100 less up to 60 points of overrun penalty and up to 20 of delay penalty.

    Under budget earns nothing; the score is floored at 0 and NULL when the
    overrun or that day's delay is unknown. A negative delay can lift it past 100.
    """
    overrun_penalty = clip(F.col("overrun_pct") * F.lit(300.0), 0.0, 60.0)
    delay_penalty = clip(F.col("shipping_delay_days") * F.lit(2.0), None, 20.0)
    score = clip(F.lit(100.0) - overrun_penalty - delay_penalty, 0.0, None)
    return df.withColumn("health_score", rnd(score, 1))


def metric_columns(critical: float = CRITICAL_THRESHOLD, warning: float = WARNING_THRESHOLD) -> dict:
    """The seven score columns as expressions over the clean columns.

    Same definitions as the single-column operators above, built as one
    projection so the plan is analysed once rather than once per column.
    """
    burn = rnd(F.try_divide(F.col("cumulative_actual_usd"), F.col("cumulative_planned_usd")), 4)
    over = rnd(burn - 1.0, 4)
    forecast = rnd(F.try_divide(F.col("cumulative_actual_usd"), F.col("pct_timeline_elapsed")), 2)
    overrun_penalty = clip(over * 300.0, 0.0, 60.0)
    delay_penalty = clip(F.col("shipping_delay_days") * 2.0, None, 20.0)
    no = F.lit(False)
    return {
        "burn_rate_pct": burn,
        "overrun_pct": over,
        "is_critical_overrun": F.coalesce(over > critical, no),
        "is_warning_overrun": F.coalesce((over > warning) & (over <= critical), no),
        "projected_final_spend_usd": forecast,
        "projected_overrun_usd": rnd(forecast - F.col("total_planned_usd"), 2),
        "health_score": rnd(clip(100.0 - overrun_penalty - delay_penalty, 0.0, None), 1),
    }


def burn_metrics(
    df: DataFrame,
    critical: float = CRITICAL_THRESHOLD,
    warning: float = WARNING_THRESHOLD,
) -> DataFrame:
    """Add burn rate, overrun, flags, forecast, projected overrun and health."""
    return df.withColumns(metric_columns(critical, warning))
