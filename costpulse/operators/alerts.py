"""First-breach alerting over the scored daily fact.

Each project gets at most one alert per severity: its first day over the
threshold. Alerts are history; a project now back on track keeps them. The log
is one grouped aggregate on ``(project_id, severity)`` over the fact, which is
already partitioned by project, so it adds no shuffle beyond the final sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.functions.numeric import rnd
from costpulse.operators.ordering import sorted_result
from costpulse.operators.windows import ROW_ORDER, pick_order
from costpulse.sources import schemas

CRITICAL = "CRITICAL"
WARNING = "WARNING"

# Columns carried from the first breaching row into a breach record.
BREACH_VALUE_COLUMNS = [
    "client", "region", "deployment_status", "cumulative_planned_usd",
    "cumulative_actual_usd", "overrun_pct", "projected_overrun_usd", "health_score",
]


def severity(df: DataFrame) -> Column:
    return (
        F.when(F.col("is_critical_overrun"), F.lit(CRITICAL))
        .when(F.col("is_warning_overrun"), F.lit(WARNING))
    )


def breach_rows(fact: DataFrame) -> DataFrame:
    """Keep the daily rows that breach a threshold, with their ``severity``."""
    return fact.withColumn("severity", severity(fact)).filter(F.col("severity").isNotNull())


def _pick(fn: str, c: str, order: Sequence[str]) -> Column:
    key = f"`{order[0]}`" if len(order) == 1 else "struct(" + ", ".join(f"`{o}`" for o in order) + ")"
    return F.expr(f"{fn}(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN {key} END)")


def first_non_null(c: str, order: Sequence[str] = ROW_ORDER) -> Column:
    """Value of ``c`` on the earliest row (by ``order``) where ``c`` is not NULL.

    ``min_by`` ignores rows whose ordering key is NULL, so gating the key on the
    value reproduces a per-column "first non-missing" pick. It is an ordinary
    partial aggregate: no sort and no buffering of a group's rows. The
    expression is written as SQL text, one call per column when a table has
    thirty-odd columns to pick.
    """
    return _pick("min_by", c, order)


def last_non_null(c: str, order: Sequence[str] = ROW_ORDER) -> Column:
    """Value of ``c`` on the latest row (by ``order``) where ``c`` is not NULL."""
    return _pick("max_by", c, order)


def _first_breach(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    order = pick_order(rows.columns)
    return rows.groupBy(*keys).agg(
        F.min("date").alias("date"),
        *[first_non_null(c, order).alias(c) for c in BREACH_VALUE_COLUMNS],
    )


def first_critical_breach(fact: DataFrame) -> DataFrame:
    """Earliest critical day of each project, each column from its first non-NULL value."""
    return _first_breach(fact.filter(F.col("is_critical_overrun")), ["project_id"])


def first_warning_breach(fact: DataFrame) -> DataFrame:
    """Earliest warning-band day of each project, each column from its first non-NULL value."""
    return _first_breach(fact.filter(F.col("is_warning_overrun")), ["project_id"])


def alert_records(breaches: DataFrame, type_column: str = "severity") -> DataFrame:
    """Shape breach rows into the ten-column alert record.

    ``overrun_pct`` becomes a percentage; ``overrun_usd`` is cumulative actual
    minus cumulative planned; money is rounded half to even at 2 places.
    """
    return breaches.select(
        F.col(type_column).alias("alert_type"),
        "project_id",
        "client",
        "region",
        F.col("date").alias("alert_date"),
        "deployment_status",
        rnd(F.col("overrun_pct") * F.lit(100.0), 2).alias("overrun_pct"),
        rnd(F.col("cumulative_actual_usd") - F.col("cumulative_planned_usd"), 2).alias("overrun_usd"),
        rnd(F.col("projected_overrun_usd"), 2).alias("projected_overrun_usd"),
        F.col("health_score").cast("double").alias("health_score"),
    )


def union_alerts(critical: DataFrame, warning: DataFrame) -> DataFrame:
    """Append warning records to critical records; nothing is merged or dropped."""
    return critical.unionByName(warning)


def order_alerts(alerts: DataFrame) -> DataFrame:
    """All critical alerts, then all warnings, each by project."""
    return sorted_result(alerts, F.col("alert_type").asc(), F.col("project_id").asc())


def alert_log(fact: DataFrame, ordered: bool = True) -> DataFrame:
    """Each project's first critical and first warning day as alert records.

    Both severities come from one pass grouped by project and severity. The
    result is ordered critical first, then by project (``ordered=False`` skips
    that sort for consumers that only join or count); no alerts gives an empty
    frame with the ten columns.
    """
    records = alert_records(_first_breach(breach_rows(fact), ["project_id", "severity"]))
    return order_alerts(records) if ordered else records


def _format_amount(c: Column, places: int) -> Column:
    """Half-even rounding first, then Java formatting of the already-rounded value."""
    return F.format_number(rnd(c, places), places)


def alert_messages(alerts: DataFrame) -> DataFrame:
    """Add a one-line ``message`` to every alert and a ``detail`` body to critical ones."""
    pct = F.format_string("%.1f", rnd(F.col("overrun_pct"), 1))
    usd = _format_amount(F.col("overrun_usd"), 0)
    day = F.date_format("alert_date", "yyyy-MM-dd")
    critical_msg = F.concat(
        F.lit("CRITICAL: Project "), F.col("project_id"), F.lit(" exceeds burn rate by "),
        pct, F.lit("%. Mitigation required."),
    )
    warning_msg = F.concat(
        F.lit("WARNING: Project "), F.col("project_id"), F.lit(" ("), F.coalesce(F.col("client"), F.lit("")),
        F.lit(") | +"), pct, F.lit("% over budget as of "), day, F.lit(" | $"), usd,
        F.lit(" variance. Monitoring escalated."),
    )
    detail = F.concat_ws(
        "\n",
        F.concat(F.lit("Critical overrun on "), F.col("project_id"), F.lit(" for "),
                 F.coalesce(F.col("client"), F.lit("unknown client")),
                 F.lit(" in "), F.coalesce(F.col("region"), F.lit("unknown region")), F.lit(".")),
        F.concat(F.lit("First breached on "), day, F.lit(" during stage "),
                 F.coalesce(F.col("deployment_status"), F.lit("unknown")), F.lit(".")),
        F.concat(F.lit("Spend is "), pct, F.lit("% over plan, $"), usd, F.lit(" above the cumulative plan.")),
        F.concat(F.lit("Forecast overrun at completion: $"),
                 F.coalesce(_format_amount(F.col("projected_overrun_usd"), 0), F.lit("unknown")), F.lit(".")),
        F.concat(F.lit("Health score: "), F.coalesce(F.col("health_score").cast("string"), F.lit("unknown")),
                 F.lit(" of 100.")),
        F.concat(F.lit("Next: explain the gap since "), day, F.lit(" and restate the remaining plan.")),
    )
    is_critical = F.col("alert_type") == F.lit(CRITICAL)
    return alerts.select(
        "alert_type",
        "project_id",
        F.when(is_critical, critical_msg).otherwise(warning_msg).alias("message"),
        F.when(is_critical, detail).alias("detail"),
    )


def empty_alert_log(spark) -> DataFrame:
    """An alert log with no rows and the ten declared columns."""
    return spark.createDataFrame([], schemas.ALERT_LOG)
