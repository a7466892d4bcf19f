"""Declared schemas of the inputs and of every table the jobs produce."""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    if m:
        return T.DecimalType(int(m.group(1)), int(m.group(2)))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A nullable StructType from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, type_name = part.split()
        fields.append(T.StructField(name, _type(type_name), True))
    return T.StructType(fields)


RAW_COLUMNS = (
    "date string, project_id string, client string, region string, fleet_size int, "
    "deployment_status string, planned_daily_spend_usd double, actual_daily_spend_usd double, "
    "hw_cost_actual_usd double, hw_cost_planned_usd double, labor_hours double, "
    "shipping_delay_days double, cumulative_planned_usd double, cumulative_actual_usd double, "
    "is_spike_day boolean, received_at timestamp_ntz"
)
# Raw daily telemetry as sites send it; ``date`` is still text.
RAW_TELEMETRY = _schema(RAW_COLUMNS)

CALENDAR_COLUMNS = "month string, week int, day_of_week string, is_weekend boolean"
TIMELINE_COLUMNS = (
    "project_start_date date, project_end_date date, total_planned_usd double, "
    "days_elapsed int, project_duration_days int, pct_timeline_elapsed double"
)
METRIC_COLUMNS = (
    "burn_rate_pct double, overrun_pct double, is_critical_overrun boolean, "
    "is_warning_overrun boolean, projected_final_spend_usd double, "
    "projected_overrun_usd double, health_score double"
)

# Cleaned telemetry: raw columns with a real date, calendar and variance columns.
CLEAN = _schema(
    RAW_COLUMNS.replace("date string", "date date", 1)
    + ", "
    + CALENDAR_COLUMNS
    + ", daily_spend_variance_usd double"
)
# The validated clean table with running totals and the observed project timeline.
CLEAN_MASTER = _schema(", ".join([
    RAW_COLUMNS.replace("date string", "date date", 1),
    CALENDAR_COLUMNS,
    "daily_spend_variance_usd double",
    TIMELINE_COLUMNS,
]))
# The daily fact: the clean table scored with burn-rate metrics.
FACT = T.StructType(CLEAN_MASTER.fields + _schema(METRIC_COLUMNS).fields)

ALERT_LOG = _schema(
    "alert_type string, project_id string, client string, region string, alert_date date, "
    "deployment_status string, overrun_pct double, overrun_usd double, "
    "projected_overrun_usd double, health_score double"
)

SUMMARY_KPI_COLUMNS = [
    "project_id", "client", "region", "fleet_size", "deployment_status",
    "pct_timeline_elapsed", "cumulative_planned_usd", "cumulative_actual_usd",
    "overrun_pct", "projected_final_spend_usd", "projected_overrun_usd",
    "total_planned_usd", "health_score", "is_critical_overrun", "is_warning_overrun",
]
EXECUTIVE_SUMMARY = _schema(
    "project_id string, client string, region string, fleet_size int, "
    "deployment_status string, pct_timeline_elapsed double, cumulative_planned_usd double, "
    "cumulative_actual_usd double, overrun_pct double, projected_final_spend_usd double, "
    "projected_overrun_usd double, total_planned_usd double, health_score double, "
    "is_critical_overrun boolean, is_warning_overrun boolean, overrun_pct_display double, "
    "pct_timeline_display double, status_flag string"
)

PROJECT_PLANS = _schema(
    "project_id string, client string, start_date date, end_date date, "
    "planned_daily_budget double, fleet_size int, region string"
)
LIFECYCLE_STAGES = _schema("stage_order int, stage string, min_progress double")
WATCHLISTS = _schema(
    "watchlist_id bigint, watchlist_name string, owner string, project_id string, "
    "added_at timestamp_ntz"
)

# The four measures cleaning fills with the project median.
FILLED_COLUMNS = [
    "actual_daily_spend_usd", "hw_cost_actual_usd", "labor_hours", "shipping_delay_days",
]
# The two spend columns whose statistical outliers are capped.
CAPPED_COLUMNS = ["actual_daily_spend_usd", "hw_cost_actual_usd"]
# Free-text columns whose surrounding white space is removed.
TEXT_COLUMNS = ["client", "region", "deployment_status"]
