"""Window specifications shared by the per-project operators.

All per-project windows share the partitioning on ``project_id``. Rows are
hash-partitioned and sorted by project, date and arrival time once
(``sort_project_date``); the fill, cap, running-total and timeline windows
and every later ``groupBy("project_id")`` reuse that layout instead of
shuffling or sorting again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Window, WindowSpec

PROJECT_KEY = "project_id"
# Rows of a project are taken by day, then by arrival time.
ROW_ORDER = ("date", "received_at")
# Raw content of a row, as a struct, used to order rows that arrive for the same
# day at the same time but differ: any order is allowed for them, and a fixed
# one makes running totals independent of partitioning and input order.
TIE_BREAK = "_tie_break"
# Raw columns that make up the tie-break, in this order.
TIE_BREAK_COLUMNS = (
    "client", "region", "fleet_size", "deployment_status", "planned_daily_spend_usd",
    "actual_daily_spend_usd", "hw_cost_actual_usd", "hw_cost_planned_usd", "labor_hours",
    "shipping_delay_days", "cumulative_planned_usd", "cumulative_actual_usd", "is_spike_day",
)
# Position of a row in its project's accumulation order (1, 2, ...). Exact
# copies of a day tie on date and arrival time but get different running
# totals; this column says which copy came first. It travels with the rows
# between operators and is dropped from published tables.
ROW_SEQ = "_row_seq"


def pick_order(columns) -> list[str]:
    """Ordering for first/last picks within a project.

    The accumulation position alone already follows date, then arrival, so
    when rows carry it a single integer orders them; otherwise date and
    arrival time do.
    """
    return [ROW_SEQ] if ROW_SEQ in columns else list(ROW_ORDER)


def project_window(key: str = PROJECT_KEY) -> WindowSpec:
    """The whole project: every row sees all rows of its project.

    Unordered, as exact ``median`` requires; its sort requirement (the key
    alone) is a prefix of the running window's, so one sort serves both.
    """
    return Window.partitionBy(key)


def accumulation_order(columns) -> list[str]:
    """Date, arrival, then the raw-content tie-break when the rows carry it."""
    return [*ROW_ORDER, TIE_BREAK] if TIE_BREAK in columns else list(ROW_ORDER)


def running_window(key: str = PROJECT_KEY, order: Sequence[str] = ROW_ORDER) -> WindowSpec:
    """From the project's first row up to and including the current row."""
    return (
        Window.partitionBy(key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
