"""Small hand-built telemetry tables for unit tests.

Projects, clients and amounts are made up for the tests; each row states the
case it exercises.
"""

from __future__ import annotations

import datetime as dt
import random

from costpulse.sources import schemas


def row(project, day, planned, actual, delay, *, client="Client X - Site", region="EMEA",
        hw=None, labor=10.0, received=None, status="UAT", fleet=10):
    """One raw telemetry row; ``day`` is the raw date text."""
    if received is None:
        try:
            received = dt.datetime.fromisoformat(day) + dt.timedelta(hours=12)
        except ValueError:
            received = dt.datetime(2024, 1, 1, 12)
    hw_actual = hw if hw is not None else (None if actual is None else round(actual * 0.6, 2))
    return (day, project, client, region, fleet, status, planned, actual, hw_actual,
            None if planned is None else round(planned * 0.6, 2), labor, delay, None, None, False, received)


def hand_rows():
    """The hand fixture: projects A, B, C and the cap cases H and L."""
    rows = [
        row("A", "2024-01-01", 100.0, 100.0, 0.0),    # first day counts as 1
        row("A", "2024-01-02", 100.0, 110.0, 0.0),    # exactly 5% is no warning
        row("A", "2024-01-03", 100.0, None, None),    # filled with the medians 110 and 0
        row("A", "2024-01-04", 100.0, 120.0, 1.0),    # exactly 10% is a warning
        row("A", "not-a-date", 100.0, 999.0, 9.0),    # dropped before the median
        row("A", "2024-01-05", 100.0, 160.0, 14.0),   # both penalties at their cap
        row("A", "2024-01-10", 100.0, 20.0, 0.0),     # gap; recovers
        row("B", "2024-12-29", 0.0, 50.0, 0.0),       # zero plan; Sunday, week 52
        row("B", "2024-12-30", 100.0, 100.0, 2.0),    # week 1 of month 2024-12
        row("C", "2024-02-29", 200.0, 190.0, None),   # one row; delay stays missing
    ]
    start = dt.date(2024, 3, 1)
    for project, last in (("H", 1000.0), ("L", 0.0)):
        for i in range(11):
            day = (start + dt.timedelta(days=i)).isoformat()
            rows.append(row(project, day, 100.0, 100.0 if i < 10 else last, 0.0, hw=60.0))
    return rows


def frame(spark, rows, shuffle_seed=7):
    rows = list(rows)
    random.Random(shuffle_seed).shuffle(rows)
    return spark.createDataFrame(rows, schemas.RAW_TELEMETRY)
