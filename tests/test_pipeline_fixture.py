"""The whole pipeline on the hand fixture: every number is worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from costpulse.operators import alerts, summary
from costpulse.plans import pipeline
from fixtures import frame, hand_rows


@pytest.fixture(scope="module")
def fact(spark):
    clean = pipeline.clean_master(frame(spark, hand_rows()), keep_sequence=True)
    return pipeline.daily_fact(clean).cache()


def _by_day(fact, project):
    return {r["date"]: r for r in fact.filter(f"project_id = '{project}'").collect()}


def test_project_a_day_by_day(fact):
    rows = _by_day(fact, "A")
    assert len(rows) == 6  # the row without a real date is gone
    d = dt.date
    expected = {
        d(2024, 1, 1): (100.0, 100.0, 0.1, 0.0, 1000.0, 100.0, False, False),
        d(2024, 1, 2): (110.0, 210.0, 0.2, 0.05, 1050.0, 85.0, False, False),
        d(2024, 1, 3): (110.0, 320.0, 0.3, 0.0667, 1066.67, 80.0, False, True),
        d(2024, 1, 4): (120.0, 440.0, 0.4, 0.1, 1100.0, 68.0, False, True),
        d(2024, 1, 5): (160.0, 600.0, 0.5, 0.2, 1200.0, 20.0, True, False),
        d(2024, 1, 10): (20.0, 620.0, 1.0, 0.0333, 620.0, 90.0, False, False),
    }
    for day, (actual, cum, progress, over, forecast, health, crit, warn) in expected.items():
        r = rows[day]
        assert r["actual_daily_spend_usd"] == actual
        assert r["cumulative_actual_usd"] == cum
        assert r["pct_timeline_elapsed"] == progress
        assert r["overrun_pct"] == over
        assert r["projected_final_spend_usd"] == forecast
        assert r["health_score"] == health
        assert (r["is_critical_overrun"], r["is_warning_overrun"]) == (crit, warn)
    assert rows[d(2024, 1, 3)]["shipping_delay_days"] == 0.0
    assert rows[d(2024, 1, 10)]["days_elapsed"] == 10
    assert rows[d(2024, 1, 10)]["total_planned_usd"] == 600.0


def test_zero_plan_and_calendar(fact):
    rows = _by_day(fact, "B")
    sunday, monday = rows[dt.date(2024, 12, 29)], rows[dt.date(2024, 12, 30)]
    assert sunday["burn_rate_pct"] is None and sunday["overrun_pct"] is None
    assert sunday["health_score"] is None and not sunday["is_critical_overrun"]
    assert sunday["projected_final_spend_usd"] == 100.0
    assert (sunday["day_of_week"], sunday["week"], sunday["is_weekend"]) == ("Sunday", 52, True)
    assert (monday["week"], monday["month"], monday["is_weekend"]) == (1, "2024-12", False)
    assert monday["overrun_pct"] == 0.5 and monday["health_score"] == 36.0


def test_single_row_project_keeps_missing_delay(fact):
    (c,) = fact.filter("project_id = 'C'").collect()
    assert c["shipping_delay_days"] is None and c["health_score"] is None
    assert c["overrun_pct"] == -0.05 and c["pct_timeline_elapsed"] == 1.0


def test_outlier_caps_go_to_mean_plus_two_and_a_half_sigma(fact):
    high = _by_day(fact, "H")[dt.date(2024, 3, 11)]
    low = _by_day(fact, "L")[dt.date(2024, 3, 11)]
    assert high["actual_daily_spend_usd"] == pytest.approx(860.218707, abs=1e-6)
    assert low["actual_daily_spend_usd"] == pytest.approx(166.286927, abs=1e-6)
    assert (high["cumulative_actual_usd"], high["overrun_pct"], high["health_score"]) == (1860.22, 0.6911, 40.0)
    assert (low["cumulative_actual_usd"], low["overrun_pct"], low["health_score"]) == (1166.29, 0.0603, 81.9)


def test_alert_log(fact):
    got = [tuple(r) for r in alerts.alert_log(fact).collect()]
    d = dt.date
    assert [(r[0], r[1], r[4], r[6], r[7], r[8], r[9]) for r in got] == [
        ("CRITICAL", "A", d(2024, 1, 5), 20.0, 100.0, 600.0, 20.0),
        ("CRITICAL", "B", d(2024, 12, 30), 50.0, 50.0, 50.0, 36.0),
        ("CRITICAL", "H", d(2024, 3, 11), 69.11, 760.22, 760.22, 40.0),
        ("WARNING", "A", d(2024, 1, 3), 6.67, 20.0, 466.67, 80.0),
        ("WARNING", "L", d(2024, 3, 11), 6.03, 66.29, 66.29, 81.9),
    ]


def test_summary_order_and_status(fact):
    rows = summary.executive_summary(fact).collect()
    assert [r["project_id"] for r in rows] == ["H", "B", "L", "A", "C"]
    assert [r["status_flag"] for r in rows] == [
        "🔴 CRITICAL", "🔴 CRITICAL", "🟡 WARNING", "🟢 ON TRACK", "🟢 ON TRACK"]
    a = rows[3]
    assert (a["overrun_pct_display"], a["pct_timeline_display"], a["health_score"]) == (3.3, 100.0, 90.0)


def test_empty_alert_log_keeps_its_columns(spark):
    only_c = [r for r in hand_rows() if r[1] == "C"]
    fact = pipeline.daily_fact(pipeline.clean_master(frame(spark, only_c)))
    log = alerts.alert_log(fact)
    assert log.count() == 0 and len(log.columns) == 10
