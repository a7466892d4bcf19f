"""Late rows, rejected rows, alert news and forecasts: odd tables against SQL, and small cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from compare import diff_rows, duckdb_rows
from costpulse.operators import arrivals, outlook
from costpulse.plans import alert_record, catalog
from costpulse.plans.duckdb_sql import oracle_queries
from costpulse.sources import schemas
from fixtures import frame, row


@pytest.mark.parametrize("name", ["month_close_adjustments", "double_counted_spend", "supplier_lead_times",
                                  "funding_outlook", "alert_backtest", "stage_slippage"])
def test_odd_tables_match_duckdb_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    cols, expected = duckdb_rows(folder, oracle_queries()[name])
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []


@pytest.mark.parametrize("text, meant", [
    ("18-03-2023", dt.date(2023, 3, 18)), (" 2023/3/8 ", dt.date(2023, 3, 8)), ("2023-03-18T08:30", dt.date(2023, 3, 18)),
    ("2024-02-30", None), ("18-03/2023", None), ("N/A", None), ("", None), (None, None),
])
def test_meaning_of_malformed_dates(spark, text, meant):
    got = arrivals.quarantined(frame(spark, [row("A", text or "", 1.0, 2.0, 0.0)]).withColumn("date", F.lit(text).cast("string")))
    assert [(r["reason"], r["raw_date"], r["proposed_date"]) for r in got.collect()] == [("date", text, meant)]


def test_rejected_rows_keep_what_was_sent(spark, scratch_dir):
    rows = [
        row("A", "2024-01-01", 1.0, 2.0, 0.0), row("A", "2024-01-02", 1.0, None, 0.0),     # filled, so taken
        row(None, "2024-01-01", 1.0, 3.0, 0.0), row("N", "2024-01-01", 1.0, None, 0.0), row("G", "2024-01-01", 1.0, -5.0, 0.0),
    ]
    got = arrivals.run_quarantine(frame(spark, rows), os.path.join(scratch_dir, "rejected"))
    found = {(r["project_id"], r["actual_daily_spend_usd"], r["reason"]) for r in got.collect()}
    assert found == {(None, 3.0, "project"), ("N", None, "no spend"), ("G", -5.0, "negative spend")}


def alerts(spark, *days):
    rows = [("WARNING", p, "Client", "EMEA", dt.date(2024, 1, d), "UAT", 7.0, 1.0, 1.0, 90.0) for p, d in days]
    return spark.createDataFrame(rows, schemas.ALERT_LOG)


def test_each_alert_is_reported_once(spark, scratch_dir):
    record = os.path.join(scratch_dir, "record")

    def news(*days):
        return {(r["project_id"], r["change"]) for r in alert_record.report_changes(alerts(spark, *days), record).collect()}

    assert news(("A", 1), ("B", 1)) == {("A", "new"), ("B", "new")}
    assert news(("A", 1), ("B", 1)) == set()
    assert news(("A", 2), ("C", 1)) == {("A", "moved"), ("B", "withdrawn"), ("C", "new")}
    assert news() == {("A", "withdrawn"), ("C", "withdrawn")}
    assert news(("A", 2)) == {("A", "new")}


def overruns(spark, pairs):
    return spark.createDataFrame([(f"P{i}", float(x)) for i, x in enumerate(pairs)], "project_id string, overrun_pct double")


def test_forecast_learns_a_line_from_other_projects(spark):
    early = [i / 100 for i in range(12)]
    final = [0.5 * x + 0.02 for x in early]
    final[3] = 9.0
    finished = spark.createDataFrame([(f"P{i}",) for i in range(11)], "project_id string")
    got = {r["project_id"]: r for r in outlook.overrun_forecast(overruns(spark, early), overruns(spark, final), finished).collect()}
    assert got["P3"]["predicted_overrun_pct"] == pytest.approx(0.5 * 0.03 + 0.02)
    assert got["P11"]["final_overrun_pct"] is None and got["P11"]["predicted_overrun_pct"] is not None


def test_forecast_of_few_projects_is_their_early_overrun(spark):
    early = overruns(spark, [0.1, 0.2])
    got = outlook.overrun_forecast(early, early, early.select("project_id")).collect()
    assert all(r["predicted_overrun_pct"] == r["early_overrun_pct"] for r in got)


def test_forecast_beats_the_early_overrun_and_the_mean(spark, data_dir):
    rows = [r for r in catalog.overrun_forecast(spark, os.path.join(data_dir, "sf0.01")).collect() if r["final_overrun_pct"] is not None]
    assert len(rows) >= 50
    mean = sum(r["final_overrun_pct"] for r in rows) / len(rows)

    def error(guess):
        return sum(abs(guess(r) - r["final_overrun_pct"]) for r in rows) / len(rows)

    learned = error(lambda r: r["predicted_overrun_pct"])
    assert learned < error(lambda r: r["early_overrun_pct"]) and learned < error(lambda r: mean)
