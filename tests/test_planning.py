"""Plan calendar, lifecycle stages, adherence, upsert and global numbering."""

from __future__ import annotations

import datetime as dt


from costpulse.operators import planning, upsert
from costpulse.operators.ordering import with_global_position
from costpulse.sources import schemas
from fixtures import frame, row

# The stage table as the project office keeps it.
STAGES = [(1, "Planning", 0.0), (2, "Hardware Procurement", 0.10), (3, "Staging & Config", 0.25),
          (4, "Site Installation", 0.40), (5, "UAT", 0.65), (6, "Go-Live", 0.80),
          (7, "Monitoring", 0.90), (8, "Closed", 1.00)]


def test_calendar_excludes_the_end_and_skips_bad_plans(spark):
    plans = spark.createDataFrame([
        ("P1", "c", dt.date(2024, 1, 1), dt.date(2024, 1, 5), 100.0, 1, "EMEA"),
        ("P2", "c", dt.date(2024, 1, 1), dt.date(2024, 1, 1), 100.0, 1, "EMEA"),  # end equals start
        ("P3", "c", dt.date(2024, 1, 1), None, 100.0, 1, "EMEA"),                 # open plan
    ], schemas.PROJECT_PLANS)
    got = planning.plan_calendar(plans).orderBy("date").collect()
    assert [r["project_id"] for r in got] == ["P1"] * 4
    assert [r["progress"] for r in got] == [0.0, 0.25, 0.5, 0.75]
    assert [r["planned_running_budget"] for r in got] == [100.0, 200.0, 300.0, 400.0]


def test_stage_thresholds(spark):
    stages = spark.createDataFrame(STAGES, schemas.LIFECYCLE_STAGES)
    days = spark.createDataFrame([("P", dt.date(2024, 1, i + 1), p) for i, p in
                                  enumerate([-0.1, 0.0999, 0.10, 0.90, 1.0])],
                                 "project_id string, date date, progress double")
    got = [r["stage"] for r in planning.lifecycle_stage(days, stages).orderBy("date").collect()]
    assert got == ["Planning", "Planning", "Hardware Procurement", "Monitoring", "Closed"]


def test_latest_arrival_wins_and_merge_is_idempotent(spark):
    early = row("U", "2024-02-01", 10.0, 10.0, 0.0, received=dt.datetime(2024, 2, 1, 12))
    late = row("U", "2024-02-01", 10.0, 12.0, 0.0, received=dt.datetime(2024, 2, 3, 12))
    current = upsert.latest_telemetry(frame(spark, [early, early]))
    merged = upsert.merge_latest(current, upsert.latest_telemetry(frame(spark, [late])))
    again = upsert.merge_latest(merged, upsert.latest_telemetry(frame(spark, [early, late])))
    assert [r["actual_daily_spend_usd"] for r in merged.collect()] == [12.0]
    assert merged.collect() == again.collect()


def test_global_position_matches_a_sorted_list(spark):
    values = [(i % 7, float((i * 37) % 11)) for i in range(200)]
    df = spark.createDataFrame(values, "k int, v double").repartition(5)
    got = with_global_position(df, ["k", "v"], "pos").orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 201))
    assert [(r["k"], r["v"]) for r in got] == sorted(values)
