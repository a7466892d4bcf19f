"""Incremental refresh and the streaming jobs agree with a full recomputation."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from costpulse.operators import alerts, quality, reporting
from costpulse.plans import incremental, pipeline
from costpulse.plans.incremental import refresh_clean_table
from costpulse.plans.upsert_table import merge_into_table
from costpulse.sources import schemas
from costpulse.streaming.refresh import (
    breach_alert_stream,
    cards_from_contributions,
    kpi_card_stream,
    telemetry_stream,
)
from fixtures import frame, hand_rows, row


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_refresh_equals_full_run(spark, scratch_dir):
    raw = frame(spark, hand_rows() + [row("A", "2024-01-11", 100.0, 500.0, 0.0)])
    cutoff = "2024-01-06 00:00:00"
    first = raw.filter(F.col("received_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    second = raw.filter(F.col("received_at") > F.lit(cutoff).cast("timestamp_ntz"))
    table = os.path.join(scratch_dir, "clean")
    old = refresh_clean_table(spark, scratch_dir, first, 1, table)
    touched = {r[0] for r in second.select("project_id").distinct().collect()}
    untouched_before = sorted(tuple(r) for r in old.filter(~F.col("project_id").isin(list(touched))).collect())
    new = refresh_clean_table(spark, scratch_dir, second, 2, table)
    assert _same(new, pipeline.clean_master(raw))
    untouched_after = sorted(tuple(r) for r in new.filter(~F.col("project_id").isin(list(touched))).collect())
    assert untouched_before == untouched_after
    again = refresh_clean_table(spark, scratch_dir, second, 2, table)  # re-running a load changes nothing
    assert _same(again, pipeline.clean_master(raw))


def _refresh(spark, folder, rows, load_id):
    return refresh_clean_table(spark, folder, frame(spark, rows), load_id, os.path.join(folder, "clean"), buckets=2)


def _day(project, day, actual=10.0):
    return row(project, f"2024-01-{day:02d}", 10.0, actual, 0.0)


def test_a_corrected_load_withdraws_projects_it_no_longer_holds(spark, scratch_dir):
    _refresh(spark, scratch_dir, [_day("A", 1), _day("B", 1), _day("C", 1)], 1)
    _refresh(spark, scratch_dir, [_day("B", 2)], 2)
    table = _refresh(spark, scratch_dir, [_day("C", 1)], 1)
    found = sorted((r.project_id, r.date.day, r.total_planned_usd) for r in table.collect())
    assert found == [("B", 2, 10.0), ("C", 1, 10.0)]
    emptied = _refresh(spark, scratch_dir, [], 1)
    assert [r.project_id for r in emptied.collect()] == ["B"]


def test_a_rejected_load_leaves_nothing_behind(spark, scratch_dir):
    _refresh(spark, scratch_dir, [_day("A", 1)], 1)
    with pytest.raises(quality.ValidationError):
        _refresh(spark, scratch_dir, [_day("A", 2, actual=-5.0)], 2)
    table = _refresh(spark, scratch_dir, [_day("A", 3)], 3)
    assert sorted(r.date.day for r in table.collect()) == [1, 3]


def test_a_project_that_passes_only_when_complete_waits_for_its_rows(spark, scratch_dir):
    # Made-up spend: the refund of day 2 is an outlier, and capped, only among all rows; N has no spend before day 3.
    rows = [_day("A", d, actual=-50.0 if d == 2 else 10.0) for d in range(1, 21)] + [_day("B", 1)]
    rows += [_day("N", 1, actual=None), _day("N", 3)]
    early, late = ([r for r in rows if (r[0] <= "2024-01-02") == first] for first in (True, False))
    table = os.path.join(scratch_dir, "clean")
    first = refresh_clean_table(spark, scratch_dir, frame(spark, early), 1, table, more_to_come=True)
    assert [r.project_id for r in first.collect()] == ["B"]
    with pytest.raises(quality.ValidationError):  # the last load may leave no project waiting
        refresh_clean_table(spark, scratch_dir, frame(spark, [_day("B", 2)]), 2, table)
    assert _same(refresh_clean_table(spark, scratch_dir, frame(spark, late), 2, table), pipeline.clean_master(frame(spark, rows)))


def test_only_changed_projects_are_computed_again(spark, scratch_dir, monkeypatch):
    _refresh(spark, scratch_dir, [_day(p, 1) for p in "ABCDEF"], 1)
    seen = []

    def spy(raw, **options):
        seen.extend(r[0] for r in raw.select("project_id").distinct().collect())
        return pipeline.clean_master(raw, **options)

    monkeypatch.setattr(incremental, "clean_master", spy)
    table = _refresh(spark, scratch_dir, [_day("C", 2)], 2)
    assert seen == ["C"]
    assert sorted(r.project_id for r in table.collect()) == list("ABCCDEF")


def test_loads_merge_into_the_stored_table_in_any_order(spark, scratch_dir):
    first = [_day("A", 1, 10.0), _day("A", 2, 20.0), row("A", "no date", 10.0, 1.0, 0.0)]
    restated = row("A", "2024-01-02", 10.0, 25.0, 0.0, received=dt.datetime(2024, 2, 3))
    second = [restated, restated, row("B", "2024-02-01", 10.0, 30.0, 0.0)]
    expected = [("A", "2024-01-01", 10.0), ("A", "2024-01-02", 25.0), ("B", "2024-02-01", 30.0)]
    for name, loads in {"forward": [first, second], "backward": [second, first, second, []]}.items():
        for rows in loads:
            table = merge_into_table(spark, os.path.join(scratch_dir, name), frame(spark, rows))
        assert sorted((r.project_id, str(r.date), r.actual_daily_spend_usd) for r in table.collect()) == expected


def _land(spark, rows, landing, name):
    staged = os.path.join(landing, "_" + name)
    spark.createDataFrame(rows, schemas.RAW_TELEMETRY).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staged, part), os.path.join(landing, name + ".parquet"))


def test_streams_survive_a_restart_and_match_batch_results(spark, scratch_dir):
    rows = sorted(hand_rows(), key=lambda r: r[-1])
    half = len(rows) // 2
    landing = os.path.join(scratch_dir, "landing")
    os.makedirs(landing)
    jobs = {
        "alerts": breach_alert_stream(os.path.join(scratch_dir, "alerts")),
        "cards": kpi_card_stream(os.path.join(scratch_dir, "cards")),
    }
    _land(spark, rows[:half], landing, "part-0")
    for name, job in jobs.items():
        job.start(telemetry_stream(spark, landing), os.path.join(scratch_dir, name + "-ckpt")).awaitTermination()
    _land(spark, rows[half:], landing, "part-1")
    for name, job in jobs.items():  # a second run resumes from the saved progress
        job.start(telemetry_stream(spark, landing), os.path.join(scratch_dir, name + "-ckpt")).awaitTermination()
    fact = pipeline.daily_fact(pipeline.clean_master(frame(spark, rows), keep_sequence=True))
    assert _same(jobs["alerts"].current(spark), alerts.alert_log(fact))
    assert _same(cards_from_contributions(jobs["cards"].current(spark)), reporting.kpi_cards_from_fact(fact))
