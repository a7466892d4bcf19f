"""The aggregate-based path for very large projects gives the same clean table."""

from __future__ import annotations

import os

import pytest

from costpulse.operators import alerts, summary
from costpulse.plans import pipeline
from costpulse.sources import tables
from fixtures import frame, hand_rows, row


def _compare(a, b):
    """Same rows, with doubles compared to 1e-6 (deviation sums may differ in the last bits)."""
    cols = a.columns
    ka = sorted((tuple(r) for r in a.collect()), key=repr)
    kb = sorted((tuple(r) for r in b.select(*cols).collect()), key=repr)
    assert len(ka) == len(kb)
    for x, y in zip(ka, kb):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                assert u == pytest.approx(v, abs=1e-6)
            else:
                assert u == v


def test_hot_path_matches_window_path_on_the_hand_fixture(spark):
    copies = [row("A", "2024-01-02", 100.0, 110.0, 0.0)] * 3  # a flood of copies of one day
    raw = frame(spark, hand_rows() + copies)
    normal = pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=None)
    hot = pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=0)
    _compare(normal, hot)


def test_only_large_projects_take_the_hot_path(spark):
    raw = frame(spark, hand_rows())
    mixed = pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=8)  # H and L only
    _compare(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=None), mixed)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_hot_path_matches_on_whole_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    raw = tables.read_telemetry(spark, folder)
    normal = pipeline.daily_fact(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=None))
    hot = pipeline.daily_fact(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=0))
    _compare(pipeline.published(normal), pipeline.published(hot))
    _compare(alerts.alert_log(normal), alerts.alert_log(hot))
    _compare(summary.executive_summary(normal), summary.executive_summary(hot))


def test_cleaning_audit_agrees_on_both_paths(spark, data_dir):
    from costpulse.operators import quality

    raw = tables.read_telemetry(spark, os.path.join(data_dir, "odd"))
    assert (quality.cleaning_audit(raw, hot_project_rows=None).first()
            == quality.cleaning_audit(raw, hot_project_rows=0).first())


def test_join_based_split_matches(spark, monkeypatch):
    from costpulse.operators import hot_projects

    monkeypatch.setattr(hot_projects, "MAX_LITERAL_PROJECTS", 1)  # two hot projects: use the id table
    raw = frame(spark, hand_rows())
    _compare(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=None),
             pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=8))
