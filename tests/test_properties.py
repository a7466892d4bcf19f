"""Invariants that must hold whatever the input order or partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from costpulse.operators import alerts, reporting, summary
from costpulse.plans import pipeline
from costpulse.sources import tables


def _fact(raw):
    return pipeline.daily_fact(pipeline.clean_master(raw, keep_sequence=True))


def test_results_do_not_depend_on_partitioning(spark, small):
    raw = tables.read_telemetry(spark, small)
    a = pipeline.published(_fact(raw))
    b = pipeline.published(_fact(raw.repartition(7).orderBy(F.rand(3))))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    sa = summary.executive_summary(_fact(raw)).collect()
    sb = summary.executive_summary(_fact(raw.repartition(3))).collect()
    assert sa == sb


def test_flags_are_exclusive_and_alerts_unique(spark, small):
    fact = _fact(tables.read_telemetry(spark, small))
    assert fact.filter("is_critical_overrun AND is_warning_overrun").count() == 0
    log = alerts.alert_log(fact)
    assert log.count() == log.select("alert_type", "project_id").distinct().count()


def test_joins_keep_the_row_count(spark, small):
    fact = _fact(tables.read_telemetry(spark, small))
    n = fact.count()
    joined = reporting.fact_summary_join(fact, summary.executive_summary(fact))
    assert joined.count() == n
    assert joined.exceptAll(reporting.fact_with_summary(fact)).count() == 0
    dated = reporting.fact_alert_join(fact, alerts.alert_log(fact))
    assert dated.count() == n
    assert dated.exceptAll(reporting.fact_with_alert_dates(fact)).count() == 0


def test_last_day_is_fully_elapsed(spark, small):
    fact = _fact(tables.read_telemetry(spark, small))
    last = fact.groupBy("project_id").agg(F.max_by("pct_timeline_elapsed", "date").alias("p"))
    assert {r["p"] for r in last.collect()} == {1.0}
