"""Optional forms of the dashboard measures and views."""

from __future__ import annotations

from pyspark.sql import functions as F

from costpulse.operators import reporting
from costpulse.plans import pipeline
from costpulse.sources import tables


def _fact(spark, small):
    return pipeline.daily_fact(pipeline.clean_master(tables.read_telemetry(spark, small), keep_sequence=True))


def test_wide_monthly_matrix_matches_the_long_form(spark, small):
    fact = _fact(spark, small)
    long = {(r["project_id"], r["month"]): r["actual_usd"] for r in reporting.monthly_spend_matrix(fact).collect()}
    months = sorted({m for _, m in long})
    wide = reporting.monthly_spend_matrix(fact, months=months, wide=True).collect()
    assert wide and set(wide[0].asDict()) == {"project_id", *months}
    for r in wide:
        for m in months:
            assert r[m] == long.get((r["project_id"], m))


def test_measures_accept_a_filter_and_grouping(spark, small):
    fact = _fact(spark, small)
    by_region = {r["region"]: r for r in reporting.portfolio_measures_by_region(fact).collect()}
    grouped = {r["region"]: r["total_actual_spend_usd"]
               for r in reporting.total_actual_spend(fact, by=["region"]).collect()}
    assert grouped == {k: v["total_actual_spend_usd"] for k, v in by_region.items()}
    region = next(k for k in by_region if k is not None)
    only = reporting.budget_variance(fact, where=F.col("region") == region).first()["budget_variance_usd"]
    assert only == by_region[region]["budget_variance_usd"]


def test_forms_for_published_tables_equal_the_one_pass_forms(spark, small):
    from costpulse.operators import alerts, quality, summary, timeline

    fact = _fact(spark, small)
    log, summ = alerts.alert_log(fact), summary.executive_summary(fact)
    assert reporting.kpi_cards(fact, log, summ).collect() == reporting.kpi_cards_from_fact(fact).collect()
    assert quality.run_counts(fact, log, summ).collect() == quality.run_counts_from_fact(fact).collect()
    rollup = timeline.project_rollup(fact)
    joined = reporting.gantt_timeline(rollup, summ)
    assert joined.exceptAll(reporting.gantt_from_snapshot(summary.latest_snapshot(fact))).count() == 0
    ids = [r["project_id"] for r in summ.limit(2).collect()]
    by_list = reporting.project_slice(fact, ids)
    by_table = reporting.project_slice(fact, spark.createDataFrame([(i,) for i in ids * 2], "project_id string"))
    assert by_list.count() == by_table.count() == fact.filter(F.col("project_id").isin(ids)).count()
