"""Physical plan shape: one shuffle from raw rows to the scored fact, no Python."""

from __future__ import annotations

from costpulse.operators import alerts, summary
from costpulse.plans import pipeline
from costpulse.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_fact_needs_one_exchange_and_no_python(spark, small):
    fact = pipeline.daily_fact(pipeline.clean_master(tables.read_telemetry(spark, small)))
    plan = _plan(fact)
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_alerts_and_summary_reuse_the_project_partitioning(spark, small):
    fact = pipeline.daily_fact(pipeline.clean_master(tables.read_telemetry(spark, small), keep_sequence=True))
    for df in (alerts.alert_log(fact), summary.executive_summary(fact)):
        plan = _plan(df)
        # the project exchange, then a small exchange and a range exchange for the final order
        assert plan.count("hashpartitioning") == 1


def test_scan_reads_only_needed_columns(spark, small):
    raw = tables.read_telemetry(spark, small)
    plan = _plan(raw.select("project_id", "is_spike_day").filter("is_spike_day"))
    assert "ReadSchema: struct<project_id:string,is_spike_day:boolean>" in plan
    assert "PushedFilters: [IsNotNull(is_spike_day), EqualTo(is_spike_day,true)]" in plan


def test_fact_relations_and_cards_scan_the_telemetry_once(spark, small):
    from costpulse.plans import catalog

    for name in ("fact_summary_join", "fact_alert_join", "kpi_cards", "run_counts", "stage_spend"):
        df = getattr(catalog, name)(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        assert plan.count("Scan parquet") == 1, name
        assert plan.count("hashpartitioning") == 1, name
