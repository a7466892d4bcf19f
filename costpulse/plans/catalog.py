"""The library's named queries, each a function of ``(spark, folder)``.

``folder`` holds the input tables as Parquet files (``telemetry``,
``project_plans``, ``lifecycle_stages``, ``watchlists``). Every query reads
them whole and returns a lazy DataFrame; the ones that write tables (the
clean table, the dashboard exports) write under a fresh folder in the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.functions.dates import parse_iso_day
from costpulse.functions.numeric import nan_to_null
from costpulse.operators import alerts as alert_ops
from costpulse.operators import arrivals, cleaning, outlook, planning, quality, reporting, summary, timeline
from costpulse.operators.ordering import with_global_position
from costpulse.plans import alert_record, pipeline
from costpulse.plans.upsert_table import merge_into_table
from costpulse.plans.workspace import new_job_folder
from costpulse.sources import csv_io, schemas, tables

ROW_ID = ["project_id", "date", "received_at"]


# ---------------------------------------------------------------- inputs

def raw_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_telemetry(spark, folder)


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.drop_invalid_dates(raw_telemetry(spark, folder))


def planned_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Planned spend of the valid rows. Cleaning fills and caps other columns only, so no project is gathered."""
    return valid_rows(spark, folder).select(nan_to_null("planned_daily_spend_usd").alias("planned_daily_spend_usd"))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.clean(raw_telemetry(spark, folder)).select(*schemas.CLEAN.fieldNames())


def clean_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Clean table rows, with the hidden accumulation position for later picks."""
    return pipeline.clean_master(raw_telemetry(spark, folder), keep_sequence=True)


def fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.daily_fact(clean_master_rows(spark, folder))


def alert_rows(spark: SparkSession, folder: str, ordered: bool = True) -> DataFrame:
    return alert_ops.alert_log(fact_rows(spark, folder), ordered=ordered)


def summary_rows(spark: SparkSession, folder: str, ordered: bool = True) -> DataFrame:
    return summary.executive_summary(fact_rows(spark, folder), ordered=ordered)


# ---------------------------------------------------------------- cleaning

def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    raw = raw_telemetry(spark, folder)
    return raw.select("project_id", "received_at", F.col("date").alias("raw_date"),
                      parse_iso_day("date").alias("date"))


def drop_invalid_dates(spark: SparkSession, folder: str) -> DataFrame:
    return valid_rows(spark, folder).select(*schemas.RAW_TELEMETRY.fieldNames())


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.normalize_text(raw_telemetry(spark, folder)).select(
        "project_id", "received_at", "client", "region", "deployment_status")


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.calendar_features(valid_rows(spark, folder)).select(
        "project_id", "date", "received_at", "month", "week", "day_of_week", "is_weekend")


def daily_variance(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(spark, folder).select(
        *ROW_ID, "actual_daily_spend_usd", "planned_daily_spend_usd", "daily_spend_variance_usd")


def impute_group_median(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.impute_group_median(valid_rows(spark, folder)).select(*ROW_ID, *schemas.FILLED_COLUMNS)


def cap_outliers(spark: SparkSession, folder: str) -> DataFrame:
    filled = cleaning.impute_group_median(valid_rows(spark, folder))
    return cleaning.cap_outliers(filled).select(*ROW_ID, *schemas.CAPPED_COLUMNS)


def sort_project_date(spark: SparkSession, folder: str) -> DataFrame:
    rows = clean_rows(spark, folder).select(*ROW_ID, "actual_daily_spend_usd")
    order = [*ROW_ID, "actual_daily_spend_usd"]
    return with_global_position(rows, order, "position").select(
        *ROW_ID, "actual_daily_spend_usd", "position")


def clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_rows(spark, folder)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.cleaning_audit(raw_telemetry(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.null_profile(raw_telemetry(spark, folder))


def ingest_stats(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ingest_stats(raw_telemetry(spark, folder))


# ---------------------------------------------------------------- timeline

def cumulative_actual(spark: SparkSession, folder: str) -> DataFrame:
    return clean_master_rows(spark, folder).select(*ROW_ID, "actual_daily_spend_usd", "cumulative_actual_usd")


def cumulative_planned(spark: SparkSession, folder: str) -> DataFrame:
    return clean_master_rows(spark, folder).select(*ROW_ID, "planned_daily_spend_usd", "cumulative_planned_usd")


def project_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.project_rollup(valid_rows(spark, folder))


def enrich_project_meta(spark: SparkSession, folder: str) -> DataFrame:
    return clean_master_rows(spark, folder).select(
        *ROW_ID, "project_start_date", "project_end_date", "total_planned_usd")


def timeline_progress(spark: SparkSession, folder: str) -> DataFrame:
    return clean_master_rows(spark, folder).select(
        *ROW_ID, "days_elapsed", "project_duration_days", "pct_timeline_elapsed")


def validate(spark: SparkSession, folder: str) -> DataFrame:
    """The validation counts of the clean table (the job raises when they fail)."""
    return quality.validation_report(clean_master_rows(spark, folder))


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dataset_summary(clean_master_rows(spark, folder))


def distinct_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Regions need no statistics of their project, so the valid rows are read as they are."""
    return quality.distinct_regions(cleaning.normalize_text(valid_rows(spark, folder)))


# ---------------------------------------------------------------- scoring

def burn_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.published(fact_rows(spark, folder))


def burn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(
        *ROW_ID, "cumulative_actual_usd", "cumulative_planned_usd", "burn_rate_pct")


def overrun(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(*ROW_ID, "burn_rate_pct", "overrun_pct")


def overrun_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(*ROW_ID, "overrun_pct", "is_critical_overrun", "is_warning_overrun")


def projected_final_spend(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(
        *ROW_ID, "cumulative_actual_usd", "pct_timeline_elapsed", "projected_final_spend_usd")


def projected_overrun(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(
        *ROW_ID, "projected_final_spend_usd", "total_planned_usd", "projected_overrun_usd")


def health_score(spark: SparkSession, folder: str) -> DataFrame:
    return fact_rows(spark, folder).select(*ROW_ID, "overrun_pct", "shipping_delay_days", "health_score")


# ---------------------------------------------------------------- alerts

BREACH_COLUMNS = [
    "project_id", "date", "client", "region", "deployment_status", "cumulative_planned_usd",
    "cumulative_actual_usd", "overrun_pct", "projected_overrun_usd", "health_score",
]


def breach_rows(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.breach_rows(fact_rows(spark, folder)).select(*ROW_ID, "severity", "overrun_pct")


def first_critical_breach(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.first_critical_breach(fact_rows(spark, folder)).select(*BREACH_COLUMNS)


def first_warning_breach(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.first_warning_breach(fact_rows(spark, folder)).select(*BREACH_COLUMNS)


def alert_records(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.alert_records(alert_ops.breach_rows(fact_rows(spark, folder)))


def union_alerts(spark: SparkSession, folder: str) -> DataFrame:
    fact = fact_rows(spark, folder)
    crit = alert_ops.alert_records(
        alert_ops.first_critical_breach(fact).withColumn("severity", F.lit(alert_ops.CRITICAL)))
    warn = alert_ops.alert_records(
        alert_ops.first_warning_breach(fact).withColumn("severity", F.lit(alert_ops.WARNING)))
    return alert_ops.union_alerts(crit, warn)


def order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    alerts = alert_rows(spark, folder, ordered=False).select("alert_type", "project_id", "alert_date")
    ranked = with_global_position(alerts, ["alert_type", "project_id"], "alert_rank")
    return ranked.select(F.col("alert_rank").cast("int").alias("alert_rank"),
                         "alert_type", "project_id", "alert_date")


def alert_messages(spark: SparkSession, folder: str) -> DataFrame:
    return alert_ops.alert_messages(alert_rows(spark, folder))


def alert_log(spark: SparkSession, folder: str) -> DataFrame:
    return alert_rows(spark, folder)


# ---------------------------------------------------------------- summary

def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return summary.latest_snapshot(fact_rows(spark, folder))


def summary_columns(spark: SparkSession, folder: str) -> DataFrame:
    return summary.summary_columns(summary.latest_snapshot(fact_rows(spark, folder)))


def display_percentages(spark: SparkSession, folder: str) -> DataFrame:
    kpis = summary_columns(spark, folder)
    return summary.display_percentages(kpis).select(
        "project_id", "overrun_pct", "pct_timeline_elapsed", "overrun_pct_display", "pct_timeline_display")


def status_flag(spark: SparkSession, folder: str) -> DataFrame:
    kpis = summary_columns(spark, folder)
    return summary.status_flag(kpis).select(
        "project_id", "is_critical_overrun", "is_warning_overrun", "status_flag")


def rank_by_overrun(spark: SparkSession, folder: str) -> DataFrame:
    rows = summary_rows(spark, folder, ordered=False).select("project_id", "overrun_pct")
    ranked = with_global_position(
        rows, [F.col("overrun_pct").desc_nulls_last(), F.col("project_id").asc()], "rank_position")
    return ranked.select(F.col("rank_position").cast("int").alias("rank_position"), "project_id", "overrun_pct")


def executive_summary(spark: SparkSession, folder: str) -> DataFrame:
    return summary_rows(spark, folder)


def run_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.run_counts_from_fact(fact_rows(spark, folder))


# ---------------------------------------------------------------- dashboard

def total_actual_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.total_actual_spend(fact_rows(spark, folder))


def total_planned_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.total_planned_spend(planned_rows(spark, folder))


def portfolio_burn_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.portfolio_burn_rate(fact_rows(spark, folder))


def budget_variance(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.budget_variance(fact_rows(spark, folder))


def active_critical_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.active_critical_alerts(alert_rows(spark, folder, ordered=False))


def active_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.active_warnings(alert_rows(spark, folder, ordered=False))


def avg_health_score(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.avg_health_score(summary_rows(spark, folder, ordered=False))


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.kpi_cards_from_fact(fact_rows(spark, folder))


def kpi_signals(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.kpi_signals(kpi_cards(spark, folder))


def health_category(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.health_category(summary_rows(spark, folder, ordered=False)).select(
        "project_id", "health_score", "health_category")


def overrun_band(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.overrun_band(summary_rows(spark, folder, ordered=False)).select(
        "project_id", "overrun_pct_display", "overrun_band")


def overrun_display_text(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.overrun_display_text(summary_rows(spark, folder, ordered=False)).select(
        "project_id", "overrun_pct", "overrun_text")


def gantt_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.gantt_from_snapshot(summary.latest_snapshot(fact_rows(spark, folder)))


def daily_burn_series(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.daily_burn_series(fact_rows(spark, folder))


def planned_daily_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.planned_daily_baseline(planned_rows(spark, folder))


def status_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.status_matrix(summary_rows(spark, folder, ordered=False))


def monthly_spend_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.monthly_spend_matrix(fact_rows(spark, folder))


def fact_summary_join(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.fact_with_summary(fact_rows(spark, folder))


def fact_alert_join(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.fact_with_alert_dates(fact_rows(spark, folder))


def watched_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fact of the projects on any watchlist.

    All statistics are per project, so the raw rows can be restricted before they
    are cleaned and scored.
    """
    watched = reporting.project_slice(raw_telemetry(spark, folder), tables.read_watchlists(spark, folder))
    return pipeline.daily_fact(pipeline.clean_master(watched, keep_sequence=True))


def project_slice(spark: SparkSession, folder: str) -> DataFrame:
    return watched_fact_rows(spark, folder).select(
        *ROW_ID, "planned_daily_spend_usd", "actual_daily_spend_usd", "overrun_pct", "health_score")


def watchlist_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.watchlist_portfolio(tables.read_watchlists(spark, folder), watched_fact_rows(spark, folder))


def portfolio_measures_by_region(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.portfolio_measures_by_region(fact_rows(spark, folder))


def stage_spend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.stage_spend(fact_rows(spark, folder))


def weekly_health_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.weekly_health_trend(fact_rows(spark, folder))


def plan_vs_actual_daily(spark: SparkSession, folder: str) -> DataFrame:
    calendar = planning.plan_calendar(tables.read_project_plans(spark, folder))
    return reporting.plan_vs_actual_daily(calendar, fact_rows(spark, folder))


def region_stage_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.region_stage_matrix(summary_rows(spark, folder, ordered=False))


def stale_projects(spark: SparkSession, folder: str) -> DataFrame:
    return quality.stale_projects(raw_telemetry(spark, folder))


def arrival_latency(spark: SparkSession, folder: str) -> DataFrame:
    return quality.arrival_latency(raw_telemetry(spark, folder))


def client_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return reporting.client_exposure(summary_rows(spark, folder, ordered=False))


# ---------------------------------------------------------------- plans

def plan_calendar(spark: SparkSession, folder: str) -> DataFrame:
    return planning.plan_calendar(tables.read_project_plans(spark, folder))


def lifecycle_stage(spark: SparkSession, folder: str) -> DataFrame:
    calendar = planning.plan_calendar(tables.read_project_plans(spark, folder))
    return planning.lifecycle_stage(calendar, tables.read_lifecycle_stages(spark, folder))


def plan_adherence(spark: SparkSession, folder: str) -> DataFrame:
    return planning.plan_adherence(tables.read_project_plans(spark, folder), valid_rows(spark, folder))


def latest_telemetry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the telemetry into a stored table of current rows, which starts empty here."""
    table = new_job_folder(spark, "current-telemetry")
    return merge_into_table(spark, table, raw_telemetry(spark, folder))


def funding_outlook(spark: SparkSession, folder: str) -> DataFrame:
    last_day = outlook.last_valid_day(valid_rows(spark, folder))
    return outlook.funding_outlook(
        tables.read_project_plans(spark, folder), summary.latest_snapshot(fact_rows(spark, folder)), last_day)


def stage_slippage(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.stage_slippage(
        tables.read_project_plans(spark, folder), tables.read_lifecycle_stages(spark, folder), valid_rows(spark, folder))


def supplier_lead_times(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.supplier_lead_times(clean_rows(spark, folder))


def finished_plans(spark: SparkSession, folder: str) -> DataFrame:
    last_day = outlook.last_valid_day(valid_rows(spark, folder))
    return outlook.finished_plans(tables.read_project_plans(spark, folder), last_day)


def alert_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.alert_backtest(fact_rows(spark, folder), finished_plans(spark, folder))


def overrun_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Final overruns predicted from the rows before hardware procurement was due to begin."""
    cuts = outlook.forecast_cuts(tables.read_project_plans(spark, folder))
    cuts = cuts.where(F.col("cut") <= F.lit(outlook.last_valid_day(valid_rows(spark, folder))).cast("date"))
    raw = raw_telemetry(spark, folder)
    before_cut = raw.join(cuts, "project_id").where(parse_iso_day("date") < F.col("cut")).drop("cut")
    early = pipeline.daily_fact(pipeline.clean_master(before_cut, keep_sequence=True))
    return outlook.overrun_forecast(
        summary.executive_summary(early, ordered=False), summary_rows(spark, folder, ordered=False), finished_plans(spark, folder))


def month_close_adjustments(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.month_close_adjustments(raw_telemetry(spark, folder))


def double_counted_spend(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals.double_counted_spend(raw_telemetry(spark, folder))


# ---------------------------------------------------------------- jobs that write

def quarantine_telemetry(spark: SparkSession, folder: str) -> DataFrame:
    """Write the rows that the clean table cannot take to a table of their own; return it."""
    return arrivals.run_quarantine(raw_telemetry(spark, folder), new_job_folder(spark, "quarantine"))


def alert_changes(spark: SparkSession, folder: str, since: str = "2026-01-01 00:00:00") -> DataFrame:
    """Alert news since the report of ``since``, which knew only the rows received by then."""
    record = new_job_folder(spark, "alert-record")
    raw = raw_telemetry(spark, folder)
    for rows in (raw.where(F.col("received_at") <= F.lit(since).cast("timestamp_ntz")), raw):
        fact = pipeline.daily_fact(pipeline.clean_master(rows, keep_sequence=True))
        changes = alert_record.report_changes(alert_ops.alert_log(fact, ordered=False), record)
    return changes


def clean_master(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and write the clean table; return it as written."""
    out = new_job_folder(spark, "clean-master")
    return pipeline.run_clean_master(spark, raw_telemetry(spark, folder), out)


def sink_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "clean-csv")
    return pipeline.run_clean_master(spark, raw_telemetry(spark, folder), out)


def scan_clean_csv(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "clean-csv")
    pipeline.run_clean_master(spark, raw_telemetry(spark, folder), out)
    return csv_io.read_clean_csv(spark, out)


def export_fact(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "fact-export")
    csv_io.export_fact(pipeline.published(fact_rows(spark, folder)), out)
    return csv_io.read_csv(spark, out, schemas.FACT)


def export_alert_log(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "alert-export")
    csv_io.export_alert_log(alert_rows(spark, folder), out)
    return alert_ops.order_alerts(csv_io.read_csv(spark, out, schemas.ALERT_LOG))


def export_summary(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "summary-export")
    csv_io.export_summary(summary_rows(spark, folder), out)
    return summary.rank_by_overrun(csv_io.read_csv(spark, out, schemas.EXECUTIVE_SUMMARY))


def publish_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "star-schema")
    return pipeline.run_star_schema(spark, raw_telemetry(spark, folder), out)


def load_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "star-schema")
    pipeline.run_star_schema(spark, raw_telemetry(spark, folder), out)
    return csv_io.star_schema_sizes(spark, out)


def cost_control_refresh(spark: SparkSession, folder: str) -> DataFrame:
    out = new_job_folder(spark, "cost-control")
    return pipeline.run_cost_control_refresh(spark, raw_telemetry(spark, folder), out)
