"""End-to-end jobs: raw telemetry to the clean table, then to the dashboard tables.

The transformations are lazy ``DataFrame -> DataFrame`` compositions; only the
functions named ``run_*`` start Spark jobs (validation, writes, reports).
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.llm.storage import stored
from costpulse.operators import alerts as alert_ops
from costpulse.operators import cleaning, hot_projects, metrics, quality, summary, timeline
from costpulse.operators.windows import PROJECT_KEY, ROW_SEQ
from costpulse.sources import csv_io, schemas

log = logging.getLogger(__name__)


def _window_path(raw: DataFrame, key: str) -> DataFrame:
    clean = cleaning.clean(raw, key=key)
    return timeline.accumulate_and_enrich(clean, key=key, with_progress=True).select(
        *schemas.CLEAN_MASTER.fieldNames(), ROW_SEQ
    )


def clean_master(
    raw: DataFrame,
    key: str = PROJECT_KEY,
    keep_sequence: bool = False,
    hot_project_rows: int | None = hot_projects.DEFAULT_HOT_PROJECT_ROWS,
) -> DataFrame:
    """Cleaned rows with running totals and the observed project timeline (27 columns).

    For ordinary projects Spark plans this as one hash exchange on the project
    key and one sort; the fill, cap, running-total and timeline windows all
    reuse that layout. Projects with more than ``hot_project_rows`` raw rows are
    found first by a count that reads only the key column; they take the
    aggregate-based path of ``hot_projects`` so that no single task has to
    process them, and the two results are appended. ``None`` skips the check.
    ``keep_sequence`` keeps the hidden accumulation position for later
    first/last picks (see ``windows.ROW_SEQ``).
    """
    cols = [*schemas.CLEAN_MASTER.fieldNames(), *([ROW_SEQ] if keep_sequence else [])]
    if hot_project_rows is None:
        return _window_path(raw, key).select(*cols)
    split = hot_projects.HotSplit(raw, hot_project_rows, key)
    if split.empty:
        return _window_path(raw, key).select(*cols)
    ordinary = _window_path(split.ordinary(raw), key)
    heavy = hot_projects.clean_master_hot(
        cleaning.drop_invalid_dates(split.hot(raw)), key, small_project_count=split.small
    )
    return ordinary.unionByName(heavy).select(*cols)


def daily_fact(
    clean: DataFrame,
    critical: float = metrics.CRITICAL_THRESHOLD,
    warning: float = metrics.WARNING_THRESHOLD,
) -> DataFrame:
    """The daily fact table: the clean table scored with burn-rate metrics.

    The hidden accumulation position is carried along when the input has it.
    """
    extra = [ROW_SEQ] if ROW_SEQ in clean.columns else []
    return metrics.burn_metrics(clean, critical, warning).select(*schemas.FACT.fieldNames(), *extra)


def published(df: DataFrame) -> DataFrame:
    """Drop internal columns before a table is returned or written."""
    return df.drop(ROW_SEQ)


@dataclass
class StarSchema:
    fact: DataFrame
    alerts: DataFrame
    summary: DataFrame


def star_schema(clean: DataFrame) -> StarSchema:
    """The three dashboard tables derived lazily from the clean table."""
    fact = daily_fact(clean)
    return StarSchema(published(fact), alert_ops.alert_log(fact), summary.executive_summary(fact))


def write_clean_rows(raw: DataFrame, out_path: str) -> DataFrame:
    """Validate the clean table, then overwrite ``out_path`` with it as headed CSV.

    Returns the rows with their accumulation position, for jobs that go on from them.

    Validation is a separate job that runs first: if any check fails, a
    ``ValidationError`` is raised and the folder keeps its old content. The
    rows are stored as Parquet before the check, so the pipeline is computed once
    and the later steps read only the columns that they need, leaving memory to
    the windows and sorts however large the table is.
    """
    clean = stored(clean_master(raw, keep_sequence=True), "clean-rows")
    quality.validate(clean)
    csv_io.write_clean_csv(published(clean), out_path)
    report = quality.dataset_summary(clean).first()
    log.info("clean table written to %s: %s", out_path, report.asDict() if report else {})
    return clean


def run_clean_master(spark: SparkSession, raw: DataFrame, out_path: str) -> DataFrame:
    """Write the validated clean table (``write_clean_rows``) and return it as written."""
    write_clean_rows(raw, out_path)
    return csv_io.read_clean_csv(spark, out_path)


def run_publish_star_schema(
    spark: SparkSession,
    clean_path: str,
    out_dir: str,
    critical: float = metrics.CRITICAL_THRESHOLD,
    warning: float = metrics.WARNING_THRESHOLD,
) -> DataFrame:
    """Publish the three dashboard tables from a clean table that is at hand as CSV only."""
    clean = stored(timeline.accumulation_sequence(csv_io.read_clean_csv(spark, clean_path)), "clean-rows")
    return publish_clean_rows(clean, out_dir, critical, warning)


def publish_clean_rows(
    clean: DataFrame,
    out_dir: str,
    critical: float = metrics.CRITICAL_THRESHOLD,
    warning: float = metrics.WARNING_THRESHOLD,
) -> DataFrame:
    """Build the fact, alert log and summary from stored clean rows with their position; write all three.

    The fact only adds columns to each row, so every consumer computes those that it
    needs from the stored rows, and no table has to fit in memory. Each export is an
    overwrite, so a rerun after a stopped run replaces partial output. Returns
    one row per written table with its row count and flagged counts.
    """
    fact = daily_fact(clean, critical, warning)
    paths = csv_io.star_schema_paths(out_dir)
    csv_io.export_fact(published(fact), paths["fact"])
    # Each takes a pass over all rows, so it is stored once for its export and its counts.
    alerts = stored(alert_ops.alert_log(fact, ordered=False), "alert-log")
    latest = stored(summary.executive_summary(fact, ordered=False), "executive-summary")
    csv_io.export_alert_log(alert_ops.order_alerts(alerts), paths["alert_log"])
    csv_io.export_summary(summary.rank_by_overrun(latest), paths["summary"])
    counts = star_schema_counts(StarSchema(fact, alerts, latest))
    return clean.sparkSession.createDataFrame(counts.collect(), counts.schema)


def star_schema_counts(tables: StarSchema) -> DataFrame:
    """Row and flag counts of the three tables: three rows."""

    def counted(table: DataFrame, name: str, critical: Column, warning: Column) -> DataFrame:
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(critical).alias("critical"),
            F.count_if(warning).alias("warning"),
        )

    kind, status = F.col("alert_type"), F.col("status_flag")
    return (
        counted(tables.fact, "fact", F.col("is_critical_overrun"), F.col("is_warning_overrun"))
        .unionByName(counted(tables.alerts, "alert_log", kind == alert_ops.CRITICAL, kind == alert_ops.WARNING))
        .unionByName(counted(
            tables.summary, "summary", status == summary.STATUS_CRITICAL, status == summary.STATUS_WARNING))
    )


def run_star_schema(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    critical: float = metrics.CRITICAL_THRESHOLD,
    warning: float = metrics.WARNING_THRESHOLD,
) -> DataFrame:
    """Write the clean table, then the dashboard tables from its stored rows; return their counts."""
    clean = write_clean_rows(raw, csv_io.star_schema_paths(out_dir)["clean"])
    return publish_clean_rows(clean, out_dir, critical, warning)


def run_cost_control_refresh(
    spark: SparkSession,
    raw: DataFrame,
    out_dir: str,
    critical: float = metrics.CRITICAL_THRESHOLD,
    warning: float = metrics.WARNING_THRESHOLD,
) -> DataFrame:
    """Raw telemetry to the clean table, then to the three exports, in one run.

    Returns the executive summary as written. If validation fails nothing is
    written and the error propagates.
    """
    run_star_schema(spark, raw, out_dir, critical, warning)
    return csv_io.load_star_schema(spark, out_dir, register=False)["summary"]
