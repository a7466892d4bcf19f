"""Profiles, audits and the validation gate. Each returns a small aggregate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.functions.dates import parse_iso_day
from costpulse.functions.numeric import money_sum, nan_to_null, rnd
from costpulse.operators import hot_projects as hp
from costpulse.operators.cleaning import STAT_PLACES
from costpulse.operators.windows import PROJECT_KEY, project_window
from costpulse.sources.schemas import CAPPED_COLUMNS, FILLED_COLUMNS


class ValidationError(ValueError):
    """Raised when the clean table fails a validation check; nothing is written."""


def null_profile(df: DataFrame) -> DataFrame:
    """Missing cells per column and in total (``column_name`` '*'), with table size.

    One aggregate pass computes every count; the wide row is then turned into
    one row per column. Empty strings and white space are values, not NULL.
    """
    cols = df.columns
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_cells"))
             for i, c in enumerate(cols)]
    total = sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0).cast("bigint"))
    pairs.append(F.struct(F.lit("*").alias("column_name"), total.cast("bigint").alias("null_cells")))
    return wide.select(F.col("_rows"), F.explode(F.array(*pairs)).alias("p")).select(
        F.col("p.column_name").alias("column_name"),
        F.col("p.null_cells").cast("bigint").alias("null_cells"),
        F.col("_rows").cast("bigint").alias("rows"),
        F.lit(len(cols)).cast("int").alias("columns"),
    )


def ingest_stats(raw: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Per project of a raw table: rows, NULL cells over all columns, spike days.

    A partial aggregate: each task sums its rows before the shuffle, so a
    project or client holding a large share of the table costs no more than
    any other.
    """
    null_cells = sum(
        (F.col(c).isNull().cast("bigint") for c in raw.columns), F.lit(0).cast("bigint")
    )
    return raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(null_cells).cast("bigint").alias("missing_cells"),
        F.count_if(F.col("is_spike_day")).alias("spike_days"),
    )


_AUDIT_NAMES = {
    "actual_daily_spend_usd": "actual", "hw_cost_actual_usd": "hw_actual",
    "labor_hours": "labor_hours", "shipping_delay_days": "delay",
}
_AUDIT_FLAGS = [
    *[f"_was_null_{c}" for c in FILLED_COLUMNS], *FILLED_COLUMNS, *[f"_capped_{c}" for c in CAPPED_COLUMNS], "_w",
]


def _audit_rows_window(valid: DataFrame, key: str) -> DataFrame:
    """Per valid row: which values were missing, the filled values, the cap test (window path)."""
    w = project_window(key)
    rows = valid.withColumns({c: nan_to_null(c) for c in FILLED_COLUMNS})
    filled = rows.withColumns({f"_was_null_{c}": F.col(c).isNull() for c in FILLED_COLUMNS}).withColumns(
        {c: F.coalesce(F.col(c), rnd(F.median(c).over(w), STAT_PLACES)) for c in FILLED_COLUMNS})
    capped = {}
    for c in CAPPED_COLUMNS:
        m, sd = F.avg(c).over(w), F.when(F.min(c).over(w) < F.max(c).over(w), F.stddev_samp(c).over(w))
        capped[f"_capped_{c}"] = F.coalesce(F.abs(F.col(c) - m) > F.lit(3.0) * sd, F.lit(False))
    return filled.withColumns(capped).withColumn("_w", F.lit(1).cast("bigint")).select(*_AUDIT_FLAGS)


def _audit_rows_hot(valid: DataFrame, key: str, small: bool) -> DataFrame:
    """The same flags for very large projects, from copy counts and per-project aggregates."""
    rows = hp._collapse_copies(valid)
    with_medians = hp._join_per_project(rows, hp._medians(rows, key), key, small)
    filled = with_medians.withColumns({f"_was_null_{c}": F.col(c).isNull() for c in FILLED_COLUMNS}).withColumns(
        {c: F.coalesce(F.col(c), rnd(F.col(f"_median_{c}"), STAT_PLACES)) for c in FILLED_COLUMNS})
    marked = hp._join_per_project(filled, hp._spread(filled, key, CAPPED_COLUMNS), key, small)
    return marked.withColumns({
        f"_capped_{c}": F.coalesce(
            F.abs(F.col(c) - F.col(f"_mean_{c}")) > F.lit(3.0) * F.col(f"_sd_{c}"), F.lit(False))
        for c in CAPPED_COLUMNS
    }).withColumn("_w", F.col(hp.COPIES)).select(*_AUDIT_FLAGS)


def cleaning_audit(
    raw: DataFrame,
    key: str = PROJECT_KEY,
    hot_project_rows: int | None = hp.DEFAULT_HOT_PROJECT_ROWS,
) -> DataFrame:
    """What cleaning did: rows in and out, dates dropped, values filled and capped.

    The fill and cap tests are those of ``clean``, evaluated once per valid row
    and counted in one aggregate. As in ``clean_master``, projects with more
    than ``hot_project_rows`` rows are handled with copy counts and
    per-project aggregates instead of windows, so no project is processed by a
    single task. A null is filled when its project has any value in that
    column; what stays null is counted in ``nulls_left``.
    """
    day = parse_iso_day("date")
    totals = raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(day.isNull()).alias("invalid_dates_dropped"),
    )
    valid = raw.withColumn("date", day).filter(F.col("date").isNotNull())
    split = None if hot_project_rows is None else hp.HotSplit(raw, hot_project_rows, key)
    if split is None or split.empty:
        flags = _audit_rows_window(valid, key)
    else:
        flags = _audit_rows_window(split.ordinary(valid), key).unionByName(
            _audit_rows_hot(split.hot(valid), key, split.small))
    zero = F.lit(0).cast("bigint")

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_w"))), zero).cast("bigint")

    nulls_left = sum((F.col(c).isNull().cast("bigint") for c in FILLED_COLUMNS), zero)
    counts = flags.agg(
        F.coalesce(F.sum("_w"), zero).cast("bigint").alias("rows_out"),
        *[weighted(F.col(f"_was_null_{c}") & F.col(c).isNotNull()).alias(f"filled_{_AUDIT_NAMES[c]}")
          for c in FILLED_COLUMNS],
        *[weighted(F.col(f"_capped_{c}")).alias(f"capped_{_AUDIT_NAMES[c]}") for c in CAPPED_COLUMNS],
        F.coalesce(F.sum(nulls_left * F.col("_w")), zero).cast("bigint").alias("nulls_left"),
    )
    out = ["rows_in", "invalid_dates_dropped", "rows_out", "filled_actual", "filled_hw_actual",
           "filled_labor_hours", "filled_delay", "capped_actual", "capped_hw_actual", "nulls_left"]
    # Two one-row aggregates side by side, stacked and folded rather than cross-joined.
    return totals.unionByName(counts, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in out])


def validation_report(clean: DataFrame) -> DataFrame:
    """One row of failure counts and ``passed``; checks run after fill and cap."""
    return clean.agg(
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("project_id").isNull()).alias("null_projects"),
        F.count_if(F.col("actual_daily_spend_usd").isNull()).alias("null_actuals"),
        F.count_if(F.col("actual_daily_spend_usd") < F.lit(0.0)).alias("negative_actuals"),
    ).withColumn(
        "passed",
        (F.col("null_dates") + F.col("null_projects") + F.col("null_actuals")
         + F.col("negative_actuals")) == F.lit(0),
    )


def validate(clean: DataFrame) -> dict:
    """Run the four checks as one job and raise ``ValidationError`` if any fails.

    Returns the counts. The checks are an explicit action, not a column, so
    the optimizer cannot prune them away.
    """
    row = validation_report(clean).first()
    report = row.asDict() if row is not None else {}
    if not report.get("passed", False):
        raise ValidationError(f"clean table failed validation: {report}")
    return report


def projects_with_valid_spend(clean: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """The rows of all projects in which no actual spend is missing or negative; rows without a project stay."""
    spend = F.col("actual_daily_spend_usd")
    failing = clean.where(spend.isNull() | (spend < F.lit(0.0))).select(key).distinct()
    return clean.join(failing, key, "left_anti").select(*clean.columns)


def dataset_summary(clean: DataFrame) -> DataFrame:
    """Rows, distinct projects, date range, total planned and actual, sorted regions."""
    return clean.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("project_id").alias("projects"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        money_sum("planned_daily_spend_usd").alias("total_planned_usd"),
        money_sum("actual_daily_spend_usd").alias("total_actual_usd"),
        F.sort_array(F.collect_set("region")).alias("regions"),
    )


def distinct_regions(clean: DataFrame) -> DataFrame:
    """Sorted distinct cleaned regions as one array.

    ``collect_set`` is a partial aggregate: each task sends only its distinct
    regions, a handful of values however many rows there are.
    """
    return clean.agg(F.sort_array(F.collect_set("region")).alias("regions"))


def run_counts_from_fact(fact: DataFrame) -> DataFrame:
    """The counts a run reports, derived in one pass over the fact.

    The alert log has one row per project and breached level and the summary
    one row per project, so their sizes follow from per-project flags.
    """
    per_project = fact.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.bool_or("is_critical_overrun").cast("bigint").alias("_crit"),
        F.bool_or("is_warning_overrun").cast("bigint").alias("_warn"),
    )
    z = F.lit(0).cast("bigint")
    return per_project.agg(
        F.coalesce(F.sum("_crit"), z).cast("bigint").alias("critical_projects"),
        F.coalesce(F.sum("_warn"), z).cast("bigint").alias("warning_projects"),
        F.coalesce(F.sum("_rows"), z).cast("bigint").alias("fact_rows"),
        F.coalesce(F.sum("_crit") + F.sum("_warn"), z).cast("bigint").alias("alert_rows"),
        F.count(F.lit(1)).alias("summary_rows"),
    )


def run_counts(fact: DataFrame, alerts: DataFrame, summary: DataFrame) -> DataFrame:
    """Projects breaching each level and the row count of each export, as one row.

    The three tables are stacked into one narrow frame of indicator columns and
    counted in a single global aggregate, so no join is needed.
    """
    z = F.lit(0).cast("bigint")
    one = F.lit(1).cast("bigint")
    f = fact.select(
        F.when(F.col("is_critical_overrun"), F.col("project_id")).alias("_crit_project"),
        F.when(F.col("is_warning_overrun"), F.col("project_id")).alias("_warn_project"),
        one.alias("_fact"), z.alias("_alert"), z.alias("_summary"),
    )
    a = alerts.select(
        F.lit(None).cast("string").alias("_crit_project"),
        F.lit(None).cast("string").alias("_warn_project"),
        z.alias("_fact"), one.alias("_alert"), z.alias("_summary"),
    )
    s = summary.select(
        F.lit(None).cast("string").alias("_crit_project"),
        F.lit(None).cast("string").alias("_warn_project"),
        z.alias("_fact"), z.alias("_alert"), one.alias("_summary"),
    )
    stacked = f.unionByName(a).unionByName(s)
    return stacked.agg(
        F.count_distinct("_crit_project").alias("critical_projects"),
        F.count_distinct("_warn_project").alias("warning_projects"),
        F.coalesce(F.sum("_fact"), z).alias("fact_rows"),
        F.coalesce(F.sum("_alert"), z).alias("alert_rows"),
        F.coalesce(F.sum("_summary"), z).alias("summary_rows"),
    )


def arrival_latency(raw: DataFrame, late_after_days: int = 2, key: str = PROJECT_KEY) -> DataFrame:
    """Per project: how promptly telemetry arrives after the day it reports.

    ``lag_days`` is whole days from the reported day to ``received_at``; a row
    is late when it arrives more than ``late_after_days`` days after its day.
    Rows without a real date are counted but have no lag. A partial aggregate,
    so a project or client with many rows is combined inside each task.
    """
    day = parse_iso_day("date")
    lag = F.datediff(F.to_date("received_at"), day)
    return raw.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(day).alias("dated_rows"),
        F.count_if(lag > F.lit(late_after_days)).alias("late_rows"),
        F.max(lag).alias("max_lag_days"),
        F.try_divide(F.count_if(lag > F.lit(late_after_days)).cast("double"), F.count(day).cast("double"))
        .alias("late_share"),
    )


def stale_projects(raw: DataFrame, stale_after_days: int = 7, key: str = PROJECT_KEY) -> DataFrame:
    """Per project: its latest arrival and how many days it trails the newest arrival in the table.

    ``is_stale`` marks projects whose sites have been silent for more than
    ``stale_after_days`` days. The newest arrival is one value read to the
    driver; the per-project part is a partial aggregate.
    """
    newest_day = raw.agg(F.max("received_at").cast("date").cast("string").alias("d")).first()["d"]
    per_project = raw.groupBy(key).agg(F.max("received_at").alias("last_received_at"))
    lag = F.datediff(F.lit(newest_day).cast("date"), F.col("last_received_at").cast("date"))
    return per_project.select(
        key, "last_received_at", lag.alias("days_since_last"),
        (lag > F.lit(stale_after_days)).alias("is_stale"),
    )
