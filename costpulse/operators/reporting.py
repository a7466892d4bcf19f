"""Dashboard measures, cards and views over the fact, alert log and summary.

Measures accept an optional filter and optional grouping columns. Sums are
exact (see ``money_sum``) and every aggregate is partial, so a client or region
holding a large share of rows is combined inside each task before the shuffle.
Views that relate tables are joins on ``project_id`` after the smaller side has
been reduced to one row per project, so no join multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.functions.numeric import exact_mean, micro_sum, micro_to_cents, money_sum, rnd, to_micro
from costpulse.operators.alerts import CRITICAL, WARNING, last_non_null
from costpulse.operators.summary import STATUS_CRITICAL, STATUS_ON_TRACK, STATUS_WARNING
from costpulse.operators.windows import pick_order


def _measure(df: DataFrame, aggs: list[Column], where: Column | None, by: Sequence[str]) -> DataFrame:
    if where is not None:
        df = df.filter(where)
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def total_actual_spend(fact: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sum of cleaned daily actual spend, 2 places; NULL for an empty table."""
    return _measure(fact, [money_sum("actual_daily_spend_usd").alias("total_actual_spend_usd")], where, by)


def total_planned_spend(fact: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Sum of daily planned spend, 2 places; NULL for an empty table."""
    return _measure(fact, [money_sum("planned_daily_spend_usd").alias("total_planned_spend_usd")], where, by)


def _burn(actual_micro: Column, planned_micro: Column) -> Column:
    """Ratio of the two totals (each at 2 places) minus one; NULL on a zero or missing plan."""
    return F.try_divide(micro_to_cents(actual_micro), micro_to_cents(planned_micro)) - F.lit(1.0)


def portfolio_burn_rate(fact: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Total actual over total planned, minus one (a ratio of sums, not a mean of ratios)."""
    return _measure(fact, [
        _burn(micro_sum("actual_daily_spend_usd"), micro_sum("planned_daily_spend_usd")).alias("portfolio_burn_rate")
    ], where, by)


def budget_variance(fact: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Total actual minus total planned spend, 2 places; positive means over budget."""
    variance = rnd(micro_to_cents(micro_sum("actual_daily_spend_usd"))
                   - micro_to_cents(micro_sum("planned_daily_spend_usd")), 2)
    return _measure(fact, [variance.alias("budget_variance_usd")], where, by)


def active_critical_alerts(alerts: DataFrame) -> DataFrame:
    """Critical alerts in the log (alerts never close); 0 when there are none."""
    return alerts.agg(F.count_if(F.col("alert_type") == F.lit(CRITICAL)).alias("critical_alerts"))


def active_warnings(alerts: DataFrame) -> DataFrame:
    """Warning alerts in the log; 0 when there are none."""
    return alerts.agg(F.count_if(F.col("alert_type") == F.lit(WARNING)).alias("warnings"))


def avg_health_score(summary: DataFrame, where: Column | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean health over projects' summary rows (not over days)."""
    return _measure(summary, [exact_mean("health_score").alias("avg_health_score")], where, by)


def kpi_cards(fact: DataFrame, alerts: DataFrame, summary: DataFrame) -> DataFrame:
    """The four headline cards in one row.

    The three inputs are stacked into one narrow frame and reduced by a single
    global aggregate: no join, and each task pre-aggregates its share.
    """
    null_d = F.lit(None).cast("double")
    null_m = F.lit(None).cast("decimal(28,0)")
    zero = F.lit(0).cast("bigint")
    parts = [
        fact.select(
            zero.alias("_crit"), zero.alias("_warn"),
            to_micro("actual_daily_spend_usd").alias("_actual"),
            to_micro("planned_daily_spend_usd").alias("_planned"),
            null_d.alias("_health"),
        ),
        alerts.select(
            (F.col("alert_type") == F.lit(CRITICAL)).cast("bigint").alias("_crit"),
            (F.col("alert_type") == F.lit(WARNING)).cast("bigint").alias("_warn"),
            null_m.alias("_actual"), null_m.alias("_planned"), null_d.alias("_health"),
        ),
        summary.select(
            zero.alias("_crit"), zero.alias("_warn"), null_m.alias("_actual"), null_m.alias("_planned"),
            F.col("health_score").cast("double").alias("_health"),
        ),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    actual = micro_to_cents(F.sum("_actual"))
    planned = micro_to_cents(F.sum("_planned"))
    return stacked.agg(
        F.coalesce(F.sum("_crit"), zero).alias("critical_alerts"),
        F.coalesce(F.sum("_warn"), zero).alias("warnings"),
        rnd(actual - planned, 2).alias("budget_variance_usd"),
        exact_mean("_health").alias("avg_health_score"),
    )


def kpi_signals(cards: DataFrame, healthy_above: float = 85.0) -> DataFrame:
    """Colour signal per card: alerts present, over budget, healthy portfolio."""
    return cards.select(
        (F.col("critical_alerts") > F.lit(0)).alias("critical_signal"),
        (F.col("warnings") > F.lit(0)).alias("warning_signal"),
        (F.col("budget_variance_usd") > F.lit(0.0)).alias("variance_signal"),
        (F.col("avg_health_score") > F.lit(healthy_above)).alias("health_signal"),
    )


def health_category(summary: DataFrame) -> DataFrame:
    """Excellent from 90, Good from 75, At Risk from 60, else Critical; NULL stays NULL."""
    h = F.col("health_score")
    return summary.withColumn(
        "health_category",
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h >= F.lit(90.0), F.lit("Excellent"))
        .when(h >= F.lit(75.0), F.lit("Good"))
        .when(h >= F.lit(60.0), F.lit("At Risk"))
        .otherwise(F.lit("Critical")),
    )


def overrun_band(summary: DataFrame) -> DataFrame:
    """red above 10, orange from 5 to 10, green below 5, on the 1-place display value."""
    d = F.col("overrun_pct_display")
    return summary.withColumn(
        "overrun_band",
        F.when(d > F.lit(10.0), F.lit("red"))
        .when(d >= F.lit(5.0), F.lit("orange"))
        .when(d < F.lit(5.0), F.lit("green")),
    )


def overrun_display_text(summary: DataFrame) -> DataFrame:
    """Overrun as short text: 0.0359 gives '3.6%', 0.03 gives '3%', NULL stays NULL.

    The percentage is rounded half to even at one place and printed as a plain
    decimal (no exponent, no thousands separator, no trailing '.0').
    """
    pct = rnd(F.col("overrun_pct") * F.lit(100.0), 1)
    text = F.regexp_replace(pct.cast("decimal(38,1)").cast("string"), r"\.0$", "")
    return summary.withColumn("overrun_text", F.when(pct.isNotNull(), F.concat(text, F.lit("%"))))


def gantt_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """The Gantt view from the latest snapshot, which already carries the observed dates.

    One aggregate over the fact, with no second pass over the raw rows and no join.
    """
    return snapshot.select(
        "project_id", "client", "project_start_date", "project_end_date",
        "deployment_status", "overrun_pct", "health_score",
    )


def gantt_timeline(rollup: DataFrame, summary: DataFrame) -> DataFrame:
    """Client, observed start and end, stage, overrun and health per summarised project."""
    return summary.select("project_id", "client", "deployment_status", "overrun_pct", "health_score").join(
        rollup.select("project_id", "project_start_date", "project_end_date"), "project_id", "left"
    ).select(
        "project_id", "client", "project_start_date", "project_end_date",
        "deployment_status", "overrun_pct", "health_score",
    )


def daily_burn_series(fact: DataFrame, where: Column | None = None) -> DataFrame:
    """Planned and actual spend per (date, project) for the burn chart."""
    return _measure(fact, [
        money_sum("planned_daily_spend_usd").alias("planned_usd"),
        money_sum("actual_daily_spend_usd").alias("actual_usd"),
    ], where, ["date", "project_id"])


def planned_daily_baseline(fact: DataFrame, where: Column | None = None) -> DataFrame:
    """Mean planned daily spend of the slice: the reference line on the burn chart."""
    return _measure(fact, [
        F.try_divide(micro_sum("planned_daily_spend_usd").cast("double") / F.lit(1e6),
                     F.count("planned_daily_spend_usd").cast("double")).alias("baseline_usd")
    ], where, [])


def status_matrix(summary: DataFrame) -> DataFrame:
    """Overrun, health, status and progress by project and client, with the colour band."""
    return overrun_band(summary).select(
        "project_id", "client", "overrun_pct_display", "health_score", "status_flag",
        "pct_timeline_display", "overrun_band",
    )


def monthly_spend_matrix(fact: DataFrame, months: Sequence[str] | None = None, wide: bool = False) -> DataFrame:
    """Planned and actual spend by project and calendar month.

    Long form by default. ``wide=True`` pivots actual spend to one column per
    month; pass ``months`` to fix the columns and skip the distinct-months job.
    """
    long = fact.groupBy("project_id", "month").agg(
        money_sum("planned_daily_spend_usd").alias("planned_usd"),
        money_sum("actual_daily_spend_usd").alias("actual_usd"),
    )
    if not wide:
        return long
    return long.groupBy("project_id").pivot("month", list(months) if months else None).agg(
        F.first("actual_usd")
    )


def fact_summary_join(fact: DataFrame, summary: DataFrame) -> DataFrame:
    """Each fact row with its project's summary values, prefixed ``summary_``.

    The summary has one row per project, so the left join keeps the row count.
    """
    s = summary.select(
        "project_id",
        F.col("client").alias("summary_client"),
        F.col("region").alias("summary_region"),
        F.col("overrun_pct").alias("summary_overrun_pct"),
        F.col("health_score").alias("summary_health_score"),
        F.col("status_flag").alias("summary_status_flag"),
    )
    return fact.select("project_id", "date", "received_at", "actual_daily_spend_usd").join(
        s, "project_id", "left"
    )


def project_alert_dates(alerts: DataFrame) -> DataFrame:
    """One row per project with its critical and warning alert dates."""
    return alerts.groupBy("project_id").agg(
        F.min(F.when(F.col("alert_type") == F.lit(CRITICAL), F.col("alert_date"))).alias("critical_alert_date"),
        F.min(F.when(F.col("alert_type") == F.lit(WARNING), F.col("alert_date"))).alias("warning_alert_date"),
    )


def fact_alert_join(fact: DataFrame, alerts: DataFrame) -> DataFrame:
    """Each fact row with its project's alert dates; a project with both alerts is not doubled."""
    return fact.select("project_id", "date", "received_at", "overrun_pct").join(
        project_alert_dates(alerts), "project_id", "left"
    )


def project_slice(fact: DataFrame, chosen: DataFrame | Sequence[str], column: str = "project_id") -> DataFrame:
    """Restrict a table to chosen projects, matched exactly (case and spaces count).

    ``chosen`` is a list of ids or a table with a ``project_id`` column. A table
    is applied as a left semi join, so a project listed many times still gives
    each row once.
    """
    if isinstance(chosen, DataFrame):
        ids = chosen.select(F.col(column).alias("_chosen_id")).filter(F.col("_chosen_id").isNotNull())
        return fact.join(ids, fact[column] == ids["_chosen_id"], "left_semi")
    return fact.filter(F.col(column).isin(list(chosen)))


def project_measures(fact: DataFrame) -> DataFrame:
    """Per project, in one aggregate over the fact: exact spend, alert counts, latest health.

    A project has one critical alert when it has any critical day, and likewise
    for warnings, so the alert counts come straight from the flags; the health
    is the summary's (last known value). On a fact partitioned by project this
    is a single pass with no shuffle.
    """
    order = pick_order(fact.columns)
    return fact.groupBy("project_id").agg(
        micro_sum("actual_daily_spend_usd").cast("decimal(38,0)").alias("actual_micro"),
        micro_sum("planned_daily_spend_usd").cast("decimal(38,0)").alias("planned_micro"),
        F.bool_or("is_critical_overrun").cast("bigint").alias("critical_alerts"),
        F.bool_or("is_warning_overrun").cast("bigint").alias("warnings"),
        last_non_null("health_score", order).alias("health_score"),
    )


def cards_from_measures(measures: DataFrame) -> DataFrame:
    """The four headline cards from per-project measures."""
    zero = F.lit(0).cast("bigint")
    return measures.agg(
        F.coalesce(F.sum("critical_alerts"), zero).cast("bigint").alias("critical_alerts"),
        F.coalesce(F.sum("warnings"), zero).cast("bigint").alias("warnings"),
        rnd(micro_to_cents(F.sum("actual_micro")) - micro_to_cents(F.sum("planned_micro")), 2)
        .alias("budget_variance_usd"),
        exact_mean("health_score").alias("avg_health_score"),
    )


def kpi_cards_from_fact(fact: DataFrame) -> DataFrame:
    """The headline cards computed in one pass over the fact (same values as ``kpi_cards``)."""
    return cards_from_measures(project_measures(fact))


def watchlist_portfolio(watchlists: DataFrame, fact: DataFrame) -> DataFrame:
    """Per watchlist: matched projects, their spend, burn rate, critical alerts, mean health.

    Matching is exact. Distinct (watchlist, project) pairs are joined to the
    per-project measures (one row per project), never to fact rows. A watchlist with no match still
    appears, with 0 projects and alerts and NULL spend.
    """
    lists = watchlists.groupBy("watchlist_id").agg(F.min("watchlist_name").alias("watchlist_name"))
    pairs = watchlists.select("watchlist_id", "project_id").filter(F.col("project_id").isNotNull()).distinct()
    measures = project_measures(fact)
    matched = pairs.join(measures, "project_id", "inner")
    per_list = matched.groupBy("watchlist_id").agg(
        F.count(F.lit(1)).alias("projects"),
        F.sum("actual_micro").alias("_actual"),
        F.sum("planned_micro").alias("_planned"),
        F.sum("critical_alerts").alias("critical_alerts"),
        exact_mean("health_score").alias("avg_health_score"),
    )
    zero = F.lit(0).cast("bigint")
    return lists.join(per_list, "watchlist_id", "left").select(
        "watchlist_id",
        "watchlist_name",
        F.coalesce(F.col("projects"), zero).alias("projects"),
        micro_to_cents(F.col("_actual")).alias("actual_usd"),
        micro_to_cents(F.col("_planned")).alias("planned_usd"),
        _burn(F.col("_actual"), F.col("_planned")).alias("burn_rate"),
        F.coalesce(F.col("critical_alerts").cast("bigint"), zero).alias("critical_alerts"),
        F.col("avg_health_score"),
    )


def portfolio_measures_by_region(fact: DataFrame) -> DataFrame:
    """Rows, totals, variance and burn rate per cleaned region (NULL region is a group)."""
    actual = micro_sum("actual_daily_spend_usd")
    planned = micro_sum("planned_daily_spend_usd")
    return fact.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        micro_to_cents(actual).alias("total_actual_spend_usd"),
        micro_to_cents(planned).alias("total_planned_spend_usd"),
        rnd(micro_to_cents(actual) - micro_to_cents(planned), 2).alias("budget_variance_usd"),
        _burn(actual, planned).alias("portfolio_burn_rate"),
    )


def client_exposure(summary: DataFrame) -> DataFrame:
    """Per client: projects, how many are critical or warning now, spend to date, mean health."""
    return summary.groupBy("client").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("status_flag") == F.lit(STATUS_CRITICAL)).alias("critical_projects"),
        F.count_if(F.col("status_flag") == F.lit(STATUS_WARNING)).alias("warning_projects"),
        money_sum("cumulative_actual_usd").alias("cumulative_actual_usd"),
        money_sum("cumulative_planned_usd").alias("cumulative_planned_usd"),
        exact_mean("health_score").alias("avg_health_score"),
    )


def stage_spend(fact: DataFrame) -> DataFrame:
    """Planned and actual spend per project and reported lifecycle stage.

    Shows in which stage a project's overrun accrues: days reported, first and
    last day, exact spend totals and the stage's own burn (actual over planned,
    minus one; NULL on a zero plan). Grouping by project and stage reuses the
    fact's project partitioning.
    """
    actual = micro_sum("actual_daily_spend_usd")
    planned = micro_sum("planned_daily_spend_usd")
    return fact.groupBy("project_id", "deployment_status").agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        micro_to_cents(planned).alias("planned_usd"),
        micro_to_cents(actual).alias("actual_usd"),
        _burn(actual, planned).alias("stage_burn_rate"),
    )


def weekly_health_trend(fact: DataFrame) -> DataFrame:
    """Per project and ISO week (starting Monday): days reported, spend, and the week's last
    known overrun and health score, for a trend line.

    Grouping by project and week reuses the fact's project partitioning; the
    "last known" picks follow the accumulation order, as in the summary.
    """
    order = pick_order(fact.columns)
    return fact.withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date")).groupBy(
        "project_id", "week_start"
    ).agg(
        F.count(F.lit(1)).alias("days"),
        money_sum("actual_daily_spend_usd").alias("actual_usd"),
        money_sum("planned_daily_spend_usd").alias("planned_usd"),
        last_non_null("overrun_pct", order).alias("overrun_pct"),
        last_non_null("health_score", order).alias("health_score"),
    )


def plan_vs_actual_daily(calendar: DataFrame, fact: DataFrame) -> DataFrame:
    """Each planned day's running budget beside what the project actually reported that day.

    The fact is first reduced to one row per (project, day): the day's actual
    spend and the cumulative actual at the end of the day. Planned days are
    then left-joined on (project, day), a key that spreads a large project
    over many partitions. ``budget_gap_usd`` is cumulative actual minus the
    running budget; NULL where nothing was reported that day.
    """
    order = pick_order(fact.columns)
    days = fact.groupBy("project_id", "date").agg(
        money_sum("actual_daily_spend_usd").alias("day_actual_usd"),
        last_non_null("cumulative_actual_usd", order).alias("cumulative_actual_usd"),
    )
    return calendar.select("project_id", "date", "day_offset", "planned_running_budget").join(
        days, ["project_id", "date"], "left"
    ).select(
        "project_id", "date", "day_offset", "planned_running_budget", "day_actual_usd",
        "cumulative_actual_usd",
        rnd(F.col("cumulative_actual_usd") - F.col("planned_running_budget"), 2).alias("budget_gap_usd"),
    )


def _over_project(agg_sql: str) -> Column:
    return F.expr(f"{agg_sql} OVER (PARTITION BY project_id)")


def _last_over_project(c: str, order) -> Column:
    key = f"`{order[0]}`" if len(order) == 1 else "struct(" + ", ".join(f"`{o}`" for o in order) + ")"
    return _over_project(f"max_by(`{c}`, CASE WHEN `{c}` IS NOT NULL THEN {key} END)")


def fact_with_summary(fact: DataFrame) -> DataFrame:
    """``fact_summary_join`` computed in place: each fact row gets its project's summary
    values from whole-project window aggregates.

    The summary's columns are each project's last known values, so they can be
    taken over the fact's own project partitions: no join, and no second scan
    or shuffle of the telemetry.
    """
    order = pick_order(fact.columns)
    crit = _last_over_project("is_critical_overrun", order)
    warn = _last_over_project("is_warning_overrun", order)
    return fact.select(
        "project_id", "date", "received_at", "actual_daily_spend_usd",
        _last_over_project("client", order).alias("summary_client"),
        _last_over_project("region", order).alias("summary_region"),
        _last_over_project("overrun_pct", order).alias("summary_overrun_pct"),
        _last_over_project("health_score", order).alias("summary_health_score"),
        F.when(crit, F.lit(STATUS_CRITICAL)).when(warn, F.lit(STATUS_WARNING))
        .otherwise(F.lit(STATUS_ON_TRACK)).alias("summary_status_flag"),
    )


def fact_with_alert_dates(fact: DataFrame) -> DataFrame:
    """``fact_alert_join`` computed in place: each fact row gets its project's first critical
    and first warning dates from whole-project window aggregates (no join)."""
    return fact.select(
        "project_id", "date", "received_at", "overrun_pct",
        _over_project("min(CASE WHEN is_critical_overrun THEN date END)").alias("critical_alert_date"),
        _over_project("min(CASE WHEN is_warning_overrun THEN date END)").alias("warning_alert_date"),
    )


def region_stage_matrix(summary: DataFrame) -> DataFrame:
    """Portfolio heat map: per cleaned region and current lifecycle stage, the number of
    projects, how many are critical or warning now, spend to date and its overrun, and the
    mean health (exact). Built from the summary, one row per project; a partial aggregate.
    """
    actual = micro_sum("cumulative_actual_usd")
    planned = micro_sum("cumulative_planned_usd")
    return summary.groupBy("region", "deployment_status").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count_if(F.col("status_flag") == F.lit(STATUS_CRITICAL)).alias("critical_projects"),
        F.count_if(F.col("status_flag") == F.lit(STATUS_WARNING)).alias("warning_projects"),
        micro_to_cents(actual).alias("cumulative_actual_usd"),
        micro_to_cents(planned).alias("cumulative_planned_usd"),
        _burn(actual, planned).alias("overrun"),
        exact_mean("health_score").alias("avg_health_score"),
    )
