"""DuckDB SQL stating what the queries return, as an independent check of the Spark plans.

The statements run over views named after the input tables (``telemetry``,
``project_plans``, ``lifecycle_stages``, ``watchlists``). They share one chain
of common table expressions that restates the cleaning, accumulation and
scoring rules in SQL; each query adds its final ``SELECT``. Rounding is half to
even on the scaled double (``round_even(x * 10^n, 0) / 10^n``) and money is
summed exactly in integer micro-units, as in the library.
"""

from __future__ import annotations

# The Unicode White_Space characters, as code points, stripped from text columns.
WHITE_SPACE_CODE_POINTS = [
    9, 10, 11, 12, 13, 32, 133, 160, 5760, 8192, 8193, 8194, 8195, 8196, 8197, 8198,
    8199, 8200, 8201, 8202, 8232, 8233, 8239, 8287, 12288,
]
WS = "(" + " || ".join(f"chr({c})" for c in WHITE_SPACE_CODE_POINTS) + ")"


def _rnd(expr: str, places: int) -> str:
    scale = f"1e{places}"
    return f"(round_even(({expr}) * {scale}, 0) / {scale} + 0.0)"


def _micro(expr: str) -> str:
    return f"CAST(round_even(({expr}) * 1e6, 0) AS DECIMAL(28,0))"


def _exact_mean(expr: str) -> str:
    return f"(CAST(sum(CAST({expr} AS DECIMAL(38,1))) AS DOUBLE) / nullif(count({expr}), 0))"


def _cents(total: str) -> str:
    return f"(round_even(CAST({total} AS DOUBLE) / 1e4, 0) / 100 + 0.0)"


def _money_sum(expr: str, over: str = "") -> str:
    return _cents(f"sum({_micro(expr)}){over}")


A, H, L, D = "actual_daily_spend_usd", "hw_cost_actual_usd", "labor_hours", "shipping_delay_days"
P = "planned_daily_spend_usd"
RAW_COLS = [
    "date", "project_id", "client", "region", "fleet_size", "deployment_status", P, A, H,
    "hw_cost_planned_usd", L, D, "cumulative_planned_usd", "cumulative_actual_usd", "is_spike_day",
    "received_at",
]
CLEAN_COLS = RAW_COLS + ["month", "week", "day_of_week", "is_weekend", "daily_spend_variance_usd"]
MASTER_COLS = CLEAN_COLS + [
    "project_start_date", "project_end_date", "total_planned_usd", "days_elapsed",
    "project_duration_days", "pct_timeline_elapsed",
]
FACT_COLS = MASTER_COLS + [
    "burn_rate_pct", "overrun_pct", "is_critical_overrun", "is_warning_overrun",
    "projected_final_spend_usd", "projected_overrun_usd", "health_score",
]
SUMMARY_KPI_COLS = [
    "project_id", "client", "region", "fleet_size", "deployment_status", "pct_timeline_elapsed",
    "cumulative_planned_usd", "cumulative_actual_usd", "overrun_pct", "projected_final_spend_usd",
    "projected_overrun_usd", "total_planned_usd", "health_score", "is_critical_overrun",
    "is_warning_overrun",
]
ROW_ID = "project_id, date, received_at"
# Raw columns that order rows arriving for the same day at the same time.
TIE_BREAK_COLS = [
    "client", "region", "fleet_size", "deployment_status", P, A, H, "hw_cost_planned_usd", L, D,
    "cumulative_planned_usd", "cumulative_actual_usd", "is_spike_day",
]
TIE_BREAK_SELECT = ", ".join(f"{c} AS _tb{i}" for i, c in enumerate(TIE_BREAK_COLS))
TIE_BREAK_ORDER = ", ".join(f"_tb{i} ASC NULLS FIRST" for i in range(len(TIE_BREAK_COLS)))


def _nan_free(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def _fill(c: str) -> str:
    return f"coalesce({c}, {_rnd(f'median({c}) OVER p', 6)}) AS {c}"


def _sd(c: str) -> str:
    """Sample deviation of a project's values; none where all are equal."""
    return f"CASE WHEN min({c}) OVER p < max({c}) OVER p THEN stddev_samp({c}) OVER p END"


def _cap(c: str, m: str, s: str) -> str:
    return f"CASE WHEN abs({c} - {m}) > 3 * {s} THEN {_rnd(f'{m} + 2.5 * {s}', 6)} ELSE {c} END AS {c}"


# Cleaning, accumulation, timeline and scoring of the telemetry table. ``_row_seq``
# numbers each project's rows in accumulation order; first/last picks use it to
# tell exact copies of a day apart.
FACT_CTES = f"""
parsed AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date),
    {TIE_BREAK_SELECT}
  FROM telemetry
),
valid AS (
  SELECT * REPLACE ({_nan_free(P)} AS {P}, {_nan_free(A)} AS {A}, {_nan_free(H)} AS {H},
                    {_nan_free(L)} AS {L}, {_nan_free(D)} AS {D})
  FROM parsed WHERE date IS NOT NULL
),
filled AS (
  SELECT * REPLACE ({_fill(A)}, {_fill(H)}, {_fill(L)}, {_fill(D)})
  FROM valid WINDOW p AS (PARTITION BY project_id)
),
spread AS (
  SELECT *, avg({A}) OVER p AS _ma, {_sd(A)} AS _sa,
            avg({H}) OVER p AS _mh, {_sd(H)} AS _sh
  FROM filled WINDOW p AS (PARTITION BY project_id)
),
capped AS (
  SELECT * EXCLUDE (_ma, _sa, _mh, _sh) REPLACE ({_cap(A, '_ma', '_sa')}, {_cap(H, '_mh', '_sh')})
  FROM spread
),
clean AS (
  SELECT date, project_id, trim(client, {WS}) AS client, upper(trim(region, {WS})) AS region,
         fleet_size, trim(deployment_status, {WS}) AS deployment_status, {P}, {A}, {H},
         hw_cost_planned_usd, {L}, {D}, cumulative_planned_usd, cumulative_actual_usd,
         is_spike_day, received_at,
         strftime(date, '%Y-%m') AS month, CAST(weekofyear(date) AS INTEGER) AS week,
         dayname(date) AS day_of_week, isodow(date) >= 6 AS is_weekend,
         {_rnd(f'{A} - {P}', 2)} AS daily_spend_variance_usd,
         {", ".join(f"_tb{i}" for i in range(len(TIE_BREAK_COLS)))}
  FROM capped
),
accumulated AS (
  SELECT * REPLACE (
      CASE WHEN {P} IS NOT NULL THEN {_money_sum(P, ' OVER r')} END AS cumulative_planned_usd,
      CASE WHEN {A} IS NOT NULL THEN {_money_sum(A, ' OVER r')} END AS cumulative_actual_usd),
    min(date) OVER p AS project_start_date, max(date) OVER p AS project_end_date,
    {_money_sum(P, ' OVER p')} AS total_planned_usd,
    row_number() OVER r AS _row_seq
  FROM clean
  WINDOW p AS (PARTITION BY project_id),
         r AS (PARTITION BY project_id ORDER BY date, received_at, {TIE_BREAK_ORDER}
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
spans AS (
  SELECT *, CAST(date_diff('day', project_start_date, date) + 1 AS INTEGER) AS days_elapsed,
            CAST(date_diff('day', project_start_date, project_end_date) + 1 AS INTEGER) AS project_duration_days
  FROM accumulated
),
clean_master AS (
  SELECT {', '.join(MASTER_COLS[:-1])},
         {_rnd('CAST(days_elapsed AS DOUBLE) / project_duration_days', 4)} AS pct_timeline_elapsed, _row_seq
  FROM spans
),
burn AS (
  SELECT *, {_rnd('cumulative_actual_usd / nullif(cumulative_planned_usd, 0)', 4)} AS burn_rate_pct
  FROM clean_master
),
over AS (
  SELECT *, {_rnd('burn_rate_pct - 1', 4)} AS overrun_pct,
         {_rnd('cumulative_actual_usd / nullif(pct_timeline_elapsed, 0)', 2)} AS projected_final_spend_usd
  FROM burn
),
fact AS (
  SELECT {', '.join(MASTER_COLS)}, _row_seq, burn_rate_pct, overrun_pct,
    coalesce(overrun_pct > CAST(0.10 AS DOUBLE), false) AS is_critical_overrun,
    coalesce(overrun_pct > CAST(0.05 AS DOUBLE) AND overrun_pct <= CAST(0.10 AS DOUBLE), false) AS is_warning_overrun,
    projected_final_spend_usd,
    {_rnd('projected_final_spend_usd - total_planned_usd', 2)} AS projected_overrun_usd,
    CASE WHEN overrun_pct IS NULL OR {D} IS NULL THEN NULL ELSE
      {_rnd(f'greatest(0.0, 100.0 - least(greatest(overrun_pct * 300, 0.0), 60.0) - least({D} * 2, 20.0))', 1)}
    END AS health_score
  FROM over
)"""


def _first(c: str, agg: str = "arg_min") -> str:
    return f"{agg}({c}, (date, received_at, _row_seq)) FILTER (WHERE {c} IS NOT NULL) AS {c}"


BREACH_VALUE_COLS = [
    "client", "region", "deployment_status", "cumulative_planned_usd", "cumulative_actual_usd",
    "overrun_pct", "projected_overrun_usd", "health_score",
]

# First breach per project and severity, the alert log, the latest snapshot and the summary.
ALERT_CTES = f"""
breaches AS (
  SELECT *, CASE WHEN is_critical_overrun THEN 'CRITICAL' WHEN is_warning_overrun THEN 'WARNING' END AS severity
  FROM fact WHERE is_critical_overrun OR is_warning_overrun
),
firsts AS (
  SELECT project_id, severity, min(date) AS date, {', '.join(_first(c) for c in BREACH_VALUE_COLS)}
  FROM breaches GROUP BY project_id, severity
),
alert_log AS (
  SELECT severity AS alert_type, project_id, client, region, date AS alert_date, deployment_status,
         {_rnd('overrun_pct * 100', 2)} AS overrun_pct,
         {_rnd('cumulative_actual_usd - cumulative_planned_usd', 2)} AS overrun_usd,
         {_rnd('projected_overrun_usd', 2)} AS projected_overrun_usd,
         CAST(health_score AS DOUBLE) AS health_score
  FROM firsts
),
snapshot AS (
  SELECT max(date) AS date, project_id, {', '.join(_first(c, 'arg_max') for c in FACT_COLS if c not in ('date', 'project_id'))}
  FROM fact GROUP BY project_id
),
summary AS (
  SELECT {', '.join(SUMMARY_KPI_COLS)},
         {_rnd('overrun_pct * 100', 1)} AS overrun_pct_display,
         {_rnd('pct_timeline_elapsed * 100', 1)} AS pct_timeline_display,
         CASE WHEN is_critical_overrun THEN '🔴 CRITICAL' WHEN is_warning_overrun THEN '🟡 WARNING'
              ELSE '🟢 ON TRACK' END AS status_flag
  FROM snapshot
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes)


def _fact_query(select: str) -> str:
    return _with(FACT_CTES) + "\n" + select


def _alert_query(select: str) -> str:
    return _with(FACT_CTES, ALERT_CTES) + "\n" + select


def _cols(cols) -> str:
    return ", ".join(cols)


CLEAN_SQL = _fact_query(f"SELECT {_cols(CLEAN_COLS)} FROM clean")
CLEAN_MASTER_SQL = _fact_query(f"SELECT {_cols(MASTER_COLS)} FROM clean_master")
FACT_SQL = _fact_query(f"SELECT {_cols(FACT_COLS)} FROM fact")
ALERT_LOG_SQL = _alert_query("SELECT * FROM alert_log ORDER BY alert_type, project_id")
EXECUTIVE_SUMMARY_SQL = _alert_query(
    "SELECT * FROM summary ORDER BY overrun_pct DESC NULLS LAST, project_id")

KPI_CARDS_SQL = _alert_query(f"""
SELECT (SELECT CAST(count(*) FILTER (WHERE alert_type = 'CRITICAL') AS BIGINT) FROM alert_log) AS critical_alerts,
       (SELECT CAST(count(*) FILTER (WHERE alert_type = 'WARNING') AS BIGINT) FROM alert_log) AS warnings,
       (SELECT {_rnd(f'{_money_sum(A)} - {_money_sum(P)}', 2)} FROM fact) AS budget_variance_usd,
       (SELECT {_exact_mean('health_score')} FROM summary) AS avg_health_score""")

PROJECT_ROLLUP_SQL = _fact_query(f"""
SELECT project_id, min(date) AS project_start_date, max(date) AS project_end_date,
       {_money_sum(P)} AS total_planned_usd
FROM valid GROUP BY project_id""")

BURN_SERIES_SQL = _fact_query(f"""
SELECT date, project_id, {_money_sum(P)} AS planned_usd, {_money_sum(A)} AS actual_usd
FROM fact GROUP BY date, project_id""")

RAW_CSV_SQL = "SELECT " + ", ".join(
    f"nullif({c}, '') AS {c}" if c in ("date", "project_id", "client", "region", "deployment_status") else c
    for c in RAW_COLS
) + " FROM telemetry"

MONTH_CLOSE_SQL = _fact_query(f"""
, latest AS (
  SELECT project_id, date, max((received_at, {A}))[2] AS now,
         (max((received_at, {A})) FILTER (WHERE received_at < date_trunc('month', date) + INTERVAL 1 MONTH + INTERVAL 5 DAY))[2] AS booked
  FROM valid WHERE {A} IS NOT NULL GROUP BY project_id, date
),
months AS (
  SELECT project_id, strftime(date, '%Y-%m') AS month, coalesce({_money_sum('booked')}, 0.0) AS booked_usd,
         {_money_sum('now')} AS current_usd, count(*) FILTER (WHERE booked IS NULL) AS late_days,
         count(*) FILTER (WHERE booked <> now) AS restated_days
  FROM latest GROUP BY project_id, month
)
SELECT project_id, month, booked_usd, current_usd, {_rnd('current_usd - booked_usd', 2)} AS adjustment_usd,
       late_days, restated_days FROM months""")

DOUBLE_COUNTED_SQL = _fact_query(f"""
, days AS (
  SELECT project_id, date, count(*) AS rows, count(DISTINCT row({', '.join(RAW_COLS)})) AS sent,
         count(DISTINCT row({', '.join(RAW_COLS[:-1])})) AS contents, {_money_sum(A)} AS counted_usd,
         {_rnd(f'(max((received_at, {A})) FILTER (WHERE {A} IS NOT NULL))[2]', 2)} AS latest_usd
  FROM (SELECT * REPLACE ({_nan_free(A)} AS {A}) FROM parsed WHERE date IS NOT NULL)
  GROUP BY project_id, date HAVING count(*) > 1
)
SELECT project_id, date, rows, rows - sent AS copies, sent - contents AS resent, contents - 1 AS restated,
       counted_usd, latest_usd, {_rnd('counted_usd - latest_usd', 2)} AS excess_usd FROM days""")

SUPPLIER_LEAD_TIMES_SQL = _fact_query(f"""
, months AS (
  SELECT region, deployment_status, month, count(*) AS reports, count(*) FILTER (WHERE {D} > 0) AS delayed_reports,
         {_rnd(f'avg({D})', 4)} AS avg_delay_days, max({D}) AS max_delay_days
  FROM clean GROUP BY region, deployment_status, month
)
SELECT m.*, {_rnd('m.avg_delay_days - b.avg_delay_days', 4)} AS avg_delay_change
FROM months m LEFT JOIN months b
  ON m.region IS NOT DISTINCT FROM b.region AND m.deployment_status IS NOT DISTINCT FROM b.deployment_status
 AND b.month = strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')""")

FUNDING_OUTLOOK_SQL = _alert_query(f"""
, ahead AS (
  SELECT project_id, region, planned_daily_budget AS budget, CAST(unnest(range(start_date, end_date, INTERVAL 1 DAY)) AS DATE) AS date
  FROM project_plans WHERE end_date > start_date
)
SELECT strftime(a.date, '%Y-%m') AS month, upper(trim(a.region, {WS})) AS region, count(DISTINCT a.project_id) AS projects,
       {_money_sum('a.budget')} AS planned_usd, {_money_sum('a.budget * coalesce(s.burn_rate_pct, 1)')} AS expected_usd
FROM ahead a LEFT JOIN snapshot s USING (project_id)
WHERE a.date > (SELECT max(date) FROM valid) GROUP BY 1, 2""")

ALERT_BACKTEST_SQL = _alert_query(f"""
, judged AS (
  SELECT f.project_id, f.date, f.overrun_pct, s.overrun_pct AS final, max(f.date) OVER (PARTITION BY f.project_id) AS last
  FROM fact f JOIN snapshot s USING (project_id) JOIN project_plans p USING (project_id)
  WHERE p.end_date > p.start_date AND p.end_date <= (SELECT max(date) FROM valid)
),
levels AS (SELECT CAST(unnest(range(1, 21)) AS DOUBLE) / 100 AS threshold),
crossings AS (
  SELECT threshold, project_id, any_value(final) > threshold AS confirmed,
         date_diff('day', min(date) FILTER (WHERE overrun_pct > threshold), any_value(last)) AS lead
  FROM levels, judged GROUP BY threshold, project_id
)
SELECT threshold, count(project_id) AS projects, count(lead) AS flagged, count(*) FILTER (WHERE confirmed) AS confirmed,
       count(lead) - count(*) FILTER (WHERE confirmed) AS false_alarms,
       {_rnd('count(*) FILTER (WHERE confirmed) / nullif(count(lead), 0)', 4)} AS precision,
       CAST(median(lead) FILTER (WHERE confirmed) AS DOUBLE) AS median_lead_days
FROM levels LEFT JOIN crossings USING (threshold) GROUP BY threshold""")


def _measure_by_region() -> str:
    actual, planned = _money_sum(A), _money_sum(P)
    return _fact_query(f"""
SELECT region, CAST(count(*) AS BIGINT) AS rows, {actual} AS total_actual_spend_usd,
       {planned} AS total_planned_spend_usd, {_rnd(f'{actual} - {planned}', 2)} AS budget_variance_usd,
       {actual} / nullif({planned}, 0) - 1 AS portfolio_burn_rate
FROM fact GROUP BY region""")


def oracle_queries() -> dict[str, str]:
    """Query name to DuckDB SQL over the input-table views."""
    actual_total, planned_total = _money_sum(A), _money_sum(P)
    q = {
        "parse_dates": _fact_query(
            "SELECT t.project_id, t.received_at, t.date AS raw_date, "
            "CASE WHEN regexp_full_match(t.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN CAST(try_strptime(t.date, '%Y-%m-%d') AS DATE) END AS date FROM telemetry t"),
        "drop_invalid_dates": _fact_query(f"SELECT {_cols(RAW_COLS)} FROM parsed WHERE date IS NOT NULL"),
        "normalize_text": (
            f"SELECT project_id, received_at, trim(client, {WS}) AS client, "
            f"upper(trim(region, {WS})) AS region, trim(deployment_status, {WS}) AS deployment_status "
            "FROM telemetry"),
        "calendar_features": _fact_query(
            "SELECT project_id, date, received_at, strftime(date, '%Y-%m') AS month, "
            "CAST(weekofyear(date) AS INTEGER) AS week, dayname(date) AS day_of_week, "
            "isodow(date) >= 6 AS is_weekend FROM valid"),
        "daily_variance": _fact_query(f"SELECT {ROW_ID}, {A}, {P}, daily_spend_variance_usd FROM clean"),
        "impute_group_median": _fact_query(f"SELECT {ROW_ID}, {A}, {H}, {L}, {D} FROM filled"),
        "cap_outliers": _fact_query(f"SELECT {ROW_ID}, {A}, {H} FROM capped"),
        "clean": CLEAN_SQL,
        "sort_project_date": _fact_query(
            f"SELECT {ROW_ID}, {A}, CAST(row_number() OVER (ORDER BY project_id, date, received_at, {A} NULLS FIRST) "
            "AS BIGINT) AS position FROM clean"),
        "cumulative_actual": _fact_query(f"SELECT {ROW_ID}, {A}, cumulative_actual_usd FROM clean_master"),
        "cumulative_planned": _fact_query(f"SELECT {ROW_ID}, {P}, cumulative_planned_usd FROM clean_master"),
        "project_rollup": PROJECT_ROLLUP_SQL,
        "enrich_project_meta": _fact_query(
            f"SELECT {ROW_ID}, project_start_date, project_end_date, total_planned_usd FROM clean_master"),
        "timeline_progress": _fact_query(
            f"SELECT {ROW_ID}, days_elapsed, project_duration_days, pct_timeline_elapsed FROM clean_master"),
        "clean_master": CLEAN_MASTER_SQL,
        "sink_clean_csv": CLEAN_MASTER_SQL,
        "scan_clean_csv": CLEAN_MASTER_SQL,
        "incremental_refresh": CLEAN_MASTER_SQL,
        "scan_raw_csv": RAW_CSV_SQL,
        "validate": _fact_query(
            f"SELECT CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_dates, "
            f"CAST(count(*) FILTER (WHERE project_id IS NULL) AS BIGINT) AS null_projects, "
            f"CAST(count(*) FILTER (WHERE {A} IS NULL) AS BIGINT) AS null_actuals, "
            f"CAST(count(*) FILTER (WHERE {A} < 0) AS BIGINT) AS negative_actuals, "
            f"count(*) FILTER (WHERE date IS NULL OR project_id IS NULL OR {A} IS NULL OR {A} < 0) = 0 AS passed "
            "FROM clean_master"),
        "null_profile": " UNION ALL ".join(
            [f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS null_cells, "
             f"CAST(count(*) AS BIGINT) AS rows, CAST({len(RAW_COLS)} AS INTEGER) AS columns FROM telemetry"
             for c in RAW_COLS]
            + ["SELECT '*', CAST(" + " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in RAW_COLS)
               + f" AS BIGINT), CAST(count(*) AS BIGINT), CAST({len(RAW_COLS)} AS INTEGER) FROM telemetry"]),
        "ingest_stats": (
            "SELECT project_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum("
            + " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in RAW_COLS)
            + ") AS BIGINT) AS missing_cells, CAST(count(*) FILTER (WHERE is_spike_day) AS BIGINT) AS spike_days "
            "FROM telemetry GROUP BY project_id"),
        "dataset_summary": _fact_query(
            f"SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT project_id) AS BIGINT) AS projects, "
            f"min(date) AS first_date, max(date) AS last_date, {planned_total} AS total_planned_usd, "
            f"{actual_total} AS total_actual_usd, list_sort(list_distinct(list(region))) AS regions "
            "FROM clean_master"),
        "distinct_regions": _fact_query(
            "SELECT list_sort(list_distinct(list(region))) AS regions FROM clean_master"),
        "burn_metrics": FACT_SQL,
        "export_fact": FACT_SQL,
        "burn_rate": _fact_query(
            f"SELECT {ROW_ID}, cumulative_actual_usd, cumulative_planned_usd, burn_rate_pct FROM fact"),
        "overrun": _fact_query(f"SELECT {ROW_ID}, burn_rate_pct, overrun_pct FROM fact"),
        "overrun_flags": _fact_query(
            f"SELECT {ROW_ID}, overrun_pct, is_critical_overrun, is_warning_overrun FROM fact"),
        "projected_final_spend": _fact_query(
            f"SELECT {ROW_ID}, cumulative_actual_usd, pct_timeline_elapsed, projected_final_spend_usd FROM fact"),
        "projected_overrun": _fact_query(
            f"SELECT {ROW_ID}, projected_final_spend_usd, total_planned_usd, projected_overrun_usd FROM fact"),
        "health_score": _fact_query(f"SELECT {ROW_ID}, overrun_pct, {D}, health_score FROM fact"),
        "breach_rows": _alert_query(f"SELECT {ROW_ID}, severity, overrun_pct FROM breaches"),
        "first_critical_breach": _alert_query(
            "SELECT project_id, date, " + _cols(BREACH_VALUE_COLS) + " FROM firsts WHERE severity = 'CRITICAL'"),
        "first_warning_breach": _alert_query(
            "SELECT project_id, date, " + _cols(BREACH_VALUE_COLS) + " FROM firsts WHERE severity = 'WARNING'"),
        "alert_records": _alert_query(
            f"SELECT severity AS alert_type, project_id, client, region, date AS alert_date, deployment_status, "
            f"{_rnd('overrun_pct * 100', 2)} AS overrun_pct, "
            f"{_rnd('cumulative_actual_usd - cumulative_planned_usd', 2)} AS overrun_usd, "
            f"{_rnd('projected_overrun_usd', 2)} AS projected_overrun_usd, health_score FROM breaches"),
        "alert_log": ALERT_LOG_SQL,
        "union_alerts": ALERT_LOG_SQL,
        "export_alert_log": ALERT_LOG_SQL,
        "streaming_breach_alerts": ALERT_LOG_SQL,
        "order_alerts": _alert_query(
            "SELECT CAST(row_number() OVER (ORDER BY alert_type, project_id) AS INTEGER) AS alert_rank, "
            "alert_type, project_id, alert_date FROM alert_log"),
        "latest_snapshot": _alert_query(f"SELECT {_cols(FACT_COLS)} FROM snapshot"),
        "summary_columns": _alert_query(f"SELECT {_cols(SUMMARY_KPI_COLS)} FROM snapshot"),
        "display_percentages": _alert_query(
            "SELECT project_id, overrun_pct, pct_timeline_elapsed, overrun_pct_display, pct_timeline_display "
            "FROM summary"),
        "status_flag": _alert_query(
            "SELECT project_id, is_critical_overrun, is_warning_overrun, status_flag FROM summary"),
        "executive_summary": EXECUTIVE_SUMMARY_SQL,
        "export_summary": EXECUTIVE_SUMMARY_SQL,
        "cost_control_refresh": EXECUTIVE_SUMMARY_SQL,
        "rank_by_overrun": _alert_query(
            "SELECT CAST(row_number() OVER (ORDER BY overrun_pct DESC NULLS LAST, project_id) AS INTEGER) "
            "AS rank_position, project_id, overrun_pct FROM summary"),
        "run_counts": _alert_query(
            "SELECT (SELECT CAST(count(DISTINCT project_id) FILTER (WHERE is_critical_overrun) AS BIGINT) FROM fact) "
            "AS critical_projects, "
            "(SELECT CAST(count(DISTINCT project_id) FILTER (WHERE is_warning_overrun) AS BIGINT) FROM fact) "
            "AS warning_projects, (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows, "
            "(SELECT CAST(count(*) AS BIGINT) FROM alert_log) AS alert_rows, "
            "(SELECT CAST(count(*) AS BIGINT) FROM summary) AS summary_rows"),
        "overrun_display_text": _alert_query(
            "SELECT project_id, overrun_pct, CASE WHEN overrun_pct IS NULL THEN NULL ELSE "
            f"regexp_replace(CAST(CAST({_rnd('overrun_pct * 100', 1)} AS DECIMAL(38,1)) AS VARCHAR), '\\.0$', '') "
            "|| '%' END AS overrun_text FROM summary"),
        "total_actual_spend": _fact_query(f"SELECT {actual_total} AS total_actual_spend_usd FROM fact"),
        "total_planned_spend": _fact_query(f"SELECT {planned_total} AS total_planned_spend_usd FROM fact"),
        "portfolio_burn_rate": _fact_query(
            f"SELECT {actual_total} / nullif({planned_total}, 0) - 1 AS portfolio_burn_rate FROM fact"),
        "budget_variance": _fact_query(
            f"SELECT {_rnd(f'{actual_total} - {planned_total}', 2)} AS budget_variance_usd FROM fact"),
        "active_critical_alerts": _alert_query(
            "SELECT CAST(count(*) FILTER (WHERE alert_type = 'CRITICAL') AS BIGINT) AS critical_alerts FROM alert_log"),
        "active_warnings": _alert_query(
            "SELECT CAST(count(*) FILTER (WHERE alert_type = 'WARNING') AS BIGINT) AS warnings FROM alert_log"),
        "avg_health_score": _alert_query(f"SELECT {_exact_mean('health_score')} AS avg_health_score FROM summary"),
        "kpi_cards": KPI_CARDS_SQL,
        "streaming_kpi_cards": KPI_CARDS_SQL,
        "kpi_signals": (
            "WITH cards AS (" + KPI_CARDS_SQL + ") SELECT critical_alerts > 0 AS critical_signal, "
            "warnings > 0 AS warning_signal, budget_variance_usd > 0 AS variance_signal, "
            "avg_health_score > 85 AS health_signal FROM cards"),
        "health_category": _alert_query(
            "SELECT project_id, health_score, CASE WHEN health_score IS NULL THEN NULL "
            "WHEN health_score >= 90 THEN 'Excellent' WHEN health_score >= 75 THEN 'Good' "
            "WHEN health_score >= 60 THEN 'At Risk' ELSE 'Critical' END AS health_category FROM summary"),
        "overrun_band": _alert_query(
            "SELECT project_id, overrun_pct_display, CASE WHEN overrun_pct_display > 10 THEN 'red' "
            "WHEN overrun_pct_display >= 5 THEN 'orange' WHEN overrun_pct_display < 5 THEN 'green' END "
            "AS overrun_band FROM summary"),
        "status_matrix": _alert_query(
            "SELECT project_id, client, overrun_pct_display, health_score, status_flag, pct_timeline_display, "
            "CASE WHEN overrun_pct_display > 10 THEN 'red' WHEN overrun_pct_display >= 5 THEN 'orange' "
            "WHEN overrun_pct_display < 5 THEN 'green' END AS overrun_band FROM summary"),
        "gantt_timeline": _alert_query(
            "SELECT s.project_id, s.client, r.project_start_date, r.project_end_date, s.deployment_status, "
            "s.overrun_pct, s.health_score FROM summary s LEFT JOIN (SELECT project_id, min(date) AS "
            "project_start_date, max(date) AS project_end_date FROM valid GROUP BY project_id) r "
            "USING (project_id)"),
        "daily_burn_series": BURN_SERIES_SQL,
        "planned_daily_baseline": _fact_query(
            f"SELECT CAST(sum({_micro(P)}) AS DOUBLE) / 1e6 / nullif(count({P}), 0) AS baseline_usd FROM fact"),
        "monthly_spend_matrix": _fact_query(
            f"SELECT project_id, month, {planned_total} AS planned_usd, {actual_total} AS actual_usd "
            "FROM fact GROUP BY project_id, month"),
        "fact_summary_join": _alert_query(
            "SELECT f.project_id, f.date, f.received_at, f.actual_daily_spend_usd, s.client AS summary_client, "
            "s.region AS summary_region, s.overrun_pct AS summary_overrun_pct, "
            "s.health_score AS summary_health_score, s.status_flag AS summary_status_flag "
            "FROM fact f LEFT JOIN summary s USING (project_id)"),
        "fact_alert_join": _alert_query(
            "SELECT f.project_id, f.date, f.received_at, f.overrun_pct, a.critical_alert_date, a.warning_alert_date "
            "FROM fact f LEFT JOIN (SELECT project_id, "
            "min(alert_date) FILTER (WHERE alert_type = 'CRITICAL') AS critical_alert_date, "
            "min(alert_date) FILTER (WHERE alert_type = 'WARNING') AS warning_alert_date "
            "FROM alert_log GROUP BY project_id) a USING (project_id)"),
        "project_slice": _fact_query(
            f"SELECT {ROW_ID}, {P}, {A}, overrun_pct, health_score FROM fact "
            "WHERE project_id IN (SELECT project_id FROM watchlists WHERE project_id IS NOT NULL)"),
        "watchlist_portfolio": _alert_query(f"""
SELECT l.watchlist_id, l.watchlist_name, CAST(coalesce(m.projects, 0) AS BIGINT) AS projects,
       {_cents('m.actual')} AS actual_usd, {_cents('m.planned')} AS planned_usd,
       {_cents('m.actual')} / nullif({_cents('m.planned')}, 0) - 1 AS burn_rate,
       CAST(coalesce(m.critical_alerts, 0) AS BIGINT) AS critical_alerts, m.avg_health_score
FROM (SELECT watchlist_id, min(watchlist_name) AS watchlist_name FROM watchlists GROUP BY watchlist_id) l
LEFT JOIN (
  SELECT w.watchlist_id, count(*) AS projects, sum(pm.actual) AS actual, sum(pm.planned) AS planned,
         sum(coalesce(pa.crit, 0)) AS critical_alerts, {_exact_mean('ps.health_score')} AS avg_health_score
  FROM (SELECT DISTINCT watchlist_id, project_id FROM watchlists WHERE project_id IS NOT NULL) w
  JOIN (SELECT project_id, sum({_micro(A)}) AS actual, sum({_micro(P)}) AS planned FROM fact GROUP BY project_id) pm
    USING (project_id)
  LEFT JOIN (SELECT project_id, count(*) FILTER (WHERE alert_type = 'CRITICAL') AS crit FROM alert_log
             GROUP BY project_id) pa USING (project_id)
  LEFT JOIN summary ps USING (project_id)
  GROUP BY w.watchlist_id
) m USING (watchlist_id)"""),
        "portfolio_measures_by_region": _measure_by_region(),
        "client_exposure": _alert_query(
            "SELECT client, CAST(count(*) AS BIGINT) AS projects, "
            "CAST(count(*) FILTER (WHERE status_flag = '🔴 CRITICAL') AS BIGINT) AS critical_projects, "
            "CAST(count(*) FILTER (WHERE status_flag = '🟡 WARNING') AS BIGINT) AS warning_projects, "
            f"{_money_sum('cumulative_actual_usd')} AS cumulative_actual_usd, "
            f"{_money_sum('cumulative_planned_usd')} AS cumulative_planned_usd, "
            f"{_exact_mean('health_score')} AS avg_health_score FROM summary GROUP BY client"),
        "plan_adherence": _fact_query(
            "SELECT p.project_id, p.start_date, p.end_date, r.project_start_date, r.project_end_date, "
            "CAST(date_diff('day', p.start_date, r.project_start_date) AS INTEGER) AS start_delta_days, "
            "CAST(date_diff('day', p.end_date, r.project_end_date) + 1 AS INTEGER) AS end_delta_days "
            "FROM project_plans p JOIN (SELECT project_id, min(date) AS project_start_date, "
            "max(date) AS project_end_date FROM valid GROUP BY project_id) r USING (project_id)"),
    }
    per_project = ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS n_{i}, count({c}) AS v_{i}" for i, c in enumerate((A, H, L, D)))
    q["cleaning_audit"] = _fact_query(f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM telemetry) AS rows_in,
       (SELECT CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) FROM parsed) AS invalid_dates_dropped,
       (SELECT CAST(count(*) AS BIGINT) FROM valid) AS rows_out,
       {", ".join(f"CAST(sum(CASE WHEN v_{i} > 0 THEN n_{i} ELSE 0 END) AS BIGINT) AS filled_{n}"
                  for i, n in enumerate(("actual", "hw_actual", "labor_hours", "delay")))},
       (SELECT CAST(count(*) FILTER (WHERE abs({A} - _ma) > 3 * _sa) AS BIGINT) FROM spread) AS capped_actual,
       (SELECT CAST(count(*) FILTER (WHERE abs({H} - _mh) > 3 * _sh) AS BIGINT) FROM spread) AS capped_hw_actual,
       CAST(coalesce(sum({" + ".join(f"CASE WHEN v_{i} = 0 THEN n_{i} ELSE 0 END" for i in range(4))}), 0)
            AS BIGINT) AS nulls_left
FROM (SELECT project_id, {per_project} FROM valid GROUP BY project_id) p""")
    q["latest_telemetry_upsert"] = _fact_query(
        f"SELECT {_cols(RAW_COLS)} FROM (SELECT *, row_number() OVER (PARTITION BY project_id, date ORDER BY "
        "received_at DESC, " + ", ".join(f"_tb{i} DESC NULLS LAST" for i in range(len(TIE_BREAK_COLS)))
        + ") AS _pick FROM parsed WHERE date IS NOT NULL) WHERE _pick = 1")
    star_counts = _alert_query("""
SELECT 'fact' AS table_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE is_critical_overrun) AS BIGINT) AS critical,
       CAST(count(*) FILTER (WHERE is_warning_overrun) AS BIGINT) AS warning FROM fact
UNION ALL
SELECT 'alert_log', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE alert_type = 'CRITICAL') AS BIGINT),
       CAST(count(*) FILTER (WHERE alert_type = 'WARNING') AS BIGINT) FROM alert_log
UNION ALL
SELECT 'summary', CAST(count(*) AS BIGINT), CAST(count(*) FILTER (WHERE status_flag = '🔴 CRITICAL') AS BIGINT),
       CAST(count(*) FILTER (WHERE status_flag = '🟡 WARNING') AS BIGINT) FROM summary""")
    q["publish_star_schema"] = star_counts
    q["load_star_schema"] = _alert_query(f"""
SELECT 'fact' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST({len(FACT_COLS)} AS INTEGER) AS columns FROM fact
UNION ALL SELECT 'alert_log', CAST(count(*) AS BIGINT), CAST(10 AS INTEGER) FROM alert_log
UNION ALL SELECT 'summary', CAST(count(*) AS BIGINT), CAST(18 AS INTEGER) FROM summary""")
    cum_a, cum_p = _money_sum("cumulative_actual_usd"), _money_sum("cumulative_planned_usd")
    q["region_stage_matrix"] = _alert_query(
        "SELECT region, deployment_status, CAST(count(*) AS BIGINT) AS projects, "
        "CAST(count(*) FILTER (WHERE status_flag = '🔴 CRITICAL') AS BIGINT) AS critical_projects, "
        "CAST(count(*) FILTER (WHERE status_flag = '🟡 WARNING') AS BIGINT) AS warning_projects, "
        f"{cum_a} AS cumulative_actual_usd, {cum_p} AS cumulative_planned_usd, "
        f"{cum_a} / nullif({cum_p}, 0) - 1 AS overrun, {_exact_mean('health_score')} AS avg_health_score "
        "FROM summary GROUP BY region, deployment_status")
    q["stale_projects"] = (
        "SELECT project_id, max(received_at) AS last_received_at, "
        "CAST(date_diff('day', CAST(max(received_at) AS DATE), "
        "(SELECT CAST(max(received_at) AS DATE) FROM telemetry)) AS INTEGER) AS days_since_last, "
        "date_diff('day', CAST(max(received_at) AS DATE), (SELECT CAST(max(received_at) AS DATE) FROM telemetry)) > 7 "
        "AS is_stale FROM telemetry GROUP BY project_id")
    q["stage_spend"] = _fact_query(
        f"SELECT project_id, deployment_status, CAST(count(*) AS BIGINT) AS days, min(date) AS first_date, "
        f"max(date) AS last_date, {planned_total} AS planned_usd, {actual_total} AS actual_usd, "
        f"{actual_total} / nullif({planned_total}, 0) - 1 AS stage_burn_rate "
        "FROM fact GROUP BY project_id, deployment_status")
    day = ("CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
           "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END")
    lag = f"date_diff('day', {day}, CAST(received_at AS DATE))"
    q["arrival_latency"] = (
        f"SELECT project_id, CAST(count(*) AS BIGINT) AS rows, CAST(count({day}) AS BIGINT) AS dated_rows, "
        f"CAST(count(*) FILTER (WHERE {lag} > 2) AS BIGINT) AS late_rows, "
        f"CAST(max({lag}) AS INTEGER) AS max_lag_days, "
        f"CAST(count(*) FILTER (WHERE {lag} > 2) AS DOUBLE) / nullif(count({day}), 0) AS late_share "
        "FROM telemetry GROUP BY project_id")
    q["plan_calendar"] = (
        "SELECT project_id, CAST(start_date + CAST(day_offset AS INTEGER) AS DATE) AS date, "
        "CAST(day_offset AS INTEGER) AS day_offset, CAST(day_offset AS DOUBLE) / span AS progress, "
        "CAST(day_offset + 1 AS DOUBLE) * planned_daily_budget AS planned_running_budget FROM ("
        "SELECT project_id, start_date, planned_daily_budget, date_diff('day', start_date, end_date) AS span, "
        "unnest(range(0, date_diff('day', start_date, end_date))) AS day_offset FROM project_plans "
        "WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date > start_date)")
    q["weekly_health_trend"] = _alert_query(
        f"SELECT project_id, CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS days, "
        f"{actual_total} AS actual_usd, {planned_total} AS planned_usd, "
        "arg_max(overrun_pct, (date, received_at, _row_seq)) FILTER (WHERE overrun_pct IS NOT NULL) AS overrun_pct, "
        "arg_max(health_score, (date, received_at, _row_seq)) FILTER (WHERE health_score IS NOT NULL) AS health_score "
        "FROM fact GROUP BY project_id, CAST(date_trunc('week', date) AS DATE)")
    q["plan_vs_actual_daily"] = _fact_query(
        "SELECT c.project_id, c.date, c.day_offset, c.planned_running_budget, d.day_actual_usd, "
        "d.cumulative_actual_usd, "
        f"{_rnd('d.cumulative_actual_usd - c.planned_running_budget', 2)} AS budget_gap_usd "
        "FROM (" + q["plan_calendar"] + ") c LEFT JOIN (SELECT project_id, date, "
        f"{actual_total} AS day_actual_usd, "
        "arg_max(cumulative_actual_usd, (date, received_at, _row_seq)) FILTER (WHERE cumulative_actual_usd "
        "IS NOT NULL) AS cumulative_actual_usd FROM fact GROUP BY project_id, date) d "
        "USING (project_id, date)")
    q["lifecycle_stage"] = (
        "WITH cal AS (" + q["plan_calendar"] + ") SELECT c.project_id, c.date, c.progress, "
        "coalesce((SELECT arg_max(s.stage, s.min_progress) FROM lifecycle_stages s "
        "WHERE s.min_progress <= c.progress), 'Planning') AS stage FROM cal c")
    q["stage_slippage"] = f"""
WITH planned AS (
  SELECT project_id, stage, min(date) AS first, count(*) AS days FROM ({q["lifecycle_stage"]}) GROUP BY ALL
),
reported AS (
  SELECT project_id, trim(deployment_status, {WS}) AS stage, min(date) AS first, count(DISTINCT date) AS days
  FROM ({q["drop_invalid_dates"]}) GROUP BY ALL
)
SELECT project_id, stage, CAST(s.stage_order AS INTEGER) AS stage_order, p.first AS planned_start, r.first AS reported_start,
       CAST(date_diff('day', p.first, r.first) AS INTEGER) AS slip_days,
       coalesce(p.days, 0) AS planned_days, coalesce(r.days, 0) AS reported_days
FROM planned p FULL JOIN reported r USING (project_id, stage) JOIN lifecycle_stages s USING (stage)
WHERE project_id IN (SELECT project_id FROM planned) AND project_id IN (SELECT project_id FROM reported WHERE project_id IS NOT NULL)"""
    q |= {
        "month_close_adjustments": MONTH_CLOSE_SQL,
        "double_counted_spend": DOUBLE_COUNTED_SQL,
        "supplier_lead_times": SUPPLIER_LEAD_TIMES_SQL,
        "funding_outlook": FUNDING_OUTLOOK_SQL,
        "alert_backtest": ALERT_BACKTEST_SQL,
    }
    return q
