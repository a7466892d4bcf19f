"""Looking ahead from plans and finished projects: funding, slipping stages, alert quality, forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from costpulse.functions.dates import month_text
from costpulse.functions.numeric import micro_to_cents, rnd, to_micro
from costpulse.functions.text import strip_ws
from costpulse.operators.alerts import last_non_null
from costpulse.operators.cleaning import text_columns
from costpulse.operators.planning import lifecycle_stage, plan_calendar
from costpulse.operators.windows import pick_order

THRESHOLDS = tuple(i / 100 for i in range(1, 21))
#: Below this many finished projects a forecast is the project's own early overrun.
MIN_FINISHED = 10


def last_valid_day(valid_rows: DataFrame) -> str | None:
    """The latest reported day, as text: one value."""
    return valid_rows.agg(F.max("date").cast("string")).first()[0]


def finished_plans(plans: DataFrame, last_day: str | None) -> DataFrame:
    """Plans with a real span that ended by ``last_day``."""
    return plans.where((F.col("end_date") > F.col("start_date")) & (F.col("end_date") <= F.lit(last_day).cast("date")))


def funding_outlook(plans: DataFrame, snapshot: DataFrame, last_day: str | None) -> DataFrame:
    """Budget of the planned days after ``last_day`` by month and region, at plan and at present burn rates.

    Days are counted per project and month before anything is joined. A project without a
    known burn rate is expected to keep to its plan.
    """
    ahead = plan_calendar(plans).where(F.col("date") > F.lit(last_day).cast("date"))
    days = ahead.groupBy("project_id", month_text("date").alias("month")).agg(F.count(F.lit(1)).alias("_days"))
    region = text_columns(["region"])["region"].alias("region")
    priced = days.join(plans.select("project_id", region, "planned_daily_budget"), "project_id").join(
        snapshot.select("project_id", "burn_rate_pct"), "project_id", "left")
    planned = F.col("planned_daily_budget") * F.col("_days")
    return priced.groupBy("month", "region").agg(
        F.count_distinct("project_id").alias("projects"),
        micro_to_cents(F.sum(to_micro(planned))).alias("planned_usd"),
        micro_to_cents(F.sum(to_micro(planned * F.coalesce("burn_rate_pct", F.lit(1.0))))).alias("expected_usd"),
    )


def stage_slippage(plans: DataFrame, stages: DataFrame, valid_rows: DataFrame) -> DataFrame:
    """When each project was due to enter each stage, and when its sites first reported it."""
    planned = lifecycle_stage(plan_calendar(plans), stages).groupBy("project_id", "stage").agg(
        F.min("date").alias("planned_start"), F.count(F.lit(1)).alias("planned_days"))
    days = valid_rows.select("project_id", strip_ws("deployment_status").alias("stage"), "date").distinct()
    reported = days.groupBy("project_id", "stage").agg(
        F.min("date").alias("reported_start"), F.count(F.lit(1)).alias("reported_days"))
    both = planned.join(reported, ["project_id", "stage"], "full").join(
        stages.select("stage", F.col("stage_order").cast("int").alias("stage_order")), "stage")
    known = both.join(planned.select("project_id").distinct(), "project_id", "left_semi").join(
        days.select("project_id").distinct(), "project_id", "left_semi")
    return known.select(
        "project_id", "stage", "stage_order", "planned_start", "reported_start",
        F.datediff("reported_start", "planned_start").alias("slip_days"),
        F.coalesce("planned_days", F.lit(0)).alias("planned_days"),
        F.coalesce("reported_days", F.lit(0)).alias("reported_days"),
    )


def supplier_lead_times(clean_rows: DataFrame) -> DataFrame:
    """Shipping delay by region, stage and month, with the change from the calendar month before."""
    place = ["region", "deployment_status"]
    delay = F.col("shipping_delay_days")
    months = clean_rows.groupBy(*place, "month").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(delay > 0).alias("delayed_reports"),
        rnd(F.avg(delay), 4).alias("avg_delay_days"),
        F.max(delay).alias("max_delay_days"),
    )
    earlier = Window.partitionBy(*place).orderBy("month")
    month_before = month_text(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), -1))
    before = F.when(F.lag("month").over(earlier) == month_before, F.lag("avg_delay_days").over(earlier))
    return months.withColumn("avg_delay_change", rnd(F.col("avg_delay_days") - before, 4))


def alert_backtest(fact: DataFrame, finished: DataFrame, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """How many alerts each threshold would have raised, how many proved right, and how early.

    One aggregate over the fact finds for every project the first day above each threshold;
    no threshold needs a pass of its own.
    """
    spark = fact.sparkSession
    order = pick_order(fact.columns)
    first_days = [F.min(F.when(F.col("overrun_pct") > t, F.col("date"))).alias(f"_first{i}") for i, t in enumerate(thresholds)]
    projects = fact.join(finished.select("project_id"), "project_id", "left_semi").groupBy("project_id").agg(
        F.max("date").alias("_last"), last_non_null("overrun_pct", order).alias("_final"), *first_days)
    crossed = F.array(*[F.struct(F.lit(float(t)).alias("threshold"), F.col(f"_first{i}").alias("first")) for i, t in enumerate(thresholds)])
    each = projects.select("_last", "_final", F.inline(crossed))
    confirmed = F.col("_final") > F.col("threshold")
    judged = each.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("projects"),
        F.count("first").alias("flagged"),
        F.count_if(confirmed).alias("confirmed"),
        F.median(F.when(confirmed, F.datediff("_last", "first"))).alias("median_lead_days"),
    )
    rows = spark.createDataFrame([(float(t),) for t in thresholds], "threshold double").join(judged, "threshold", "left")
    rows = rows.fillna(0, ["projects", "flagged", "confirmed"])
    return rows.select(
        "threshold", "projects", "flagged", "confirmed",
        (F.col("flagged") - F.col("confirmed")).alias("false_alarms"),
        rnd(F.try_divide(F.col("confirmed").cast("double"), F.col("flagged").cast("double")), 4).alias("precision"),
        "median_lead_days",
    )


def forecast_cuts(plans: DataFrame, progress: float = 0.10) -> DataFrame:
    """The first planned day of each project on which ``progress`` of its plan has passed."""
    return plan_calendar(plans).where(F.col("progress") >= progress).groupBy("project_id").agg(F.min("date").alias("cut"))


def overrun_forecast(early: DataFrame, final: DataFrame, finished: DataFrame) -> DataFrame:
    """Predict final overruns from early ones by a line through all other finished projects.

    ``early`` and ``final`` are summary rows from before each project's cut and from all rows. The
    line comes from five sums over the finished projects; a project's own part is taken out before
    its prediction, so none is judged by a line that it helped to draw.
    """
    ended = finished.select("project_id", F.lit(True).alias("_ended")).distinct()
    rows = early.where(F.col("overrun_pct").isNotNull()).select("project_id", F.col("overrun_pct").alias("early_overrun_pct"))
    rows = rows.join(final.select("project_id", F.col("overrun_pct").alias("_final")), "project_id", "left")
    rows = rows.join(ended, "project_id", "left").withColumn("final_overrun_pct", F.when(F.col("_ended"), F.col("_final")))
    x, y = F.col("early_overrun_pct"), F.col("final_overrun_pct")
    known = y.isNotNull()
    parts = {"n": F.lit(1.0), "x": x, "y": y, "xx": x * x, "xy": x * y}
    found = rows.where(known).agg(*[F.sum(v).alias(k) for k, v in parts.items()]).first()
    if not found["n"] or found["n"] < MIN_FINISHED:
        predicted = x
    else:
        n, sx, sy, sxx, sxy = (F.lit(found[k]) - F.when(known, v).otherwise(0.0) for k, v in parts.items())
        spread = sxx - sx * sx / n
        slope = F.when(spread > 1e-12, (sxy - sx * sy / n) / spread).otherwise(0.0)
        predicted = sy / n + slope * (x - sx / n)
    return rows.select("project_id", "early_overrun_pct", "final_overrun_pct", predicted.alias("predicted_overrun_pct"))
