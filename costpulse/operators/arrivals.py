"""What late, repeated and unusable telemetry rows do to the books."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.functions.dates import month_text, parse_iso_day
from costpulse.functions.numeric import micro_to_cents, money_sum, nan_to_null, rnd, to_micro
from costpulse.functions.text import strip_ws
from costpulse.operators.cleaning import clean, drop_invalid_dates
from costpulse.sources.schemas import RAW_TELEMETRY

SPEND = "actual_daily_spend_usd"
TIME_OF_DAY = r"(?:[T ]\d{2}:\d{2}(?::\d{2})?)?"
YEAR_FIRST = rf"^(\d{{4}})([-/])(\d{{1,2}})\2(\d{{1,2}}){TIME_OF_DAY}$"
DAY_FIRST = rf"^(\d{{1,2}})([-/])(\d{{1,2}})\2(\d{{4}}){TIME_OF_DAY}$"


def proposed_day(text: str) -> Column:
    """The day that a malformed date text means: year or day first, with ``-`` or ``/``; else NULL."""
    stripped = strip_ws(text)

    def part(pattern: str, group: int, width: int) -> Column:
        return F.lpad(F.regexp_extract(stripped, pattern, group), width, "0")

    def day(pattern: str, year: int, of_month: int) -> Column:
        iso = F.concat_ws("-", part(pattern, year, 4), part(pattern, 3, 2), part(pattern, of_month, 2))
        return F.when(stripped.rlike(pattern), iso)

    return F.coalesce(day(YEAR_FIRST, 1, 4), day(DAY_FIRST, 4, 1))


def quarantined(raw: DataFrame) -> DataFrame:
    """Rows that the clean table cannot take, with the first ``reason`` that applies.

    Rows without a real date are judged as sent, the others after gaps are filled and
    outliers capped: what is left without a project or spend, or with negative spend.
    """
    sent = raw.withColumns({"raw_date": F.col("date"), "_sent": F.col(SPEND)})
    out = ["project_id", "received_at", "raw_date", F.col("_sent").alias(SPEND), "reason"]
    undated = sent.where(parse_iso_day("date").isNull()).withColumn("reason", F.lit("date"))
    undated = undated.select(*out, proposed_day("raw_date").alias("_meant"))
    reason = (
        F.when(F.col("project_id").isNull(), "project")
        .when(F.col(SPEND).isNull(), "no spend")
        .when(F.col(SPEND) < 0, "negative spend")
    )
    dated = clean(sent).withColumn("reason", reason).where("reason IS NOT NULL").select(*out, F.lit(None).cast("string").alias("_meant"))
    return undated.unionByName(dated).withColumn("proposed_date", parse_iso_day("_meant")).drop("_meant")


def run_quarantine(raw: DataFrame, out_path: str) -> DataFrame:
    """Write the rejected rows to a table of their own and return it."""
    rejected = quarantined(raw)
    rejected.write.mode("overwrite").parquet(out_path)
    return raw.sparkSession.read.schema(rejected.schema).parquet(out_path)


def month_close_adjustments(raw: DataFrame, close_days: int = 5) -> DataFrame:
    """Each project's monthly spend as booked when the month closed, and as known today.

    A month closes ``close_days`` days after the first day of the next one. A day's spend is
    that of its latest row. ``late_days`` came in after the close, ``restated_days`` changed after it.
    """
    close = F.date_add(F.add_months(F.trunc("date", "month"), 1), close_days).cast("timestamp_ntz")
    known = drop_invalid_dates(raw).withColumn("_usd", nan_to_null(SPEND)).where(F.col("_usd").isNotNull())
    latest = F.struct("received_at", "_usd")
    days = known.groupBy("project_id", "date").agg(
        F.max(latest)["_usd"].alias("_now"),
        F.max(F.when(F.col("received_at") < close, latest))["_usd"].alias("_then"),
    )
    late = F.col("_then").isNull()
    months = days.groupBy("project_id", month_text("date").alias("month")).agg(
        F.coalesce(money_sum("_then"), F.lit(0.0)).alias("booked_usd"),
        money_sum("_now").alias("current_usd"),
        F.count_if(late).alias("late_days"),
        F.count_if(~late & (F.col("_now") != F.col("_then"))).alias("restated_days"),
    )
    adjustment = rnd(F.col("current_usd") - F.col("booked_usd"), 2).alias("adjustment_usd")
    return months.select("project_id", "month", "booked_usd", "current_usd", adjustment, "late_days", "restated_days")


def double_counted_spend(raw: DataFrame) -> DataFrame:
    """Days reported more than once, and how much they add to a plain sum of spend.

    Exact copies, rows sent again later and restated rows are told apart by folding rows in
    three steps: all columns, all but the arrival, and the day. Each step is a partial aggregate.
    """
    columns = RAW_TELEMETRY.fieldNames()
    content = [c for c in columns if c != "received_at"]
    spend = nan_to_null(SPEND)
    sent = drop_invalid_dates(raw).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))
    contents = sent.groupBy(*content).agg(
        F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_sent"), F.max("received_at").alias("_last"))
    days = contents.groupBy("project_id", "date").agg(
        F.sum("_rows").alias("rows"),
        F.sum("_sent").alias("_sent"),
        F.count(F.lit(1)).alias("_contents"),
        micro_to_cents(F.sum(F.col("_rows") * to_micro(spend))).alias("counted_usd"),
        rnd(F.max(F.when(spend.isNotNull(), F.struct("_last", spend.alias("_usd"))))["_usd"], 2).alias("latest_usd"),
    )
    return days.where("rows > 1").select(
        "project_id", "date", "rows",
        (F.col("rows") - F.col("_sent")).alias("copies"),
        (F.col("_sent") - F.col("_contents")).alias("resent"),
        (F.col("_contents") - 1).alias("restated"),
        "counted_usd", "latest_usd",
        rnd(F.col("counted_usd") - F.col("latest_usd"), 2).alias("excess_usd"),
    )
