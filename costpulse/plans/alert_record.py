"""Reporting each piece of alert news once.

The alerts of every report are kept in a folder of their own under the record, so the
next report can say what changed since: alerts that are new, that moved to another day,
or that late rows withdrew.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.operators.alerts import alert_messages, empty_alert_log
from costpulse.sources import schemas

ALERT_KEY = ["alert_type", "project_id"]


def compare_alerts(before: DataFrame, now: DataFrame) -> DataFrame:
    """One row per alert that only one of two alert logs has, or that changed its day.

    ``change`` is ``new``, ``withdrawn`` or ``moved``; ``message`` is the present alert's. Alerts
    with the same day in both logs are left out, even if their amounts changed.
    """
    old = before.select(*ALERT_KEY, F.col("alert_date").alias("previous_alert_date"), F.lit(True).alias("_had"))
    messages = alert_messages(now).select(*ALERT_KEY, "message")
    new = now.select(*ALERT_KEY, "alert_date", F.lit(True).alias("_has")).join(messages, ALERT_KEY, "left")
    change = (
        F.when(F.col("_had").isNull(), "new")
        .when(F.col("_has").isNull(), "withdrawn")
        .when(F.col("alert_date") != F.col("previous_alert_date"), "moved")
    )
    compared = old.join(new, ALERT_KEY, "full").withColumn("change", change)
    return compared.where(F.col("change").isNotNull()).select(
        *ALERT_KEY, "change", "previous_alert_date", "alert_date", "message")


def _report_folder(record: str, number: int) -> str:
    return os.path.join(record, f"report={number}")


def last_report(spark: SparkSession, record: str) -> int:
    """Number of the last complete report in the record; 0 before the first."""
    try:
        numbers = spark.read.parquet(record).agg(F.max("report")).first()[0]
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return 0
        raise
    return int(numbers or 0)


def report_changes(alerts: DataFrame, record: str) -> DataFrame:
    """Record ``alerts`` as reported and return what changed since the report before.

    The first report finds everything new. A report without alerts is recorded by one row
    without a project, so the report after it knows that nothing was left.
    """
    spark = alerts.sparkSession
    number = last_report(spark, record)
    columns = schemas.ALERT_LOG.fieldNames()
    marker = spark.createDataFrame([tuple([None] * len(columns))], schemas.ALERT_LOG)
    alerts.select(*columns).unionByName(marker).write.mode("overwrite").parquet(_report_folder(record, number + 1))

    def reported(n: int) -> DataFrame:
        if not n:
            return empty_alert_log(spark)
        return spark.read.schema(schemas.ALERT_LOG).parquet(_report_folder(record, n)).where("alert_type IS NOT NULL")

    return compare_alerts(reported(number), reported(number + 1))
