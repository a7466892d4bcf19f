"""A stored table of current telemetry, one row per project and day, merged load by load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costpulse.operators.upsert import latest_telemetry, merge_latest
from costpulse.plans.incremental import read_stored, replace_partitions
from costpulse.sources.schemas import RAW_TELEMETRY

MONTH_COLUMN = "day_month"
CURRENT = T.StructType([T.StructField("date", T.DateType()) if f.name == "date" else f for f in RAW_TELEMETRY.fields])
STORED = T.StructType([*CURRENT.fields, T.StructField(MONTH_COLUMN, T.IntegerType())])


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The merged rows; empty before the first merge."""
    return read_stored(spark, table, STORED).select(*CURRENT.fieldNames())


def merge_into_table(spark: SparkSession, table: str, raw: DataFrame) -> DataFrame:
    """Merge raw telemetry into the table at ``table`` and return the whole table.

    A row replaces the stored one of its project and day if it arrived later, so loads
    may come in any order and more than once. Rows without a real date are left out. The
    table is partitioned by the month of the day: a load reads and writes only the
    months that it has rows for, and those are all that reach the Spark driver.
    """
    month = (F.year("date") * F.lit(100) + F.month("date")).cast("int")
    arrivals = latest_telemetry(raw)
    days = arrivals.select("date").distinct()
    months = [r[0] for r in days.select(month).distinct().collect()]
    if months:
        stored = read_stored(spark, table, STORED).filter(F.col(MONTH_COLUMN).isin(months))
        merged = merge_latest(stored.select(*CURRENT.fieldNames()), arrivals)
        replace_partitions(merged.withColumn(MONTH_COLUMN, month), table, MONTH_COLUMN)
    return read_current(spark, table)
