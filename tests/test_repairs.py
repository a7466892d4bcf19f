"""Expected values worked out by hand for cases that tidy tables lack."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costpulse.operators import cleaning, quality
from costpulse.plans import incremental, pipeline
from costpulse.sources import csv_io, schemas

DAY = dt.date(2024, 1, 1)


def telemetry(spark, rows):
    """Raw rows from (project, day number, actual spend); plan 10 a day, other values fixed."""
    full = [
        ((DAY + dt.timedelta(days=n)).isoformat(), p, "C", "EMEA", 5, "UAT", 10.0, x, 1.0, 1.0, 1.0, 0.0, None, None, False,
         dt.datetime(2024, 6, 1, 0, 0, n))
        for p, n, x in rows
    ]
    return spark.createDataFrame(full, schemas.RAW_TELEMETRY)


def test_date_with_line_break_is_dropped(spark):
    rows = spark.createDataFrame([("2024-01-05",), ("2024-01-05\n",)], "date string")
    assert cleaning.drop_invalid_dates(rows).count() == 1


def test_constant_spend_has_no_outlier(spark):
    raw = telemetry(spark, [("P", n, 33.1) for n in range(30)])
    for limit in (None, 5):
        found = quality.cleaning_audit(raw, hot_project_rows=limit).first().asDict()
        assert all(v == 0 for k, v in found.items() if "capped" in k)


def test_rows_without_a_project_reach_validation_beside_a_large_one(spark):
    raw = telemetry(spark, [("P", n, 10.0) for n in range(8)] + [(None, 1, 10.0)])
    clean = pipeline.clean_master(raw, hot_project_rows=5)
    assert clean.count() == 9
    with pytest.raises(quality.ValidationError):
        quality.validate(clean)


def test_csv_tells_blank_from_null_and_keeps_small_numbers(spark, scratch_dir):
    rows = [("", 0.0012345678901234567), (None, 1e-20), ("a", 1234567890.25)]
    schema = T.StructType([T.StructField("x", T.StringType()), T.StructField("y", T.DoubleType())])
    path = os.path.join(scratch_dir, "t")
    csv_io.write_csv(spark.createDataFrame(rows, schema), path)
    assert sorted(map(tuple, csv_io.read_csv(spark, path, schema).collect()), key=str) == sorted(rows, key=str)


def test_csv_files_with_other_header_order_raise(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    for columns in ("x", "y"), ("y", "x"):
        spark.createDataFrame([("1", "2")], list(columns)).write.mode("append").option("header", "true").csv(path)
    schema = spark.createDataFrame([], "x string, y string").schema
    with pytest.raises(Exception, match="header"):
        csv_io.read_csv(spark, path, schema).collect()


def test_rerunning_loads_keeps_later_ones_and_replaces_corrected_ones(spark, scratch_dir):
    table = os.path.join(scratch_dir, "clean")
    refresh = lambda load, rows: incremental.refresh_clean_table(spark, scratch_dir, telemetry(spark, rows), load, table)
    refresh(1, [("P", 0, 10.0)])
    refresh(2, [("P", 1, 12.0), ("Q", 1, 5.0)])
    assert refresh(1, [("P", 0, 10.0)]).count() == 3
    with pytest.raises(quality.ValidationError):
        refresh(3, [("P", 2, -4.0)])
    assert refresh(3, [("P", 2, 4.0)]).agg(F.sum("actual_daily_spend_usd")).first()[0] == 31.0


def test_thresholds_reach_the_fact(spark):
    clean = pipeline.clean_master(telemetry(spark, [("P", n, 10.3) for n in range(3)]))
    assert pipeline.daily_fact(clean).where("is_warning_overrun").count() == 0
    assert pipeline.daily_fact(clean, critical=0.05, warning=0.02).where("is_warning_overrun").count() == 3
