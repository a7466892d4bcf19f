from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from costpulse.functions.dates import parse_iso_day
from costpulse.functions.numeric import clip, money_sum, rnd
from costpulse.functions.text import strip_ws


def test_rnd_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,), (-0.004,), (None,)], "x double")
    got = [r[0] for r in df.select(rnd("x", 2)).collect()]
    assert got == [0.12, 1.01, 2.68, -0.0, None]
    assert str(df.select(rnd(F.lit(-0.0001), 2)).first()[0]) == "0.0"


def test_money_sum_does_not_depend_on_order_or_partitions(spark):
    values = [(0.005,), (0.01,), (1234.125,), (None,), (0.1,), (0.2,)] * 50
    a = spark.createDataFrame(values, "x double").repartition(7).agg(money_sum("x")).first()[0]
    b = spark.createDataFrame(list(reversed(values)), "x double").coalesce(1).agg(money_sum("x")).first()[0]
    assert a == b == round(sum(v[0] for v in values if v[0] is not None), 2)
    empty = spark.createDataFrame([(None,)], "x double").agg(money_sum("x")).first()[0]
    assert empty is None


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(-5.0,), (50.0,), (500.0,), (None,)], "x double")
    assert [r[0] for r in df.select(clip("x", 0.0, 60.0)).collect()] == [0.0, 50.0, 60.0, None]


def test_strip_removes_unicode_white_space_only_at_the_ends(spark):
    texts = ["\t north america \n", "　EMEA ", "  LATAM ", "A  B", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert [r[0] for r in df.select(strip_ws("s")).collect()] == [
        "north america", "EMEA", "LATAM", "A  B", "", None]


def test_parse_accepts_only_real_iso_days(spark):
    texts = ["2024-02-29", "2024-02-30", "2024-3-5", "2024/03/05", "18-03-2023", "2024-03-05T08:30:00",
             " 2024-03-05", "", "N/A", None, "2023-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_day("s")).collect()]
    assert got == [dt.date(2024, 2, 29)] + [None] * 10
