"""CSV sources and sinks: round trips, missing paths, validation before writing."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from costpulse.operators import quality
from costpulse.plans import pipeline
from costpulse.sources import csv_io, schemas
from fixtures import frame, hand_rows, row

# Made-up client names that stress CSV quoting: commas, quotes, tabs, line breaks, emoji.
TRICKY_CLIENTS = ['Acme, Inc. - "North" Site', "Tab\tCo - Line\nBreak", "Émoji 🚀 Robotics", "  padded  "]


def test_raw_csv_round_trip_keeps_text_and_values(spark, scratch_dir):
    rows = [row(f"X{i}", "2024-06-0" + str(i + 1), 1.5, 1234567.89, 0.0, client=c)
            for i, c in enumerate(TRICKY_CLIENTS)]
    rows.append(row("X9", "", 1.0, None, None, client=None))  # empty date text reads as NULL
    df = frame(spark, rows)
    path = os.path.join(scratch_dir, "raw")
    csv_io.write_csv(df.coalesce(1), path)
    back = csv_io.read_raw_csv(spark, path)
    assert back.schema == schemas.RAW_TELEMETRY
    expected = df.selectExpr(*[f"nullif({c}, '') AS {c}" if c in ("date", "client") else c for c in df.columns])
    assert back.exceptAll(expected).count() == 0 and expected.exceptAll(back).count() == 0


def test_columns_bind_by_header_name(spark, scratch_dir):
    df = frame(spark, [row("Y", "2024-06-01", 2.0, 3.0, 1.0)])
    path = os.path.join(scratch_dir, "reordered")
    csv_io.write_csv(df.select(*reversed(df.columns)), path)
    assert csv_io.read_raw_csv(spark, path).first()["actual_daily_spend_usd"] == 3.0


def test_missing_path_raises(spark, scratch_dir):
    with pytest.raises(AnalysisException):
        csv_io.read_raw_csv(spark, os.path.join(scratch_dir, "nothing-here")).collect()


def test_money_is_written_without_exponent(spark, scratch_dir):
    df = spark.createDataFrame([(12345678.9, 0.0001)], "a double, b double")
    path = os.path.join(scratch_dir, "plain")
    csv_io.write_csv(df.coalesce(1), path)
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "12345678.9" in text and "E" not in text.split("\n", 1)[1]


def test_numbers_of_every_size_are_written_as_short_plain_text(spark):
    texts = {-0.0: "0", 5.0: "5", -100.0: "-100", 9999999.0: "9999999", 1e7: "10000000", 12345678.25: "12345678.25",
             -1.5: "-1.5", 0.001: "0.001", 0.00025: "0.00025", 1e-20: "1.0E-20", float("nan"): "NaN", None: None}
    df = spark.createDataFrame([(x,) for x in texts], "x double")
    assert [r[0] for r in df.select(csv_io.plain_number("x")).collect()] == [texts[x] for x in texts]


def test_clean_master_job_writes_and_reads_back(spark, scratch_dir):
    raw = frame(spark, hand_rows())
    out = os.path.join(scratch_dir, "clean")
    written = pipeline.run_clean_master(spark, raw, out)
    assert written.exceptAll(pipeline.clean_master(raw)).count() == 0
    assert written.count() == pipeline.clean_master(raw).count()


def test_failed_validation_writes_nothing_and_keeps_old_content(spark, scratch_dir):
    out = os.path.join(scratch_dir, "clean")
    good = frame(spark, hand_rows())
    pipeline.run_clean_master(spark, good, out)
    before = sorted(os.listdir(out))
    bad = frame(spark, hand_rows() + [row("NEG", "2024-01-01", 1.0, -5.0, 0.0)])
    with pytest.raises(quality.ValidationError):
        pipeline.run_clean_master(spark, bad, out)
    assert sorted(os.listdir(out)) == before


def test_publish_and_load_star_schema(spark, scratch_dir):
    paths = csv_io.star_schema_paths(scratch_dir)
    pipeline.run_clean_master(spark, frame(spark, hand_rows()), paths["clean"])
    counts = {r["table_name"]: tuple(r)[1:] for r in
              pipeline.run_publish_star_schema(spark, paths["clean"], scratch_dir).collect()}
    assert counts["alert_log"] == (5, 3, 2)
    assert counts["summary"] == (5, 2, 1)
    sizes = {r["table_name"]: (r["rows"], r["columns"]) for r in csv_io.star_schema_sizes(spark, scratch_dir).collect()}
    assert sizes == {"fact": (counts["fact"][0], 34), "alert_log": (5, 10), "summary": (5, 18)}
    summary = spark.table("summary").collect()
    assert summary[0]["status_flag"] == "🔴 CRITICAL" and summary[0]["project_id"] == "H"
    log = spark.table("alert_log").collect()
    assert log[0]["alert_date"] == dt.date(2024, 1, 5)


def test_wide_tables_are_written_by_compiled_code(spark, scratch_dir, monkeypatch):
    held, convert = [], csv_io._for_csv
    monkeypatch.setattr(csv_io, "_for_csv", lambda df: held.append(spark.conf.get(csv_io.METHOD_LIMIT)) or convert(df))
    before = spark.conf.get(csv_io.METHOD_LIMIT)
    csv_io.write_csv(spark.sql("SELECT DATE'2024-02-29' AS day, CAST(NULL AS DATE) AS none, 0.5D AS x"), f"{scratch_dir}/out")
    assert held == ["8000"] and spark.conf.get(csv_io.METHOD_LIMIT) == before
    assert [r.value for r in spark.read.text(f"{scratch_dir}/out").collect()] == ["day,none,x", "2024-02-29,,0.5"]


def test_cost_control_tables_need_not_fit_in_memory(spark, scratch_dir, monkeypatch):
    raw = frame(spark, hand_rows())
    held = []
    monkeypatch.setattr(type(raw), "persist", lambda df, *level: held.append(df) or df)
    counts = {r["table_name"]: r["rows"] for r in pipeline.run_star_schema(spark, raw, scratch_dir).collect()}
    assert not held
    clean = csv_io.read_clean_csv(spark, csv_io.star_schema_paths(scratch_dir)["clean"])
    assert counts == {"fact": clean.count(), "alert_log": 5, "summary": 5}


def test_numbers_are_converted_by_the_csv_reader(spark, scratch_dir):
    path = os.path.join(scratch_dir, "numbers.csv")
    with open(path, "w") as f:
        f.write('project_id,amount,days\nA,1e3,3\nB, 1.5 ,x\nC,"",5\nD,inf,6\nE,-Infinity,7\nF,"1,5",8\n')
    schema = schemas._schema("project_id string, amount double, days int")
    found = csv_io.read_csv(spark, path, schema)
    assert "as double" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.orderBy("project_id").collect()] == [
        ("A", 1000.0, 3), ("B", 1.5, None), ("C", None, 5), ("D", float("inf"), 6), ("E", float("-inf"), 7), ("F", None, 8),
    ]


def test_publishing_computes_alerts_and_summary_once(spark, scratch_dir, monkeypatch):
    made = []
    for module, name in ((pipeline.alert_ops, "alert_log"), (pipeline.summary, "executive_summary")):
        def counted(*args, build=getattr(module, name), name=name, **options):
            made.append(name)
            return build(*args, **options)

        monkeypatch.setattr(module, name, counted)
    counts = pipeline.run_star_schema(spark, frame(spark, hand_rows()), os.path.join(scratch_dir, "published-once"))
    assert counts.count() == 3
    assert sorted(made) == ["alert_log", "executive_summary"]
