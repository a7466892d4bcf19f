"""Randomly generated telemetry full of awkward rows, checked against the DuckDB SQL
and across the two cleaning paths.

All projects, clients and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from compare import diff_rows, duckdb_rows
from costpulse.operators import alerts, summary
from costpulse.plans import catalog, pipeline
from costpulse.plans.duckdb_sql import oracle_queries
from costpulse.sources import schemas, tables

SQL = oracle_queries()
REGIONS = ["EMEA", " emea", "APAC\t", "　LATAM", "North America ", None]
BAD_DATES = ["2024/01/05", "2024-1-5", "N/A", "", "2024-02-30", "2024-01-05T08:30:00", None]


def random_rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for p in range(8):
        project = f"RND-{seed}-{p}"
        start = dt.date(2024, 1, 1) + dt.timedelta(days=rnd.randint(0, 200))
        n_days = rnd.choice([1, 3, 12, 40])
        base = rnd.uniform(500, 5000)
        all_null = p == 7  # one project never reports actual spend
        for d in range(n_days):
            day = start + dt.timedelta(days=d)
            received = dt.datetime.combine(day, dt.time(12)) + dt.timedelta(hours=rnd.randint(0, 60))
            planned = round(base, 2) if rnd.random() > 0.05 else rnd.choice([0.0, None])
            actual = None if all_null or rnd.random() < 0.08 else round(base * rnd.uniform(0.8, 1.5), 2)
            if actual is not None and rnd.random() < 0.03:
                actual = round(actual * 10, 2)  # a tenfold typo
            if actual is not None and rnd.random() < 0.02:
                actual = -round(rnd.uniform(1, 50), 2)  # a small credit
            row = (
                day.isoformat() if rnd.random() > 0.04 else rnd.choice(BAD_DATES),
                project,
                rnd.choice(["Acme - Site", " Acme - Site ", "Bolt Co - Yard"]),
                rnd.choice(REGIONS),
                10 + p,
                rnd.choice(["UAT", " Go-Live", "Monitoring "]),
                planned,
                actual,
                None if rnd.random() < 0.08 else round(base * 0.6, 2),
                round(base * 0.6, 2),
                None if rnd.random() < 0.08 else round(rnd.uniform(5, 50), 1),
                None if rnd.random() < 0.08 else float(rnd.choice([0, 0, 1, 2, 14, -1])),
                None,
                None,
                rnd.random() < 0.1,
                received,
            )
            rows.append(row)
            if rnd.random() < 0.06:
                rows.append(row)  # an exact copy
            if rnd.random() < 0.04 and actual is not None:
                rows.append(row[:7] + (round(actual + 3.0, 2),) + row[8:])  # restated at the same time
    rnd.shuffle(rows)
    return rows


def write_telemetry(rows, folder: str) -> None:
    fields = []
    for f in schemas.RAW_TELEMETRY.fields:
        t = {"StringType()": pa.string(), "IntegerType()": pa.int32(), "DoubleType()": pa.float64(),
             "BooleanType()": pa.bool_(), "TimestampNTZType()": pa.timestamp("us")}[repr(f.dataType)]
        fields.append(pa.field(f.name, t))
    cols = list(zip(*rows))
    table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(cols, fields)], schema=pa.schema(fields))
    pq.write_table(table, os.path.join(folder, "telemetry.parquet"))


@pytest.fixture(scope="module", params=[11, 23, 42])
def folder(request, tmp_path_factory):
    path = str(tmp_path_factory.mktemp(f"random-{request.param}"))
    write_telemetry(random_rows(request.param), path)
    return path


@pytest.mark.parametrize("name", ["clean_master_rows", "burn_metrics", "alert_log", "executive_summary",
                                  "kpi_cards", "cleaning_audit", "latest_telemetry_upsert", "validate"])
def test_random_tables_match_duckdb_sql(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    if name == "clean_master_rows":
        df, name = pipeline.published(df), "clean_master"
    cols, expected = duckdb_rows(folder, SQL[name])
    assert df.columns == cols
    assert diff_rows([tuple(r) for r in df.collect()], expected) == []


def test_random_tables_agree_on_both_cleaning_paths(spark, folder):
    raw = tables.read_telemetry(spark, folder)
    normal = pipeline.daily_fact(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=None))
    hot = pipeline.daily_fact(pipeline.clean_master(raw, keep_sequence=True, hot_project_rows=0))
    for make in (pipeline.published, alerts.alert_log, summary.executive_summary):
        assert diff_rows([tuple(r) for r in make(normal).collect()], [tuple(r) for r in make(hot).collect()]) == []
