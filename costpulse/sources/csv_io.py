"""CSV sources and sinks: raw telemetry in, clean table and dashboard exports out.

CSV is the exchange format with the sites and the dashboard. Text may hold
commas, quotes, tabs, line breaks and emoji, so every read uses ``multiLine``
and every write quotes with ``"`` and keeps surrounding white space. Columns
bind by header name, not by position. A multi-line CSV file is read by a
single task, so tables are written as files of bounded length, and large inputs
should arrive as many files.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costpulse.plans.workspace import session_setting
from costpulse.sources import schemas

#: Spark joins the conversions of all columns into one method. Java interprets methods of more than 8000 bytes,
#: several times slower than compiled ones; above this limit Spark makes small ones instead.
METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
    "maxRecordsPerFile": "500000",
}
_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "inferSchema": "false",
    # As NumPy writes them; Infinity and NaN are read in any case.
    "positiveInf": "inf",
    "negativeInf": "-inf",
    "nanValue": "nan",
    # Text that no field holds: only then does Spark tell quoted empty text from an empty field.
    "nullValue": "\u0001",
    "encoding": "UTF-8",
}


def plain_number(c: Column | str) -> Column:
    """A double written without exponent notation that still reads back exactly.

    Spark prints doubles from 0.001 to 10 million plainly, and larger and smaller ones
    as ``1.23456789E7``. The shortest round-trip text of those is re-read as a decimal
    and printed plainly, trailing zeros removed; values that a decimal cannot hold
    exactly keep the original text. Most amounts need none of that costly work.
    """
    x = F.col(c) if isinstance(c, str) else c
    text = x.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
    exact = F.coalesce(plain.try_cast("double") == x, F.lit(False))
    size = F.abs(x)
    return (
        F.when((size < 1e7) & (x == F.rint(x)), x.cast("bigint").cast("string"))
        .when((size >= 1e-3) & (size < 1e7), text)
        .when(exact, plain)
        .otherwise(text)
    )


def _for_csv(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.DoubleType):
            cols.append(plain_number(f.name).alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            cols.append(F.col(f.name).cast("string").alias(f.name))  # ISO, and cheaper than the writer's date format
        else:
            cols.append(F.col(f.name))
    return df.select(cols)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV, creating missing folders."""
    with session_setting(df.sparkSession, METHOD_LIMIT, "8000"):
        _for_csv(df).write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, blank_is_null: bool = False) -> DataFrame:
    """Read headed CSV and bind the declared schema by header name.

    A missing path raises. Columns absent from the header fail; extra columns
    are ignored, and files whose headers differ in order raise instead of mixing
    columns up. Empty fields read as NULL and quoted empty text as empty text, unless
    ``blank_is_null``. Values that do not fit the declared type become NULL, as in
    Spark's permissive CSV mode.
    """
    header = spark.read.options(**_READ_OPTIONS).csv(path).schema
    # The reader converts numbers itself. As expressions, the conversions of a wide table make
    # one method that is too long for Java to compile, and reading takes twice as long.
    doubles = {f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)}
    found = T.StructType([T.StructField(f.name, T.DoubleType() if f.name in doubles else f.dataType) for f in header])
    text = spark.read.schema(found).options(**_READ_OPTIONS, enforceSchema="false").csv(path)
    present = set(text.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"CSV at {path} lacks columns {missing}")
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name not in doubles:
            if blank_is_null:
                c = F.nullif(c, F.lit(""))
            if not isinstance(f.dataType, T.StringType):
                c = c.try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return text.select(cols)


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Raw telemetry from headed CSV with the declared 16-column schema."""
    return read_csv(spark, path, schemas.RAW_TELEMETRY, blank_is_null=True)


def write_clean_csv(clean: DataFrame, path: str) -> None:
    """Overwrite the clean table folder. Validate before calling (see the pipeline)."""
    write_csv(clean.select(*schemas.CLEAN_MASTER.fieldNames()), path)


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """The written clean table with its 27 declared types."""
    return read_csv(spark, path, schemas.CLEAN_MASTER)


def star_schema_paths(out_dir: str) -> dict[str, str]:
    """Folder of each table the cost-control job writes under ``out_dir``."""
    return {
        "clean": os.path.join(out_dir, "clean_telemetry"),
        "fact": os.path.join(out_dir, "daily_fact"),
        "alert_log": os.path.join(out_dir, "alert_log"),
        "summary": os.path.join(out_dir, "executive_summary"),
    }


def export_fact(fact: DataFrame, path: str) -> None:
    """The daily fact as headed CSV with ISO dates and plain money."""
    write_csv(fact, path)


def export_alert_log(alerts: DataFrame, path: str) -> None:
    """The alert log as headed CSV; part files follow the log's order."""
    write_csv(alerts, path)


def export_summary(summary: DataFrame, path: str) -> None:
    """The executive summary as headed CSV, worst overrun first, emoji intact."""
    write_csv(summary, path)


def load_star_schema(spark: SparkSession, out_dir: str, register: bool = True) -> dict[str, DataFrame]:
    """Load the three exports with declared types; optionally register temp views.

    Views are named ``fact``, ``alert_log`` and ``summary``. The alert log and
    summary are re-ordered as written, since a folder of part files has no
    order of its own.
    """
    paths = star_schema_paths(out_dir)
    fact = read_csv(spark, paths["fact"], schemas.FACT)
    alerts = read_csv(spark, paths["alert_log"], schemas.ALERT_LOG).orderBy("alert_type", "project_id")
    summary = read_csv(spark, paths["summary"], schemas.EXECUTIVE_SUMMARY).orderBy(
        F.col("overrun_pct").desc_nulls_last(), F.col("project_id")
    )
    tables = {"fact": fact, "alert_log": alerts, "summary": summary}
    if register:
        for name, df in tables.items():
            df.createOrReplaceTempView(name)
    return tables


def star_schema_sizes(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per loaded table: name, rows loaded and column count."""
    tables = load_star_schema(spark, out_dir, register=True)
    parts = [
        df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        .withColumn("columns", F.lit(len(df.columns)).cast("int"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
