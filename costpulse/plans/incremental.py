"""Incremental refresh of per-project tables when new telemetry arrives.

Medians, caps, end dates and totals span a whole project, so one new row can
change every row of its project. A refresh therefore recomputes each project
that received or lost rows, in full, from all of its raw rows, and no other.

The raw store and the tables are partitioned by a hash bucket of the project id,
so a refresh reads and writes only the buckets of changed projects; the other
projects in those buckets are copied as they are. Raw rows are kept per load, so
re-running a load replaces exactly what it wrote. Every load also keeps the ids
of all projects that it ever held: a corrected load can leave some out, and
these have to be recomputed, or removed, as well.

What cleaning makes of a row depends on the project's other rows, so a project can
fail validation half-way and pass once the rest has arrived. While more loads are to
come, such a project waits: its raw rows are stored and its clean rows are held back.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costpulse.operators import quality
from costpulse.operators.windows import PROJECT_KEY
from costpulse.plans.pipeline import clean_master
from costpulse.sources import schemas

LOAD_COLUMN = "load_id"
BUCKET_COLUMN = "project_bucket"
# Number of project buckets; a refresh touches at most this many partitions.
DEFAULT_BUCKETS = 64

BUCKET_FIELD = T.StructField(BUCKET_COLUMN, T.IntegerType())
STORED_RAW = T.StructType([*schemas.RAW_TELEMETRY.fields, BUCKET_FIELD, T.StructField(LOAD_COLUMN, T.LongType())])
STORED_IDS = T.StructType([schemas.RAW_TELEMETRY[PROJECT_KEY], T.StructField(LOAD_COLUMN, T.LongType())])


def project_bucket(key: str = PROJECT_KEY, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Stable bucket of a project id in ``0 .. buckets - 1``."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; empty while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def replace_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Replace only the partitions present in ``df``; a failed job leaves the old ones.

    The rows are dealt by partition value, so each gets few files; Spark splits a
    value that holds much more than the others.
    """
    (df.hint("rebalance", partition_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_column).parquet(path))


@dataclass
class Load:
    """One load of raw rows on its way into the store at ``root``.

    ``changed`` has the projects whose rows the load adds, replaces or withdraws, one
    row each, and ``hit`` their buckets: at most ``buckets`` numbers. Projects in
    ``waiting`` count as changed too.
    """

    root: str
    rows: DataFrame
    load_id: int
    buckets: int = DEFAULT_BUCKETS
    waiting: DataFrame | None = None

    def __post_init__(self) -> None:
        self.spark = self.rows.sparkSession
        self.raw_path = os.path.join(self.root, "raw")
        self.ids_path = os.path.join(self.root, "projects")
        held = read_stored(self.spark, self.ids_path, STORED_IDS).filter(F.col(LOAD_COLUMN) == F.lit(self.load_id))
        changed = self.rows.select(PROJECT_KEY).unionByName(held.select(PROJECT_KEY))
        if self.waiting is not None:
            changed = changed.unionByName(self.waiting.select(PROJECT_KEY))
        self.changed = changed.distinct()
        found = self.changed.select(project_bucket(buckets=self.buckets).alias("b")).distinct().collect()
        self.hit = sorted(r["b"] for r in found)

    def _of_changed(self, df: DataFrame, how: str) -> DataFrame:
        changed = self.changed.select(F.col(PROJECT_KEY).alias("_changed"))
        return df.join(changed, df[PROJECT_KEY].eqNullSafe(changed["_changed"]), how)

    def raw_rows(self) -> DataFrame:
        """All raw rows of the changed projects: this load's and those of other loads, later ones included."""
        columns = schemas.RAW_TELEMETRY.fieldNames()
        others = read_stored(self.spark, self.raw_path, STORED_RAW).filter(
            F.col(BUCKET_COLUMN).isin(self.hit) & (F.col(LOAD_COLUMN) != F.lit(self.load_id)))
        return self._of_changed(others.select(*columns), "left_semi").unionByName(self.rows.select(*columns))

    def store(self) -> None:
        """Keep the load's rows; an earlier run of the same load is replaced whole.

        The project ids are written first and only ever added to, so a run that stops
        half-way leaves none out of the next run's ``changed``.
        """
        name = f"{LOAD_COLUMN}={int(self.load_id)}"
        self.rows.select(PROJECT_KEY).distinct().write.mode("append").parquet(os.path.join(self.ids_path, name))
        rows = self.rows.select(*schemas.RAW_TELEMETRY.fieldNames(), project_bucket(buckets=self.buckets).alias(BUCKET_COLUMN))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy(BUCKET_COLUMN).parquet(os.path.join(self.raw_path, name)))

    def replace_projects(self, fresh: DataFrame, table: str, schema: T.StructType) -> None:
        """Put ``fresh`` in the place of all rows that ``table`` holds of the changed projects.

        Each bucket gets a marker row without a project, so that one that has lost all
        its rows is replaced too; ``read_projects`` leaves the markers out.
        """
        stored = read_stored(self.spark, table, T.StructType([*schema.fields, BUCKET_FIELD]))
        kept = stored.filter(F.col(BUCKET_COLUMN).isin(self.hit) & F.col(PROJECT_KEY).isNotNull())
        markers = self.spark.createDataFrame([(b,) for b in self.hit], T.StructType([BUCKET_FIELD]))
        out = (
            fresh.select(*schema.fieldNames(), project_bucket(buckets=self.buckets).alias(BUCKET_COLUMN))
            .unionByName(self._of_changed(kept, "left_anti"))
            .unionByName(markers, allowMissingColumns=True)
        )
        replace_partitions(out, table, BUCKET_COLUMN)


def read_projects(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """A table that ``Load.replace_projects`` keeps; empty before the first load."""
    stored = read_stored(spark, table, T.StructType([*schema.fields, BUCKET_FIELD]))
    return stored.filter(F.col(PROJECT_KEY).isNotNull()).select(*schema.fieldNames())


def waiting_projects(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Projects of the loads stored under ``root`` that have no rows in the clean table; only ids are read."""
    stored = read_stored(spark, os.path.join(root, "projects"), STORED_IDS).select(PROJECT_KEY).distinct()
    return stored.join(read_projects(spark, table, schemas.CLEAN_MASTER).select(PROJECT_KEY), PROJECT_KEY, "left_anti")


def refresh_clean_table(
    spark: SparkSession,
    root: str,
    new_rows: DataFrame,
    load_id: int,
    table: str,
    buckets: int = DEFAULT_BUCKETS,
    more_to_come: bool = False,
) -> DataFrame:
    """Bring the clean table at ``table`` up to date with ``new_rows`` and store these under ``root``.

    Every project that the load adds rows to, or that an earlier run of the same load
    had given rows, is recomputed from all its raw rows. A project without rows left
    leaves the table. The recomputed rows are validated first: a failed check raises,
    and neither the store nor the table takes anything from the load, so later loads are
    free to go on. The first load creates the table. Returns the whole table.

    With ``more_to_come``, a project whose spend fails the checks does not stop the load. Its
    rows are stored and it stays out of the table until a later load completes it. A load
    without ``more_to_come`` takes up all projects still waiting, and they have to pass.
    """
    load = Load(root, new_rows, load_id, buckets, None if more_to_come else waiting_projects(spark, root, table))
    if load.hit:
        recomputed = clean_master(load.raw_rows()).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            passed = quality.projects_with_valid_spend(recomputed) if more_to_come else recomputed
            quality.validate(passed)
            load.store()
            load.replace_projects(passed, table, schemas.CLEAN_MASTER)
        finally:
            recomputed.unpersist()
    return read_projects(spark, table, schemas.CLEAN_MASTER)
