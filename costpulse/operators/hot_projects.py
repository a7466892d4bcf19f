"""Cleaning and accumulation for projects too large for one task.

The default pipeline gives each project to one window task. That is right while
a project's rows are bounded by its calendar (a few hundred days, a few copies
each). A project holding a large share of the table, or a flood of copies of
one day, would instead run serially in one task. For such hot projects the same
results are computed with aggregates and joins whose heavy parts are partial
aggregates:

- exact copies collapse into one row with a copy count before any shuffle;
- medians come from (project, column, value) counts, so the work for one
  project is bounded by its distinct values, not its rows;
- mean and deviation of the filled values are aggregates of weighted sums;
- running totals are day totals (an aggregate), a prefix over the project's
  days (bounded by its calendar) and a prefix within each day (bounded by the
  day's distinct rows);
- copies are expanded back at the end in bounded chunks, spread over tasks by a
  round-robin exchange.

The result has the same rows and values as ``pipeline.clean_master`` (deviation
sums may differ in the last bits, which the 6-place rounding of caps absorbs).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costpulse.functions.numeric import micro_to_cents, nan_to_null, rnd, to_micro
from costpulse.operators import cleaning
from costpulse.operators.windows import PROJECT_KEY, ROW_SEQ, TIE_BREAK, TIE_BREAK_COLUMNS
from costpulse.sources import schemas

# A project with more valid rows than this is cleaned on the hot path.
DEFAULT_HOT_PROJECT_ROWS = 2_000_000
# Per-project tables are broadcast only while they have at most this many rows.
MAX_BROADCAST_PROJECTS = 200_000
# Hot ids are written into the plan as a literal set only up to this many.
MAX_LITERAL_PROJECTS = 10_000
# Copies of one row are expanded in chunks of at most this many rows.
COPY_CHUNK = 100_000

COPIES = "_copies"


def find_hot_projects(rows: DataFrame, threshold: int, key: str = PROJECT_KEY) -> DataFrame:
    """Projects with more than ``threshold`` rows; at most rows / threshold of them.

    Only the key column is read, and the count is a partial aggregate. Rows without
    a project are never among them, so they stay in the table for validation.
    """
    named = rows.where(F.col(key).isNotNull())
    return named.groupBy(key).count().filter(F.col("count") > F.lit(threshold)).select(key)


class HotSplit:
    """Which projects of a table take the hot path, found with one small job.

    At most ``MAX_LITERAL_PROJECTS`` ids are read to the driver and applied as
    a literal set; beyond that the id table is joined, broadcast while it has
    at most ``MAX_BROADCAST_PROJECTS`` rows (counted first) and shuffled above.
    """

    def __init__(self, rows: DataFrame, threshold: int, key: str = PROJECT_KEY):
        self.key = key
        self.table = find_hot_projects(rows, threshold, key)
        found = self.table.limit(MAX_LITERAL_PROJECTS + 1).collect()
        self.ids = [r[0] for r in found] if len(found) <= MAX_LITERAL_PROJECTS else None
        count = len(self.ids) if self.ids is not None else self.table.count()
        self.small = count <= MAX_BROADCAST_PROJECTS
        self._ids_table = F.broadcast(self.table) if self.small else self.table

    @property
    def empty(self) -> bool:
        return self.ids is not None and not self.ids

    def ordinary(self, df: DataFrame) -> DataFrame:
        if self.ids is not None:
            return df.filter(F.col(self.key).isNull() | ~F.col(self.key).isin(self.ids))
        return df.join(self._ids_table, self.key, "left_anti")

    def hot(self, df: DataFrame) -> DataFrame:
        if self.ids is not None:
            return df.filter(F.col(self.key).isin(self.ids))
        return df.join(self._ids_table, self.key, "left_semi")


def _join_per_project(rows: DataFrame, per_project: DataFrame, key: str, small: bool) -> DataFrame:
    """Attach one-row-per-project values; broadcast when the project count is bounded small."""
    return rows.join(F.broadcast(per_project) if small else per_project, key, "left")


def _collapse_copies(valid: DataFrame) -> DataFrame:
    """One row per distinct raw row with its number of copies, plus the raw-content tie-break.

    The partial aggregate folds copies inside each task, so a flood of copies
    of one row never reaches a single task.
    """
    cols = schemas.RAW_TELEMETRY.fieldNames()
    numeric = ["planned_daily_spend_usd", *schemas.FILLED_COLUMNS]
    collapsed = valid.select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias(COPIES))
    with_tie = collapsed.withColumn(TIE_BREAK, F.struct(*[F.col(c) for c in TIE_BREAK_COLUMNS]))
    return with_tie.withColumns({c: nan_to_null(c) for c in numeric})


def _medians(rows: DataFrame, key: str) -> DataFrame:
    """Exact interpolated median per project of each filled column, from value counts."""
    parts = [
        rows.filter(F.col(c).isNotNull()).select(
            key, F.lit(i).alias("_col"), F.col(c).alias("_v"), F.col(COPIES))
        for i, c in enumerate(schemas.FILLED_COLUMNS)
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    counts = stacked.groupBy(key, "_col", "_v").agg(F.sum(COPIES).alias("_k"))
    group = Window.partitionBy(key, "_col")
    upto = group.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({"_cum": F.sum("_k").over(upto), "_n": F.sum("_k").over(group)})
    lo = F.floor((F.col("_n") + F.lit(1)) / F.lit(2))
    hi = F.floor(F.col("_n") / F.lit(2)) + F.lit(1)

    def covers(rank: Column) -> Column:
        return (F.col("_cum") - F.col("_k") < rank) & (rank <= F.col("_cum"))

    picked = ranked.groupBy(key, "_col").agg(
        F.min(F.when(covers(lo), F.col("_v"))).alias("_lo"),
        F.min(F.when(covers(hi), F.col("_v"))).alias("_hi"),
    )
    # Same interpolation as Spark's percentile: lower + 0.5 * (upper - lower).
    median = F.col("_lo") + F.lit(0.5) * (F.col("_hi") - F.col("_lo"))
    return picked.groupBy(key).agg(*[
        F.max(F.when(F.col("_col") == F.lit(i), median)).alias(f"_median_{c}")
        for i, c in enumerate(schemas.FILLED_COLUMNS)
    ])


def _spread(rows: DataFrame, key: str, cap_columns) -> DataFrame:
    """Copy-weighted mean and sample deviation per project of each capped column.

    Values are shifted by the project median before squaring, which keeps the
    weighted sum of squares well conditioned.
    """
    aggs = []
    for c in cap_columns:
        shift = F.coalesce(F.col(f"_median_{c}"), F.lit(0.0))
        d = F.col(c) - shift
        w = F.when(F.col(c).isNotNull(), F.col(COPIES))
        aggs += [
            F.sum(w).alias(f"_n_{c}"),
            F.sum(w * d).alias(f"_s1_{c}"),
            F.sum(w * d * d).alias(f"_s2_{c}"),
            F.max(shift).alias(f"_shift_{c}"),
            (F.min(c) < F.max(c)).alias(f"_varies_{c}"),
        ]
    sums = rows.groupBy(key).agg(*aggs)
    out = [F.col(key)]
    for c in cap_columns:
        n, s1, s2 = F.col(f"_n_{c}").cast("double"), F.col(f"_s1_{c}"), F.col(f"_s2_{c}")
        var = F.try_divide(s2 - s1 * s1 / n, n - F.lit(1.0))
        out += [
            (F.col(f"_shift_{c}") + F.try_divide(s1, n)).alias(f"_mean_{c}"),
            F.when((n > F.lit(1.0)) & F.col(f"_varies_{c}"), F.sqrt(F.greatest(var, F.lit(0.0)))).alias(f"_sd_{c}"),
        ]
    return sums.select(*out)


def clean_master_hot(
    valid: DataFrame,
    key: str = PROJECT_KEY,
    small_project_count: bool = True,
    sigmas: float = 3.0,
    cap_sigmas: float = 2.5,
) -> DataFrame:
    """The clean table (27 columns and the accumulation position) for hot projects.

    ``valid`` holds the rows with a real date of the hot projects only.
    ``small_project_count`` says the per-project tables may be broadcast.
    """
    rows = _collapse_copies(valid)

    medians = _medians(rows, key)
    filled = _join_per_project(rows, medians, key, small_project_count).withColumns({
        c: F.coalesce(F.col(c), rnd(F.col(f"_median_{c}"), cleaning.STAT_PLACES))
        for c in schemas.FILLED_COLUMNS
    })

    spread = _spread(filled, key, schemas.CAPPED_COLUMNS)
    with_spread = _join_per_project(filled, spread, key, small_project_count)
    capped = with_spread.withColumns({
        c: F.when(
            F.abs(F.col(c) - F.col(f"_mean_{c}")) > F.lit(sigmas) * F.col(f"_sd_{c}"),
            rnd(F.col(f"_mean_{c}") + F.lit(cap_sigmas) * F.col(f"_sd_{c}"), cleaning.STAT_PLACES),
        ).otherwise(F.col(c))
        for c in schemas.CAPPED_COLUMNS
    })

    actual_m = F.col(COPIES) * to_micro("actual_daily_spend_usd")
    planned_m = F.col(COPIES) * to_micro("planned_daily_spend_usd")
    days = capped.groupBy(key, "date").agg(
        F.sum(COPIES).alias("_day_rows"),
        F.sum(actual_m).alias("_day_actual"),
        F.sum(planned_m).alias("_day_planned"),
    )
    project = Window.partitionBy(key)
    before_day = project.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    day_prefix = days.select(
        key, "date",
        F.coalesce(F.sum("_day_rows").over(before_day), F.lit(0)).alias("_rows_before_day"),
        F.sum("_day_actual").over(before_day).alias("_actual_before_day"),
        F.sum("_day_planned").over(before_day).alias("_planned_before_day"),
        F.min("date").over(project).alias("project_start_date"),
        F.max("date").over(project).alias("project_end_date"),
        micro_to_cents(F.sum("_day_planned").over(project)).alias("total_planned_usd"),
    )

    in_day = Window.partitionBy(key, "date").orderBy("received_at", TIE_BREAK).rowsBetween(
        Window.unboundedPreceding, -1)
    within = capped.withColumns({
        "_rows_before_in_day": F.coalesce(F.sum(COPIES).over(in_day), F.lit(0)),
        "_actual_before_in_day": F.sum(actual_m).over(in_day),
        "_planned_before_in_day": F.sum(planned_m).over(in_day),
    }).join(day_prefix, [key, "date"], "inner")

    chunks = within.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(COPIES) - F.lit(1)) / F.lit(COPY_CHUNK))))
    ).repartition(within.sparkSession.sparkContext.defaultParallelism)
    first = F.col("_chunk") * F.lit(COPY_CHUNK) + F.lit(1)
    last = F.least(F.col(COPIES), (F.col("_chunk") + F.lit(1)) * F.lit(COPY_CHUNK))
    expanded = chunks.withColumn("_k", F.explode(F.sequence(first, last)))

    def running(value: str, before_day: str, before_in_day: str) -> Column:
        zero = F.lit(0).cast("decimal(38,0)")
        total = (F.coalesce(F.col(before_day), zero) + F.coalesce(F.col(before_in_day), zero)
                 + F.col("_k") * to_micro(value))
        return F.when(F.col(value).isNotNull(), micro_to_cents(total))

    out = expanded.withColumns({
        "cumulative_actual_usd": running("actual_daily_spend_usd", "_actual_before_day", "_actual_before_in_day"),
        "cumulative_planned_usd": running("planned_daily_spend_usd", "_planned_before_day", "_planned_before_in_day"),
        ROW_SEQ: F.col("_rows_before_day") + F.col("_rows_before_in_day") + F.col("_k"),
    })
    out = out.withColumns({
        **cleaning.text_columns(), **cleaning.calendar_columns(), **cleaning.variance_column(),
    })
    elapsed = F.datediff("date", "project_start_date") + F.lit(1)
    duration = F.datediff("project_end_date", "project_start_date") + F.lit(1)
    out = out.withColumns({
        "days_elapsed": elapsed,
        "project_duration_days": duration,
        "pct_timeline_elapsed": rnd(F.try_divide(elapsed.cast("double"), duration), 4),
    })
    return out.select(*schemas.CLEAN_MASTER.fieldNames(), F.col(ROW_SEQ).cast("bigint").alias(ROW_SEQ))
