"""Cleaning of raw daily telemetry.

Every function is ``DataFrame -> DataFrame`` and composes with ``df.transform``.
Statistics are taken per project with window functions over one shared
``project_id`` partitioning, so the whole chain costs a single shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.functions.dates import day_name, is_weekend, iso_week, month_text, parse_iso_day
from costpulse.functions.numeric import nan_to_null, rnd
from costpulse.functions.text import strip_ws
from costpulse.operators.windows import (
    PROJECT_KEY,
    TIE_BREAK,
    TIE_BREAK_COLUMNS,
    accumulation_order,
    project_window,
)
from costpulse.sources.schemas import CAPPED_COLUMNS, FILLED_COLUMNS, TEXT_COLUMNS

# Filled and capped values are fixed to this many decimals so that later
# totals and comparisons do not depend on floating-point summation order.
STAT_PLACES = 6


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Replace the text ``date`` by a date; text that is not a real day becomes NULL."""
    return df.withColumn(column, parse_iso_day(column))


def drop_invalid_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Parse ``date`` and drop rows without a real day, before any statistic."""
    return parse_dates(df, column).filter(F.col(column).isNotNull())


def sort_project_date(df: DataFrame, key: str = PROJECT_KEY) -> DataFrame:
    """Hash-partition by project and sort each partition by project, date, arrival.

    This is the one shuffle of the pipeline. Every later per-project window and
    aggregate finds its required distribution and ordering already in place.
    Rows tied on day and arrival are ordered by their raw content (the struct is
    built after the shuffle, so it does not travel through it).
    """
    parts = df.repartition(key)
    present = [c for c in TIE_BREAK_COLUMNS if c in df.columns]
    if present and TIE_BREAK not in df.columns:
        parts = parts.withColumn(TIE_BREAK, F.struct(*[F.col(c) for c in present]))
    return parts.sortWithinPartitions(key, *accumulation_order(parts.columns))


def _numeric_inputs(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """NaN counts as missing, as it does for the source system."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def impute_group_median(
    df: DataFrame,
    columns: Sequence[str] = FILLED_COLUMNS,
    key: str = PROJECT_KEY,
    extra_nan_columns: Sequence[str] = (),
) -> DataFrame:
    """Fill NULLs with the exact median of the same project's non-NULL values.

    The median is exact and interpolated (mean of the middle two for an even
    count); repeated rows count each time; a project with no value stays NULL.
    Non-NULL values are unchanged.
    """
    w = project_window(key)
    df = _numeric_inputs(df, [*columns, *extra_nan_columns])
    return df.withColumns(
        {c: F.coalesce(F.col(c), rnd(F.median(c).over(w), STAT_PLACES)) for c in columns}
    )


def cap_outliers(
    df: DataFrame,
    columns: Sequence[str] = CAPPED_COLUMNS,
    key: str = PROJECT_KEY,
    sigmas: float = 3.0,
    cap_sigmas: float = 2.5,
    symmetric: bool = False,
) -> DataFrame:
    """Replace values over ``sigmas`` deviations from the project mean by a cap.

    Mean and sample deviation are taken once over the (filled) column, outliers
    included. By default the replacement is always ``mean + cap_sigmas * sd``,
    also for a value far *below* the mean; ``symmetric=True`` caps low values at
    ``mean - cap_sigmas * sd`` instead. A project whose values
    are all equal, or with one row, has no deviation and is left alone.
    """
    w = project_window(key)
    stats = {}
    for c in columns:
        stats[f"_mean_{c}"] = F.avg(c).over(w)
        stats[f"_sd_{c}"] = F.when(F.min(c).over(w) < F.max(c).over(w), F.stddev_samp(c).over(w))
    out = {}
    for c in columns:
        m, sd = F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        high = rnd(m + F.lit(cap_sigmas) * sd, STAT_PLACES)
        if symmetric:
            low = rnd(m - F.lit(cap_sigmas) * sd, STAT_PLACES)
            cap = F.when(F.col(c) < m, low).otherwise(high)
        else:
            cap = high
        out[c] = F.when(F.abs(F.col(c) - m) > F.lit(sigmas) * sd, cap).otherwise(F.col(c))
    return df.withColumns(stats).withColumns(out).drop(*stats)


def text_columns(columns: Sequence[str] = TEXT_COLUMNS) -> dict:
    """Stripped text columns, ``region`` also upper-cased."""
    out = {c: strip_ws(c) for c in columns}
    if "region" in out:
        out["region"] = F.upper(out["region"])
    return out


def calendar_columns(column: str = "date") -> dict:
    """``month`` (yyyy-MM), ISO ``week``, English ``day_of_week`` and ``is_weekend``."""
    return {
        "month": month_text(column),
        "week": iso_week(column),
        "day_of_week": day_name(column),
        "is_weekend": is_weekend(column),
    }


def variance_column() -> dict:
    """Cleaned actual minus planned spend, rounded half to even at 2 places."""
    return {"daily_spend_variance_usd": rnd(F.col("actual_daily_spend_usd") - F.col("planned_daily_spend_usd"), 2)}


def normalize_text(df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """Strip Unicode white space from the text columns and upper-case ``region``."""
    return df.withColumns(text_columns(columns))


def calendar_features(df: DataFrame, column: str = "date") -> DataFrame:
    """Add ``month`` (yyyy-MM), ISO ``week``, English ``day_of_week`` and ``is_weekend``."""
    return df.withColumns(calendar_columns(column))


def daily_variance(df: DataFrame) -> DataFrame:
    """Cleaned actual minus planned spend, rounded half to even at 2 places."""
    return df.withColumns(variance_column())


def clean(df: DataFrame, key: str = PROJECT_KEY, symmetric_caps: bool = False) -> DataFrame:
    """Raw telemetry to cleaned rows.

    Drops rows without a real date, fills gaps with project medians, caps
    statistical outliers, tidies the text columns and adds calendar and variance
    columns. Repeated rows all stay; planned spend is never filled; the raw
    cumulative columns pass through unchanged.
    """
    sorted_rows = sort_project_date(drop_invalid_dates(df), key)
    filled = impute_group_median(sorted_rows, key=key, extra_nan_columns=["planned_daily_spend_usd"])
    capped = cap_outliers(filled, key=key, symmetric=symmetric_caps)
    return capped.withColumns({**text_columns(), **calendar_columns(), **variance_column()})
