"""Mixing sources to target weights, repeating small sources only so often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: A word: a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
#: Parts into which a source's shuffled documents are cut, so that no task holds a whole source.
PARTS = 4096


def word_count(text: Column) -> Column:
    """Number of words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def cycled_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight``: the given ones in turn, for sources in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    )


def water_fill(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source_size, weight): shares of the total size by weight, clamped.

    No source gets more than ``max_epochs`` times its size; what clamped sources
    leave is shared among the others by weight, and so on until none is above its
    clamp. Sources reach their clamp in the order of clamp over weight. The level
    (target per unit of weight) that remains if exactly the sources before one are
    clamped rises up to the first source that stays below its clamp and falls from
    there, so the largest level is the final one.

    There is one row per source, so one task can order them.
    """
    clamp = F.col("source_size") * F.lit(float(max_epochs))
    order = Window.orderBy(clamp / F.col("weight"), "weight", "source")
    earlier = F.coalesce(F.sum(clamp).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    later = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    total = F.sum("source_size").over(everything)
    levelled = sources.withColumn("level", (total - earlier) / later)
    return levelled.withColumn(
        "target", F.least(clamp, F.max("level").over(everything) * F.col("weight"))
    ).drop("level")


def mix(
    docs: DataFrame,
    size: str,
    source: str,
    order: list[str],
    max_epochs: float = 3.0,
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    seed: int = 7,
) -> DataFrame:
    """How often each document of ``docs`` enters the mix, as one struct column ``mix`` beside its columns.

    ``mix.target`` is the source's share of the mix and ``mix.source_size`` its
    size, in units of the column ``size``. Each document is repeated ``mix.copies``
    times as a whole. In an order shuffled by ``seed`` and the columns ``order``,
    the source's first documents come once more, until the target is met: ``mix.part``
    is how much of this last repetition is used, the full size for all but one
    document of a source. Rows that agree in ``order`` are interchangeable.

    A null size counts as 0, a null source is a source of its own, and a source
    without any words takes nothing. An empty table gives no rows.
    """
    key = F.xxhash64(F.lit(seed), *[docs[c] for c in order])
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        docs[source].alias("source"),
        F.coalesce(docs[size], F.lit(0)).cast("bigint").alias("size"),
        key.alias("key"),
        F.pmod(key, F.lit(PARTS)).alias("slot"),
    )
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sources = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = water_fill(cycled_weights(sources, weights), max_epochs)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    earlier_slots = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        slots.alias("s")
        .join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
        .select("s.source", "slot", "slot_size", "source_size", "target", copies.alias("copies"))
        .select(
            F.col("source").alias("plan_source"),
            F.col("slot").alias("plan_slot"),
            "source_size",
            "target",
            "copies",
            (
                F.round(F.col("target") - F.col("copies") * F.col("source_size"))
                - F.coalesce(F.sum("slot_size").over(earlier_slots), F.lit(0))
            )
            .cast("bigint")
            .alias("open"),
        )
    )
    earlier_rows = (
        Window.partitionBy("plan_source", "plan_slot")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    left = F.col("open") - F.coalesce(F.sum("size").over(earlier_rows), F.lit(0))
    return (
        rows.join(plan, F.col("source").eqNullSafe(F.col("plan_source")) & (F.col("slot") == F.col("plan_slot")))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("size"), left)))
        .select("row.*", F.struct("target", "source_size", "copies", "part").alias("mix"))
    )


def repeated(mixed: DataFrame, text: str, size: str) -> DataFrame:
    """The mixed corpus itself: one row per repetition, without the column ``mix``.

    A repetition used in part keeps the text's first ``mix.part`` words.
    """
    part, whole = mixed["mix.part"], mixed["mix.copies"]
    pieces = F.regexp_extract_all(mixed[text], F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = F.array_join(F.slice(pieces, F.lit(1), part.cast("int")), "")
    full = part >= mixed[size]
    times = whole + F.when(part > 0, 1).otherwise(0)
    numbered = mixed.where(times > 0).withColumn("mix_copy", F.explode(F.sequence(F.lit(1), times)))
    shortened = (F.col("mix_copy") > whole) & ~full
    return numbered.withColumn(text, F.when(shortened, cut).otherwise(F.col(text))).drop("mix", "mix_copy")
