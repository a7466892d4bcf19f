"""Documents in id order over many partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def in_id_order(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Two columns, ``id`` and ``text``, with ids ascending within and across partitions.

    Null ids come first; rows of one id stay together, ordered by their text.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = docs.select(
        docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text")
    )
    return chosen.repartitionByRange(partitions, "id").sortWithinPartitions("id", "text")


def partition_starts(frame: DataFrame, partition: str, amount: str, start: str) -> DataFrame:
    """One row per partition number with the sum of ``amount`` over all earlier partitions.

    It has as many rows as the data had partitions, so it may be broadcast and
    summed up in one task.
    """
    before = Window.orderBy(partition).rowsBetween(Window.unboundedPreceding, -1)
    totals = frame.groupBy(partition).agg(F.sum(amount).alias(amount))
    return totals.select(partition, F.coalesce(F.sum(amount).over(before), F.lit(0)).alias(start))
