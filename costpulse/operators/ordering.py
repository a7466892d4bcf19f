"""Global row numbering without funnelling the table through one task.

``row_number()`` over a window with no partition moves every row into a single
partition. Instead the rows are range-partitioned and sorted by the ordering
keys, each row gets its partition id and in-partition index, the numbered rows
are checkpointed so every later read sees the same numbering, and one small
aggregate (one row per partition) gives each partition's starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.plans.workspace import checkpoint_folder

# monotonically_increasing_id() puts the partition id in the upper 31 bits and
# the record index inside the partition in the lower 33 bits.
_INDEX_BITS = 33
# The per-partition offsets are read to the driver; a partitioning finer than
# this is refused rather than shipped as a huge literal.
MAX_PARTITIONS = 100_000


def sorted_result(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Globally sort a small, already aggregated result.

    A range-partitioned sort samples its input in a separate job. Placed
    directly after window or aggregate stages, that sample would run those
    stages a second time; a round-robin exchange in front of the sort makes the
    sample read the exchange output instead. The exchange moves only the
    aggregated rows.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(1, n)).orderBy(*keys)


def with_global_position(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n numbering rows in ``order`` across the whole table.

    Rows tied on every ordering key get consecutive positions in an unspecified
    order. The result is checkpointed (reliably, in the session's checkpoint
    folder) so that executors lost later cannot renumber it.
    """
    checkpoint_folder(df.sparkSession)
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = max(1, min(n, MAX_PARTITIONS))
    numbered = (
        df.repartition(n)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_gp_id", F.monotonically_increasing_id())
    )
    # Writing a reliable checkpoint re-reads its input; keeping the numbered rows
    # cached until the checkpoint exists spares a second sort.
    cached = numbered.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        numbered = cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
    part = F.shiftright(F.col("_gp_id"), _INDEX_BITS)
    counts = numbered.groupBy(part.alias("_gp_part")).agg(F.count(F.lit(1)).alias("_gp_n")).collect()
    counts = sorted((int(r["_gp_part"]), int(r["_gp_n"])) for r in counts)
    starts = [0, *accumulate(c for _, c in counts)][:-1]
    if counts:
        offset_map = F.create_map(*[x for (p, _), s in zip(counts, starts) for x in (F.lit(p), F.lit(s))])
        offset = F.element_at(offset_map, part)
    else:
        offset = F.lit(0).cast("bigint")
    index = F.col("_gp_id").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))
    return numbered.withColumn(name, (offset + index + F.lit(1)).cast("bigint")).drop("_gp_id")
