"""Near-duplicate vectors: exact cosine links within a label, with most products cut short."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.llm.components import connected_components
from costpulse.llm.storage import stored

TILE_SCHEMA = "tile bigint, label string, size int, low double, high double, ids binary, copies binary, vectors binary"


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes (columns) of the unit vectors of one length, by falling variance, over all rows."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
            total += unit.T @ unit
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "x"])

    sums = vectors.where(F.size("vector") == size).mapInArrow(products, "at bigint, x double")
    total = np.zeros(size * size)
    for row in sums.groupBy("at").agg(F.sum("x").alias("x")).collect():  # size * size numbers
        total[row.at] = row.x
    return np.linalg.eigh(total.reshape(size, size))[1][:, ::-1]


def compare_tiles(a: np.ndarray, b: np.ndarray, threshold: float, steps: tuple[int, ...] = (8, 16, 32)) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of two tiles of unit vectors, in principal axes, whose cosine may reach ``threshold``.

    The product is summed over leading dimensions first. What the rest can add is
    at most the product of the two remainders' norms, so pairs that cannot reach
    the threshold any more drop out before the next dimensions are read.
    """
    slack = 1e-9
    first = steps[0]
    rest_a = np.sqrt(np.maximum(0, 1 - np.cumsum(a * a, axis=1)))
    rest_b = np.sqrt(np.maximum(0, 1 - np.cumsum(b * b, axis=1)))
    k = min(first, a.shape[1])
    part = a[:, :k] @ b[:, :k].T
    i, j = np.nonzero(part + np.outer(rest_a[:, k - 1], rest_b[:, k - 1]) >= threshold - slack)
    part = part[i, j]
    for stop in [*(s for s in steps[1:] if s < a.shape[1]), a.shape[1]]:
        if stop > k and len(i):
            part = part + np.einsum("ij,ij->i", a[i, k:stop], b[j, k:stop])
            alive = part + rest_a[i, stop - 1] * rest_b[j, stop - 1] >= threshold - slack
            i, j, part, k = i[alive], j[alive], part[alive], stop
    return i, j


def spanning_labels(i: np.ndarray, j: np.ndarray, names_a: np.ndarray, names_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest name that each row reaches through the pairs (i, j)."""
    low_a, low_b = names_a.copy(), names_b.copy()
    while True:
        before = low_a.copy(), low_b.copy()
        np.minimum.at(low_a, i, low_b[j])
        np.minimum.at(low_b, j, low_a[i])
        if np.array_equal(low_a, before[0]) and np.array_equal(low_b, before[1]):
            return low_a, low_b


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    threshold: float = 0.93,
    tile_rows: int = 1024,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``.

    Two rows link when their labels are equal and not null, their vectors equally
    long, and their cosine in double precision is at least ``threshold`` (above 0).
    A vector that is null, empty, zero, or holds a null, NaN or infinite component
    links with nothing. ``n_links`` counts the other rows linked directly, copies
    included; ``component_id`` is the smallest id that links lead to, the row's own
    included, and ``kept`` marks the rows that carry that id.

    Equal vectors of a label are compared once. Ordered along the first principal
    axis, they are cut into tiles; unit vectors that link are at most
    sqrt(2 - 2 * threshold) apart, so only tiles within that distance meet. Each pair
    of tiles is one row of work, whatever share of the table a label holds, and
    returns sums and a spanning set of links, not its pairs. An id that repeats
    keeps its rows; one that is null counts as the largest.
    """
    everything = 2**63 - 1
    chosen = vectors.select(
        vectors[id_column].cast("bigint").alias("id"),
        vectors[label_column].cast("string").alias("label"),
        vectors[vector_column].cast("array<double>").alias("vector"),
    )
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = chosen.select("id", "label", F.when(usable, F.col("vector")).alias("vector"))
    classes = stored(
        rows.where("vector is not null")
        .groupBy("label", "vector")
        .agg(F.coalesce(F.min("id"), F.lit(everything)).alias("class"), F.count("*").alias("copies"))
        .withColumn("node", F.xxhash64("label", "vector")),
        "vector-classes",
    )
    sizes = [r[0] for r in classes.select(F.size("vector")).distinct().collect()]
    axes = {n: principal_axes(classes, n) for n in sizes}

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lead = [float(np.dot(v, axes[len(v)][:, 0]) / np.linalg.norm(v)) for v in map(np.array, batch.column("vector").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lead, pa.float64())], names=[*batch.schema.names, "lead"])

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []

        def tile() -> pa.RecordBatch:
            raw = np.array([r["vector"] for r in held], "<f8")
            names = np.array([r["node"] for r in held], "<i8")
            copies = np.array([r["copies"] for r in held], "<i8")
            values = [names[0], held[0]["label"], raw.shape[1], held[0]["lead"], held[-1]["lead"], names.tobytes(), copies.tobytes(), raw.tobytes()]
            kinds = [pa.int64(), pa.string(), pa.int32(), pa.float64(), pa.float64(), *[pa.binary()] * 3]
            names_ = ["tile", "label", "size", "low", "high", "ids", "copies", "vectors"]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names_)

        for batch in batches:
            for row in batch.to_pylist():
                if held and (len(held) == tile_rows or row["label"] != held[0]["label"] or len(row["vector"]) != len(held[0]["vector"])):
                    yield tile()
                    held = []
                held.append(row)
        if held:
            yield tile()

    fields = "label string, vector array<double>, class bigint, copies bigint, node bigint"
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = stored(
        classes.mapInArrow(projected, f"{fields}, lead double")
        .withColumn("size", F.size("vector"))
        .repartitionByRange(partitions, "label", "size", "lead", "node")
        .sortWithinPartitions("label", "size", "lead", "node")
        .mapInArrow(tiled, TILE_SCHEMA),
        "vector-tiles",
    )
    reach = float(np.sqrt(max(0.0, 2 - 2 * threshold))) + 1e-9

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = (np.frombuffer(row[f"vectors_{x}"], "<f8").reshape(-1, row["size"]) for x in "ab")
                names_a, names_b = (np.frombuffer(row[f"ids_{x}"], "<i8") for x in "ab")
                copies_a, copies_b = (np.frombuffer(row[f"copies_{x}"], "<i8") for x in "ab")
                a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
                turned = [v @ axes[row["size"]] for v in (a, b)]
                i, j = compare_tiles(*turned, threshold)
                same = row["tile_a"] == row["tile_b"]
                sure = np.einsum("ij,ij->i", a[i], b[j]) >= threshold
                sure &= i < j if same else True
                i, j = i[sure], j[sure]
                linked_a = np.bincount(i, copies_b[j], len(a)).astype(np.int64)
                linked_b = np.bincount(j, copies_a[i], len(b)).astype(np.int64)
                if same:
                    low_a, _ = spanning_labels(np.concatenate([i, j]), np.concatenate([j, i]), names_a, names_b)
                    columns = [names_a, linked_a + linked_b, low_a]
                else:
                    low_a, low_b = spanning_labels(i, j, names_a, names_b)
                    columns = [np.concatenate(x) for x in ((names_a, names_b), (linked_a, linked_b), (low_a, low_b))]
                some = columns[1] > 0
                yield pa.RecordBatch.from_arrays([pa.array(x[some]) for x in columns], names=["node", "n", "low"])

    meta = tiles.select("tile", "label", "size", "low", "high")
    other = meta.toDF(*[f"{c}_b" for c in meta.columns])
    near = meta.join(other, (meta["label"] == other["label_b"]) & (meta["size"] == other["size_b"])).where(
        (F.col("tile") <= F.col("tile_b")) & (F.col("low_b") - F.col("high") <= reach) & (F.col("low") - F.col("high_b") <= reach)
    ).select(F.col("tile").alias("tile_a"), "tile_b", "size")
    for side in "ab":
        near = near.join(tiles.select(*[F.col(c).alias(f"{c}_{side}") for c in ("tile", "ids", "copies", "vectors")]), f"tile_{side}")
    links = stored(near.repartition(partitions, "tile_a", "tile_b").mapInArrow(matched, "node bigint, n bigint, low bigint"), "vector-links")

    components = connected_components(links.select("node", "low"))
    rooted = (
        classes.join(links.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
        .join(components, "node", "left")
        .select("node", "class", "copies", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("component", "node").alias("root"))
    )
    smallest = rooted.groupBy("root").agg(F.min("class").alias("component_id"))
    found = stored(
        rooted.join(smallest, "root").select("node", "component_id", (F.col("n") + F.col("copies") - 1).alias("n_links")),
        "vector-components",
    )
    keyed = rows.select("id", F.when(F.col("vector").isNotNull(), F.xxhash64("label", "vector")).alias("node"))
    component = F.coalesce(F.nullif("component_id", F.lit(everything)), F.col("id"))
    return keyed.join(found, "node", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )
