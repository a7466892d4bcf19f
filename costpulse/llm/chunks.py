"""Documents in chunks of a few megabytes, which exchange facts about their contents.

A corpus-wide question about words or passages costs little when each chunk asks
once for all its documents: it sends one block of distinct keys to every shard of
the key space, and gets one block of answers back from each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from costpulse.llm.batches import text_slices, utf8_parts
from costpulse.llm.storage import stored



def store_chunks(
    docs: DataFrame, id_column: str, text_column: str, chunk_bytes: int, keep: list[str] | None = None
) -> DataFrame:
    """Write the texts as chunks of whole documents, at most ``chunk_bytes`` each or one longer document.

    The columns ``keep`` travel along as an array of structs, ``rows``.

    The table is stored, so that a chunk's number names the same documents in
    every later step. Null texts are empty.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in text_slices(batches, "text", chunk_bytes):
            data, offsets = utf8_parts(batch.column("text"))
            body = pa.compress(data.tobytes(), codec="zstd", asbytes=True) if len(data) else b""
            columns = [
                pa.array([number], pa.int64()),
                pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([offsets[1:].astype("<i8").tobytes()], pa.binary()),
                pa.array([body], pa.binary()),
                pa.array([len(data)], pa.int64()),
                pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), pa.concat_arrays([batch.column("row")])),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["chunk", "ids", "ends", "body", "n_bytes", "rows"])
            number += 1

    chosen = docs.select(
        docs[id_column].cast("bigint").alias("id"),
        docs[text_column].cast("string").alias("text"),
        F.struct(*[docs[c] for c in keep or [id_column]]).alias("row"),
    )
    schema = StructType(
        [
            StructField("chunk", LongType()),
            StructField("ids", ArrayType(LongType())),
            StructField("ends", BinaryType()),
            StructField("body", BinaryType()),
            StructField("n_bytes", LongType()),
            StructField("rows", ArrayType(chosen.schema["row"].dataType)),
        ]
    )
    return stored(chosen.mapInArrow(packed, schema), "chunks", 8 << 20)


def read_chunk(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a chunk as one byte array, and where each text ends."""
    ends = np.frombuffer(row["ends"], "<i8")
    size = int(ends[-1]) if len(ends) else 0
    data = pa.decompress(row["body"], decompressed_size=size, codec="zstd", asbytes=True) if size else b""
    return np.frombuffer(data, np.uint8), ends


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Chunks one at a time, as each may be large; ``rows`` stays an Arrow array."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {
                name: batch.column(name)[i].values if name == "rows" else batch.column(name)[i].as_py()
                for name in batch.schema.names
            }


def with_answers(chunks: DataFrame, answers: DataFrame) -> DataFrame:
    """Chunks with their ``answers`` (chunk, shard, block) as an array; a chunk has one per shard at most."""
    gathered = answers.groupBy("chunk").agg(F.collect_list(F.struct("shard", "block")).alias("answers"))
    return chunks.join(gathered, "chunk", "left")


def split_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each shard number with the places where it stands, in order."""
    order = np.argsort(shards, kind="stable")
    numbers, first = np.unique(shards[order], return_index=True)
    for number, places in zip(numbers.tolist(), np.split(order, first[1:])):
        yield number, places
