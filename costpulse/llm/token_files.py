"""Training-ready token files: every document's ids in id order, in compressed pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.llm import patched_frames
from costpulse.llm.batches import text_slices
from costpulse.llm.ordering import in_id_order, partition_starts
from costpulse.llm.tokens import word_encoder

PAGE_SCHEMA = (
    "part int, page int, part_start bigint, n_tokens bigint, doc_ids array<bigint>, "
    "doc_ends array<bigint>, ids binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    page_tokens: int = 1 << 18,
) -> None:
    """Encode all texts and write their ids, each followed by ``end_id``, to ``folder``.

    Documents follow in ascending id order (null first, rows of one id ordered by
    text); a null text counts as empty. Each row written is one page: at least
    ``page_tokens`` ids of whole documents (fewer at the end of a partition) as
    patched frames of reference, with the documents' ids and ends. Other columns
    of ``docs`` are ignored. An empty table gives an empty folder.
    """

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = word_encoder(tokenizer), TaskContext.get().partitionId()
        held: list[tuple[list, np.ndarray, np.ndarray]] = []
        page = start = 0

        def row() -> pa.RecordBatch:
            sizes = np.concatenate([np.diff(ends, prepend=0) for _, _, ends in held])
            values = np.concatenate([ids for _, ids, _ in held])
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([page], pa.int32()),
                    pa.array([start], pa.int64()),
                    pa.array([len(values)], pa.int64()),
                    pa.array([[i for ids, _, _ in held for i in ids]], pa.list_(pa.int64())),
                    pa.array([np.cumsum(sizes)], pa.list_(pa.int64())),
                    pa.array([patched_frames.encode(values)], pa.binary()),
                ],
                names=["part", "page", "part_start", "n_tokens", "doc_ids", "doc_ends", "ids"],
            )

        for batch in text_slices(batches, "text", 4 << 20):
            ids, ends = encoder.encode(batch.column("text"), end_id)
            held.append((batch.column("id").to_pylist(), ids, ends))
            size = sum(len(x) for _, x, _ in held)
            if size >= page_tokens:
                yield row()
                held, page, start = [], page + 1, start + size
        if held:
            yield row()

    in_id_order(docs, id_column, text_column).mapInArrow(pages, PAGE_SCHEMA).write.option(
        "compression", "none"
    ).option("parquet.block.size", 8 << 20).parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of token files: id, ids before it in all files, number of ids, and the ids.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                values = patched_frames.decode(row["ids"]).astype("<u4", copy=False)
                ends = np.array(row["doc_ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int64))
                ids = pa.Array.from_buffers(
                    pa.large_binary(), len(ends), [None, offsets, pa.py_buffer(values)]
                )
                columns = [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["start"]),
                    pa.array(ends - starts),
                    ids.cast(pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids"])

    pages = spark.read.schema(PAGE_SCHEMA).parquet(folder)
    starts = partition_starts(pages, "part", "n_tokens", "before")
    return (
        pages.join(F.broadcast(starts), "part")
        .select("doc_ids", "doc_ends", "ids", (F.col("part_start") + F.col("before")).alias("start"))
        .mapInArrow(documents, DOCUMENT_SCHEMA)
    )
