"""Ranked search over an inverted index of all documents, by block-max MaxScore.

The index is a table of shards. A shard covers some megabytes of text and holds, for
each term, its documents and frequencies in compressed blocks, each with the greatest
frequency and the smallest document length in it. These bound every score in a block
without global statistics, so that shards can be added later.

A search takes the queries in blocks of bounded size. Each task goes through its shards
with the best documents found so far: once they are good enough, terms that cannot lift
a document above the worst of them are only looked up for documents that other terms
found, and only in blocks whose bounds leave a chance. Spark merges the tasks' results.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from costpulse.llm.batches import ragged, text_slices, utf8_parts
from costpulse.llm.storage import stored

SHARD_BYTES = 12 << 20
BLOCK_POSTINGS = 128
#: Query terms that one pass over the index serves.
PASS_TERMS = 400_000
NO_ID = -(1 << 63)

#: Parts of a shard that are arrays of unsigned 32-bit integers.
TABLES = ("lengths", "df", "blocks", "first", "ends", "top_tf", "least_length")
INDEX = StructType(
    [StructField("ids", ArrayType(LongType())), StructField("n_docs", LongType()), StructField("n_terms", LongType())]
    + [StructField("terms", ArrayType(StringType()))]
    + [StructField(c, BinaryType()) for c in (*TABLES, "postings")]
)
HITS = StructType([StructField("query", IntegerType()), StructField("doc", LongType()), StructField("score", LongType())])


def _plain_bytes() -> bytes:
    """What each byte becomes: A-Z lower case, other ASCII but letters and digits a space."""
    return bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_codes(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct terms of ``texts``, and for each occurrence its term's and its text's number."""
    data, offsets = utf8_parts(texts)
    plain = pa.py_buffer(data.tobytes().translate(_plain_bytes()))
    rows = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets.tobytes()), plain])
    split = pc.ascii_split_whitespace(rows)
    row = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy()
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    held = codes != empty
    return coded.dictionary, codes[held], row[held]


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values in seven bits a byte, the last byte of each below 128, and where each ends."""
    sizes = 1 + sum((values >> (7 * k) > 0).astype(np.int64) for k in range(1, 5))
    ends = np.cumsum(sizes)
    out = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        there = sizes > k
        more = (sizes[there] > k + 1) * 128
        out[(ends - sizes)[there] + k] = (values[there] >> (7 * k) & 127) + more
    return out, ends


def from_varints(data: np.ndarray) -> np.ndarray:
    last = np.flatnonzero(data < 128)
    first = np.concatenate([[0], last[:-1] + 1])
    place = np.arange(len(data)) - np.repeat(first, last - first + 1)
    return np.add.reduceat((data & 127).astype(np.int64) << (7 * place), first) if len(last) else last


def _shard(ids: pa.Array, texts: pa.Array) -> list:
    """One row of the index."""
    terms, codes, row = term_codes(texts)
    lengths = np.bincount(row, minlength=len(texts))
    pairs, tf = np.unique(codes.astype(np.int64) * len(texts) + row, return_counts=True)
    term, doc = np.divmod(pairs, max(1, len(texts)))
    df = np.bincount(term, minlength=len(terms))
    place = np.arange(len(term)) - np.repeat(np.cumsum(df) - df, df)
    heads = np.flatnonzero(place % BLOCK_POSTINGS == 0)
    gaps = np.diff(doc, prepend=0)
    gaps[heads] = doc[heads]
    packed, ends = to_varints(np.column_stack([gaps, tf]).ravel())
    last = np.append(heads[1:], len(term)) - 1 if len(heads) else heads
    counted = np.cumsum(-(-df // BLOCK_POSTINGS))
    tables = [
        lengths,
        df,
        counted,
        doc[heads],
        ends[2 * last + 1],
        np.maximum.reduceat(tf, heads) if len(heads) else heads,
        np.minimum.reduceat(lengths[doc], heads) if len(heads) else heads,
    ]
    return [ids.to_pylist(), int((lengths > 0).sum()), int(lengths.sum()), terms.to_pylist(),
            *[t.astype("<u4").tobytes() for t in tables], packed.tobytes()]


def build_index(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Index all whole texts; the table is stored in the session's checkpoint folder.

    A null text has no terms. Other columns are ignored, whatever their names.
    """

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SHARD_BYTES):
            row = _shard(batch.column("id"), batch.column("text"))
            yield pa.RecordBatch.from_pylist([dict(zip(INDEX.names, row))], schema=ARROW_INDEX)

    chosen = docs.select(docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"))
    return stored(chosen.mapInArrow(shards, INDEX), "search-index", 16 << 20)


ARROW_INDEX = pa.schema(
    [("ids", pa.list_(pa.int64())), ("n_docs", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.string()))]
    + [(c, pa.binary()) for c in INDEX.names[4:]]
)


def impact(tf: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """How much a term that occurs ``tf`` times adds to a document of this norm, per unit of weight."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * norm)


class Shard:
    """One row of the index, opened for searching."""

    def __init__(self, row: dict, n_docs: int, n_terms: int):
        number = {c: np.frombuffer(row[c], "<u4").astype(np.int64) for c in TABLES if c != "df"}
        self.ids = row["ids"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
        self.terms = row["terms"]
        self.norms = 50 + 50 * number["lengths"] * n_docs // n_terms
        self.data = np.frombuffer(row["postings"], np.uint8)
        self.blocks = np.concatenate([[0], number["blocks"]])
        self.first, self.ends = number["first"], np.concatenate([[0], number["ends"]])
        self.top = impact(number["top_tf"], 50 + 50 * number["least_length"] * n_docs // n_terms)
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The documents in some blocks and what the blocks' term adds to each."""
        starts, sizes = self.ends[blocks], self.ends[blocks + 1] - self.ends[blocks]
        gaps, tf = from_varints(self.data[ragged(starts, sizes)]).reshape(-1, 2).T
        # A block's first gap is its first document, so what earlier blocks summed up is taken off again.
        bytes_before = np.cumsum(sizes) - sizes
        values_before = np.concatenate([[0], np.cumsum(self.data[ragged(starts, sizes)] < 128)])[bytes_before] // 2
        summed = np.cumsum(gaps)
        base = summed[values_before] - gaps[values_before]
        docs = summed - np.repeat(base, np.diff(np.append(values_before, len(gaps))))
        return docs, impact(tf, self.norms[docs])

    def whole_list(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        if term not in self.lists:
            self.lists[term] = self.unpack(np.arange(self.blocks[term], self.blocks[term + 1]))
        return self.lists[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that may be among the best ``k`` and score ``floor`` or more."""
        tops = np.array([self.top[self.blocks[t] : self.blocks[t + 1]].max() for t in terms]) * weights
        order = np.argsort(-tops, kind="stable")
        rest = np.cumsum(tops[order][::-1])[::-1]
        scores = np.zeros(len(self.ids), np.int64)
        found = None
        for i, at in enumerate(order):
            term, weight = int(terms[at]), weights[at]
            left = rest[i + 1] if i + 1 < len(rest) else 0
            if found is None:
                if i and len(scores) > k:
                    floor = max(floor, int(np.partition(scores, -k)[-k]))
                if rest[i] < floor:
                    found = np.flatnonzero(scores)
                else:
                    docs, adds = self.whole_list(term)
                    scores[docs] += weight * adds
                    continue
            found = found[scores[found] + rest[i] >= floor]
            here = np.arange(self.blocks[term], self.blocks[term + 1])
            block = np.searchsorted(self.first[here], found, side="right") - 1
            chance = np.where(block >= 0, self.top[here][block], 0) * weight
            open_to = scores[found] + chance + left >= floor
            found, block = found[open_to], block[open_to]
            wanted = here[np.unique(block[block >= 0])]
            if len(wanted):
                docs, adds = self.unpack(wanted)
                kept = np.isin(docs, found, assume_unique=True)
                scores[docs[kept]] += weight * adds[kept]
        found = np.flatnonzero(scores) if found is None else found
        found = found[(scores[found] >= max(floor, 1))]
        return self.ids[found], scores[found]


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores, equal ones by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search_pass(index: DataFrame, wanted: pa.Table, k: int) -> DataFrame:
    """The best documents of every task for the (query, term) rows of ``wanted``."""
    totals = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = int(totals[0] or 0), int(totals[1] or 0)
    coded = wanted.column("term").combine_chunks().dictionary_encode()
    vocabulary = coded.dictionary

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                place = pc.index_in(vocabulary, batch.column("terms")[i].values).to_numpy(zero_copy_only=False)
                known = np.flatnonzero(~np.isnan(place))
                df = np.frombuffer(batch.column("df")[i].as_py(), "<u4").astype(np.int64)
                yield pa.record_batch([pa.array(known), pa.array(df[place[known].astype(np.int64)])], ["term", "df"])

    counted = index.select("terms", "df").mapInArrow(frequencies, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df"))
    df = {r["term"]: r["df"] for r in counted.collect()}
    weight = np.array(
        [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) if t in df else 0 for t in range(len(vocabulary))], np.int64
    )
    query, term = wanted.column("query").to_numpy(), coded.indices.to_numpy()
    order = np.argsort(query, kind="stable")
    query, term = query[order], term[order]
    numbers, starts = np.unique(query, return_index=True)
    queries = index.sparkSession.sparkContext.broadcast((vocabulary, weight, numbers, np.split(term, starts[1:])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weight, numbers, terms = queries.value
        held = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(numbers)
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                shard = Shard({c: v.values if c in ("ids", "terms") else v.as_py() for c, v in row.items()}, n_docs, n_terms)
                place = pc.fill_null(pc.index_in(vocabulary, shard.terms), -1).to_numpy(zero_copy_only=False)
                for q, own in enumerate(terms):
                    own = own[(place[own] >= 0) & (weight[own] > 0)]
                    if len(own):
                        ids, scores = held[q]
                        floor = int(scores[-1]) if len(scores) == k else 0
                        more = shard.search(place[own], weight[own], k, floor)
                        held[q] = best(np.append(ids, more[0]), np.append(scores, more[1]), k)
        sizes = [len(ids) for ids, _ in held]
        if sum(sizes):
            ids, scores = (np.concatenate(part) for part in zip(*held))
            yield pa.record_batch([pa.array(np.repeat(numbers, sizes).astype(np.int32)), pa.array(ids), pa.array(scores)], HITS.names)

    searchable = index.where("n_terms > 0").select([c for c in INDEX.names if c not in ("n_docs", "n_terms", "df")])
    return searchable.mapInArrow(search, HITS)


def rank(
    index: DataFrame, queries: DataFrame, k: int = 50, query_column: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The ``k`` best documents of every query: the query's id, ``rank`` from 1, ``doc_id`` and ``score``.

    Rows with the same query id, null included, are one query with the terms of all of them. A
    query without terms, or whose terms no document has, has no rows. Equal scores go by
    ascending document id, null first. Documents with the same id are ranked one by one.
    """

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            names, codes, row = term_codes(batch.column("text"))
            yield pa.record_batch([batch.column("id").take(pa.array(row)), names.take(pa.array(codes)).cast(pa.string())], ["id", "term"])

    kind = queries.schema[query_column].dataType
    chosen = queries.select(queries[query_column].alias("id"), queries[text_column].cast("string").alias("text"))
    schema = StructType([StructField("id", kind), StructField("term", StringType())])
    wanted = stored(chosen.mapInArrow(terms, schema).distinct(), "query-terms")
    passes = max(1, -(-wanted.count() // PASS_TERMS))
    hits = None
    for number in range(passes):
        rows = wanted.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == number).toArrow()
        ids = rows.column("id").combine_chunks().dictionary_encode(null_encoding="encode")
        part = _search_pass(index, pa.table({"query": ids.indices, "term": rows.column("term")}), k)
        names = queries.sparkSession.createDataFrame(
            pa.table({"query": pa.array(range(len(ids.dictionary)), pa.int32()), "id": ids.dictionary}),
            schema=StructType([StructField("query", IntegerType()), StructField("id", kind)]),
        )
        part = part.join(F.broadcast(names), "query")
        hits = part if hits is None else hits.unionByName(part)
    order = Window.partitionBy("id").orderBy(F.desc("score"), "doc")
    ranked = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    doc = F.when(F.col("doc") != NO_ID, F.col("doc")).alias("doc_id")
    return ranked.select(F.col("id").alias(query_column), "rank", doc, "score")
