"""Toxicity by compression: text that a dictionary of toxic writing shortens more than one of ordinary writing.

Two Zstandard dictionaries are built from labelled texts: one of openings of words that
toxic texts have far more often than others, one of the most common ordinary words. Each
word of a document is a window that both compress. How much shorter the toxic dictionary
makes a window of some length is counted in labelled texts that neither dictionary has
seen; these counts say how strongly each saving speaks for a toxic text, and a logistic
curve turns the sum over a document into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costpulse.llm.batches import text_slices
from costpulse.llm.lexical_search import term_codes
from costpulse.llm.storage import stored

#: Windows are compressed behind this text, which both dictionaries hold: Zstandard keeps very short inputs as they are.
LEAD_IN = b"=-~-=-~-=-~-=-~-"
#: Two bytes a letter: a reference costs about three, so that even short words can be shortened.
SPELLING = "utf-16-le"
WINDOW_CHARS = 40
OPENINGS = (5, 6, 7)
#: Words are letters and digits; all ASCII signs part them.
NOT_IN_WORDS = r"[\x00-/:-@\[-`{-\x7F]+"
#: A toxic opening is this many times as frequent in toxic texts, and in this share of them.
MIN_LIFT, MIN_SHARE, MIN_TEXTS = 20.0, 0.02, 3
COMMON_WORDS = 600
LENGTHS, SAVINGS = 30, 40
#: Weight of one window below which it says nothing.
MIN_WEIGHT = 0.7


@dataclass
class Model:
    """Two dictionaries, the weight of each (length, saving), and the logistic curve over a text's sum."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0


class Savings:
    """Measures windows with both dictionaries."""

    def __init__(self, model: Model):
        import zstandard

        settings = zstandard.ZstdCompressionParameters(
            window_log=14, hash_log=14, chain_log=14, search_log=7, min_match=3, target_length=256,
            strategy=zstandard.STRATEGY_BTULTRA2,
            format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=0, write_checksum=0, write_dict_id=0)
        self.compressors = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)
            for d in (model.ordinary, model.toxic)
        ]

    def cells(self, windows: list[str]) -> np.ndarray:
        """Each window's length and saving, as one number."""
        if not windows:
            return np.zeros(0, np.int64)
        framed = [LEAD_IN + f" {w} ".encode(SPELLING, "replace") for w in windows]
        sizes = []
        for compressor in self.compressors:
            done = compressor.multi_compress_to_buffer(framed)
            sizes.append(np.fromiter((len(done[i]) for i in range(len(done))), np.int64, len(done)))
        length = (np.fromiter(map(len, framed), np.int64, len(framed)) - len(LEAD_IN)) // 2
        saving = np.clip(sizes[0] - sizes[1], -10, SAVINGS - 11) + 10
        return np.minimum(length, LENGTHS - 1) * SAVINGS + saving

    def of_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The cells of all windows of ``words``, and each window's word: long words have several windows."""
        parts = [(w,) if len(w) <= WINDOW_CHARS else [w[i : i + WINDOW_CHARS] for i in range(0, len(w), WINDOW_CHARS)] for w in words]
        return self.cells([p for part in parts for p in part]), np.repeat(np.arange(len(words)), [len(p) for p in parts])


def _text_sums(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches with the summed weights of each of their texts."""
    measure = Savings(model)
    for batch in text_slices(batches, "text"):
        words, codes, row = term_codes(batch.column("text"))
        cells, word = measure.of_words(words.to_pylist())
        weight = np.bincount(word, model.weights[cells], len(words))
        yield batch, np.bincount(row, weight[codes], batch.num_rows)


def _dictionaries(texts: DataFrame) -> tuple[bytes, bytes]:
    """Contents of the toxic and the ordinary dictionary; the end of each is cheapest to refer to."""
    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = sizes.get(1, 0), sizes.get(0, 0)
    words = F.array_distinct(F.split(F.lower("text"), NOT_IN_WORDS))
    each = texts.select("toxic", F.explode(words).alias("word")).where(F.length("word").between(1, WINDOW_CHARS))
    counted = each.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    counted = stored(counted, "word-labels")
    openings = F.array_distinct(F.array("word", *[F.left("word", F.lit(n)) for n in OPENINGS]))
    heads = each.select("toxic", F.explode(openings).alias("head"))
    lift = F.col("toxic") / max(1, n_toxic) / ((F.col("ordinary") + 1) / max(1, n_ordinary))
    often = F.col("toxic") >= max(MIN_TEXTS, MIN_SHARE * n_toxic)
    telling = heads.groupBy("head").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary"))
    pieces = [r["head"] for r in telling.where(often & (lift >= MIN_LIFT)).orderBy(F.desc("toxic"), F.desc(F.length("head")), "head").limit(200).collect()]
    kept: list[str] = []
    for piece in pieces:
        if not any(piece.startswith(k) or k.startswith(piece) for k in kept):
            kept.append(piece)
    common = [r["word"] for r in counted.orderBy(F.desc("ordinary"), "word").limit(COMMON_WORDS).collect()]
    shared = "".join(f" {w}" for w in common[::2]).encode(SPELLING) + LEAD_IN
    toxic = "".join(f" {w}" for w in reversed(kept)).encode(SPELLING)
    ordinary = "".join(f" {w}" for w in reversed(common[1::2])).encode(SPELLING)
    return shared + toxic, shared + ordinary[-len(toxic) :] if toxic else shared


def _logistic(sums: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the labels, by Newton's method with a slight pull to zero."""
    x = np.column_stack([sums, np.ones(len(sums))])
    fitted = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ fitted, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * fitted
        curve = (x.T * (p * (1 - p))) @ x + 0.01 * np.eye(2)
        fitted = fitted + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(max(fitted[0], 0.0)), float(fitted[1])


def learn(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, id_column: str = "doc_id", text_column: str = "text") -> Model:
    """Fit the model to the texts that ``labels`` (same id column, ``toxic`` 0 or 1) covers.

    At most about ``max_texts`` labelled texts are used, chosen by a hash of their id; half of
    them build the dictionaries, half weigh the savings. Null labels are left out.
    """
    known = labels.where(F.col("toxic").isin(0, 1)).select(F.col(id_column).alias("id"), F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, max_texts / max(1, known.count()))
    mixed = F.pmod(F.xxhash64("id"), F.lit(1_000_000))
    chosen = known.where(mixed < int(share * 1_000_000)).withColumn("half", mixed % 2).dropDuplicates(["id"])
    texts = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column].cast("string"), F.lit("")).alias("text"))
    sample = stored(texts.join(F.broadcast(chosen), "id").select("text", "toxic", "half"), "labelled-texts")
    toxic, ordinary = _dictionaries(sample.where("half = 0"))
    model = Model(toxic, ordinary, np.zeros(LENGTHS * SAVINGS))
    held = sample.where("half = 1")

    def cell_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = Savings(model)
        for batch in text_slices(batches, "text"):
            words, codes, row = term_codes(batch.column("text"))
            cells, word = measure.of_words(words.to_pylist())
            label = batch.column("toxic").to_numpy()
            for toxic in (0, 1):
                times = np.bincount(codes[label[row] == toxic], minlength=len(words))
                n = np.bincount(cells, times[word], LENGTHS * SAVINGS).astype(np.int64)
                there = np.flatnonzero(n)
                yield pa.record_batch([pa.array(there), pa.array(np.full(len(there), toxic)), pa.array(n[there])], ["cell", "toxic", "n"])

    counts = np.zeros((2, LENGTHS * SAVINGS))
    found = held.select("text", "toxic").mapInArrow(cell_counts, "cell bigint, toxic bigint, n bigint")
    for r in found.groupBy("cell", "toxic").agg(F.sum("n").alias("n")).collect():
        counts[r["toxic"], r["cell"]] = r["n"]
    totals = np.maximum(counts.sum(1), 1)
    prior = 3 * totals / totals.sum()
    rates = np.log((counts + prior[:, None]) / totals[:, None])
    model.weights = np.where(np.abs(rates[1] - rates[0]) < MIN_WEIGHT, 0.0, rates[1] - rates[0])

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, total in _text_sums(batches, model):
            yield pa.record_batch([pa.array(total), batch.column("toxic")], ["total", "toxic"])

    fitted = held.select("text", "toxic").mapInArrow(sums, "total double, toxic int").toPandas()
    model.slope, model.offset = _logistic(fitted["total"].to_numpy(), fitted["toxic"].to_numpy())
    return model


def with_toxicity(docs: DataFrame, model: Model, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, from 0 to 1, that each whole text is toxic.

    A null or empty text has no windows and gets the probability of a text that says nothing. A
    column named like ``score_column`` is replaced; all others stay as they are.
    """

    def scores(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in columns:
            batch = pa.record_batch([pa.Array.from_pandas(column, type=pa.large_string())], ["text"])
            done = [total for _, total in _text_sums([batch], model)]
            total = np.concatenate(done) if done else np.zeros(0)
            yield pd.Series(1 / (1 + np.exp(-np.clip(model.slope * total + model.offset, -500, 500))))

    return docs.withColumn(score_column, F.pandas_udf(scores, "double")(docs[text_column].cast("string")))
