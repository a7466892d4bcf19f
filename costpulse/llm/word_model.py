"""Word trigram model of trusted text, kept and applied as tables that grow with the text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.llm.batches import text_slices
from costpulse.llm.divergence import word_codes
from costpulse.llm.storage import stored

#: Stand before and after each text in place of words' hashes.
START, END = 0x2545F4914F6CDD1D, 0x1B873593CC9E2D51
TURN = 21
WORDS = ["a", "b", "c"]


def discounts(counts: DataFrame) -> list[float]:
    """Discounts of n-grams seen once, twice, and more often, from how many are seen 1 to 4 times."""
    times = {r.n: r.grams for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("grams")).collect()}
    n1, n2, n3, n4 = (times.get(i, 0) for i in range(1, 5))
    if not (n1 and n2 and n3 and n4):
        return [0.5, 1.0, 1.5]
    y = n1 / (n1 + 2 * n2)
    found = 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3
    return [min(max(d, 0.05), i + 0.95) for i, d in enumerate(found)]


def _turned(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << np.uint64(bits)) | (values >> np.uint64(64 - bits))


def gram(words: list[str]) -> Column:
    """The code of an n-gram, from the columns with its words' hashes."""
    code = F.col(words[-1])
    for i, word in enumerate(reversed(words[:-1]), 1):
        code = code.bitwiseXOR(F.shiftleft(word, TURN * i).bitwiseOR(F.shiftrightunsigned(word, 64 - TURN * i)))
    return code


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each word and the two before it, and its text number; an end mark follows each text."""
    codes, owner, distinct = word_codes(texts)
    hashes = pd.util.hash_array(np.array(distinct.to_pylist(), object), categorize=False)
    ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
    c = np.insert(hashes[codes], ends, np.uint64(END))
    owner = np.insert(owner, ends, np.arange(len(texts)))
    before = [np.full(len(c), START, np.uint64) for _ in range(2)]
    for i, words in enumerate(before, 1):
        words[i:] = np.where(owner[i:] == owner[:-i], c[:-i], np.uint64(START))
    return before[1], before[0], c, owner


def count_trigrams(texts: DataFrame) -> DataFrame:
    """(a, b, c, n0, n1): how often each three words follow each other in the texts of either ``half``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            *words, owner = word_hashes(batch.column("text"))
            half = batch.column("half").to_numpy()[owner]
            columns = [*(w.view(np.int64) for w in words), 1 - half, half]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[*WORDS, "n0", "n1"])

    rows = texts.select("text", "half").mapInArrow(counted, "a bigint, b bigint, c bigint, n0 bigint, n1 bigint")
    return rows.groupBy(*WORDS).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def word_model(trigrams: DataFrame) -> tuple[DataFrame, list[float]]:
    """(gram, w0, w1, u0, u1), and the logarithm of an unseen word's probability, for a model of each half.

    Interpolated modified Kneser-Ney. Backing off is written as a sum: the
    logarithm of a word's probability is that of an unseen word plus the weights of
    the n-grams that end in the word and of those before it, n-grams that the model
    lacks weighing nothing. One lookup per n-gram then scores a text. ``u0`` and
    ``u1`` are the weights of single words, whatever stands before them.
    """
    orders = {3: stored(trigrams, "trigrams")}
    for k in (2, 1):
        seen = [F.sum((F.col(n) > 0).cast("bigint")).alias(n) for n in ("n0", "n1")]
        orders[k] = stored(orders[k + 1].groupBy(*WORDS[3 - k :]).agg(*seen), f"word-counts-{k}")
    vocabulary = orders[1].count() + 1
    weights, unseen, lower = [], [], None
    none = [F.lit(0.0).alias(f"u{i}") for i in (0, 1)]
    for k in (1, 2, 3):
        words = WORDS[3 - k :]
        cuts = []
        for n in ("n0", "n1"):
            d1, d2, d3 = discounts(orders[k].select(F.col(n).alias("n")))
            cuts.append(F.when(F.col(n) == 0, 0.0).when(F.col(n) == 1, d1).when(F.col(n) == 2, d2).otherwise(d3))
        sums = [F.sum(f"n{i}").alias(f"total{i}") for i in (0, 1)] + [F.sum(cuts[i]).alias(f"freed{i}") for i in (0, 1)]
        totals = orders[k].groupBy(*words[:-1]).agg(*sums)
        free = [F.when(F.col(f"total{i}") > 0, F.col(f"freed{i}") / F.col(f"total{i}")).otherwise(1.0) for i in (0, 1)]
        own = [F.when(F.col(f"total{i}") > 0, (F.col(f"n{i}") - cuts[i]) / F.col(f"total{i}")).otherwise(0.0) for i in (0, 1)]
        if k == 1:
            base = [x / vocabulary for x in totals.select(*free).first()]
            unseen = np.log(base).tolist()
            terms = orders[1].crossJoin(F.broadcast(totals))
            back = [F.lit(x) for x in base]
        else:
            terms = orders[k].join(totals, words[:-1]).join(lower, words[1:])
            back = [free[i] * F.col(f"lower{i}") for i in (0, 1)]
            # What precedes every text counts once a text, and so does the end mark.
            starts = F.col(words[0]) == START
            for word in words[1:-1]:
                starts &= F.col(word) == START
            place = F.when(starts, F.lit(END)).otherwise(gram(words[:-1]))
            weights.append(totals.select(place.alias("gram"), *(F.log(free[i]).alias(f"w{i}") for i in (0, 1)), *none))
        p = [own[i] + back[i] for i in (0, 1)]
        found = terms.select(*words, *(p[i].alias(f"lower{i}") for i in (0, 1)), *(F.log(p[i] / back[i]).alias(f"w{i}") for i in (0, 1)))
        lower = stored(found, f"word-weights-{k}") if k < 3 else found
        single = [F.col(f"w{i}").alias(f"u{i}") for i in (0, 1)] if k == 1 else none
        weights.append(lower.select(gram(words).alias("gram"), "w0", "w1", *single))
        lower = lower.select(*words, "lower0", "lower1")
    table = weights[0]
    for other in weights[1:]:
        table = table.unionByName(other)
    return table.groupBy("gram").agg(*(F.sum(w).alias(w) for w in ("w0", "w1", "u0", "u1"))), unseen


def text_grams(texts: DataFrame) -> DataFrame:
    """(text_key, gram, n, n_words): each text's n-grams of one to three words; the end mark's row has the number of words."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            a, b, c, owner = word_hashes(batch.column("text"))
            pairs = c ^ _turned(b, TURN)
            codes, owners = np.concatenate([c, pairs, pairs ^ _turned(a, 2 * TURN)]), np.tile(owner, 3)
            order = np.lexsort((codes, owners))
            codes, owners = codes[order], owners[order]
            first = np.flatnonzero(np.r_[True, (codes[1:] != codes[:-1]) | (owners[1:] != owners[:-1])])
            n = np.diff(np.r_[first, len(codes)])
            codes, owners = codes[first], owners[first]
            words = np.where(codes == END, np.bincount(owner, minlength=batch.num_rows)[owners], 0)
            columns = [batch.column("text_key").to_numpy()[owners], codes.view(np.int64), n.astype(np.int32), words.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["text_key", "gram", "n", "n_words"])

    return texts.select("text", "text_key").mapInArrow(listed, "text_key bigint, gram bigint, n int, n_words int")


def word_scores(texts: DataFrame, learnt: DataFrame) -> DataFrame:
    """(text_key, score0, score1, single0, single1): the mean logarithm of a word's probability under a model of each half of ``learnt``.

    ``single0`` and ``single1`` take each word by itself.
    """
    model, unseen = word_model(count_trigrams(learnt))
    found = text_grams(texts).join(model.hint("merge"), "gram")
    weights = {"w0": "score0", "w1": "score1", "u0": "single0", "u1": "single1"}
    sums = found.groupBy("text_key").agg(F.sum("n_words").alias("words"), *(F.sum(F.col("n") * F.col(w)).alias(w) for w in weights))
    return sums.select("text_key", *((F.col(w) / F.col("words") + unseen[int(w[1])]).alias(name) for w, name in weights.items()))
