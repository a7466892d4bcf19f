"""Quality classifier: perplexity under a character and a word model of trusted text, judged per language."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costpulse.llm.batches import text_slices, utf8_parts
from costpulse.llm.storage import stored
from costpulse.llm.word_model import discounts, word_scores

#: Characters fall into 32 classes, so an n-gram of order 4 is one of 2**20 and the character model has a fixed size.
ORDER, BITS = 4, 5
START, SPACE, DIGIT, STOP, SYMBOL, WIDE = 0, 27, 28, 29, 30, 31


def _classes() -> np.ndarray:
    """Class of each UTF-8 byte: letters a to z are 1 to 26 in either case; -1 for bytes inside a character."""
    table = np.full(256, SYMBOL, np.int64)
    for i in range(26):
        table[[ord("a") + i, ord("A") + i]] = 1 + i
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[ord("0") : ord("9") + 1] = DIGIT
    table[list(b".,;:!?'\"()-")] = STOP
    table[0x80:0xC0], table[0xC0:] = -1, WIDE
    return table


CLASSES = _classes()


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code of the n-gram that ends in each character, and the text number of each character.

    Start marks stand before each text.
    """
    data, offsets = utf8_parts(texts)
    classes = CLASSES[data]
    real = classes >= 0
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    classes = classes[real]
    codes = classes.copy()
    for back in range(1, ORDER):
        before = np.full(len(classes), START)
        before[back:] = np.where(owner[back:] == owner[:-back], classes[:-back], START)
        codes |= before << BITS * back
    return codes, owner


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n) over a table with a column ``text``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS * ORDER, np.int64)
        for batch in text_slices(batches, "text", 2 << 20):
            total += np.bincount(grams(batch.column("text"))[0], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["gram", "n"])

    return texts.select("text").mapInArrow(counted, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def probabilities(counts: DataFrame) -> DataFrame:
    """(gram, p) for every possible n-gram: p of its last character after the others.

    Interpolated modified Kneser-Ney: the highest order uses counts, lower orders
    the number of different characters that precede an n-gram. Each order is one
    join of the counts with the totals of their contexts, both spread by n-gram.
    """
    orders = {ORDER: counts}
    for order in range(ORDER - 1, 0, -1):
        kept = F.col("gram").bitwiseAND((1 << BITS * order) - 1)
        orders[order] = orders[order + 1].groupBy(kept.alias("gram")).agg(F.count("*").alias("n"))
    lower = None
    for order in range(1, ORDER + 1):
        d1, d2, d3 = discounts(orders[order])
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        context = F.shiftright("gram", BITS)
        totals = orders[order].groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(cut).alias("freed"))
        suffix = F.col("gram").bitwiseAND((1 << BITS * (order - 1)) - 1)
        every = counts.sparkSession.range(1 << BITS * order).select(
            F.col("id").alias("gram"), F.shiftright("id", BITS).alias("context")
        )
        own = F.coalesce((F.col("n") - cut) / F.col("total"), F.lit(0.0))
        back_off = F.coalesce(F.col("freed") / F.col("total"), F.lit(1.0))
        terms = (
            every.join(orders[order], "gram", "left")
            .join(totals, "context", "left")
            .select("gram", own.alias("own"), back_off.alias("back_off"), suffix.alias("suffix"))
        )
        if lower is None:
            terms = terms.withColumn("p_lower", F.lit(1 / (1 << BITS)))
        else:
            terms = terms.join(lower.select(F.col("gram").alias("suffix"), F.col("p").alias("p_lower")), "suffix")
        found = terms.select("gram", (F.col("own") + F.col("back_off") * F.col("p_lower")).alias("p"))
        lower = stored(found, f"probabilities-{order}")
    return lower


def perplexity(docs: DataFrame, keep: list[str], text_column: str, model: np.ndarray) -> DataFrame:
    """The columns ``keep`` in a struct ``row``, and each text's characters and perplexity per character."""
    shared = docs.sparkSession.sparkContext.broadcast(np.log(model).astype(np.float32))  # 4 MB

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            codes, owner = grams(batch.column("text"))
            sizes = np.bincount(owner, minlength=batch.num_rows)
            sums = np.bincount(owner, shared.value[codes], batch.num_rows)
            values = np.exp(-sums / np.maximum(sizes, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(sizes), pa.array(values, mask=sizes == 0)], names=["row", "n_chars", "perplexity"]
            )

    chosen = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), docs[text_column].cast("string").alias("text"))
    schema = chosen.select("row", F.lit(0).cast("bigint").alias("n_chars"), F.lit(0.0).alias("perplexity")).schema
    for field in schema:
        field.nullable = True
    return chosen.mapInArrow(scored, schema)


def classify(
    docs: DataFrame,
    trusted: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    quantile: float = 0.99,
    margin: float = 1.1,
    min_chars: int = 100,
) -> DataFrame:
    """(doc_id, lang, n_chars, perplexity, max_perplexity, word_perplexity, max_word_perplexity, single_perplexity,
    min_single_perplexity, kept) for every row of ``docs``.

    ``trusted`` holds the ids of the documents that the models learn from, all of
    them. Characters tell odd spelling, words tell odd vocabulary and order. A
    document is kept unless either perplexity exceeds ``margin`` times the given
    quantile among trusted documents of its language; a null language is one of
    its own, and a language without trusted text uses the quantile of all. A common
    word repeated over and over is never unlikely, so a document also fails when its
    words, each by itself, are likelier than in nearly all trusted ones. Texts
    shorter than ``min_chars`` vary too much to be judged and are kept, except that
    null and empty ones are not. Repeated ids each keep their row. Without any
    trusted text nothing longer is rejected. An empty table gives no rows.

    A word model knows the texts it learnt by heart. Each half of the trusted texts
    therefore has a model, which scores the other half; other texts get the mean.
    """
    ids = trusted.select(trusted[id_column].cast("bigint").alias("trusted_id")).where("trusted_id is not null").distinct()
    text_key = F.xxhash64(docs[text_column].cast("string"))
    texts = docs.select(
        docs[id_column].cast("bigint").alias("id"), docs[text_column].cast("string").alias("text"), text_key.alias("text_key")
    ).withColumn("half", F.col("text_key").bitwiseAND(1))
    # Texts move to the ids at every size, so that the cost of a small run tells that of a large one.
    learnt = texts.join(ids.hint("merge"), texts["id"] == ids["trusted_id"], "left_semi")
    counts = stored(count_grams(learnt), "gram-counts")
    table = probabilities(counts).toArrow()  # 2**20 rows, whatever the corpus
    model = np.empty(table.num_rows)
    model[table["gram"].to_numpy()] = table["p"].to_numpy()

    keyed = docs.select(
        docs[id_column].cast("bigint").alias("doc_id"),
        docs[lang_column].cast("string").alias("lang"),
        docs[text_column].cast("string").alias("text"),
        text_key.alias("text_key"),
    )
    spelt = perplexity(keyed, ["doc_id", "lang", "text_key"], "text", model).select("row.*", "n_chars", "perplexity")
    words = word_scores(texts, learnt)

    def perplexity_of(score: str) -> Column:
        first, second = F.col(f"{score}0"), F.col(f"{score}1")
        other_half = F.when(F.col("text_key").bitwiseAND(1) == 0, second).otherwise(first)
        return F.exp(-F.when(F.col("trusted_id").isNotNull(), other_half).otherwise((first + second) / 2))

    scored = stored(
        spelt.join(words, "text_key", "left")
        .join(ids, F.col("doc_id") == ids["trusted_id"], "left")
        .select(
            "doc_id",
            "lang",
            "n_chars",
            "perplexity",
            perplexity_of("score").alias("word_perplexity"),
            perplexity_of("single").alias("single_perplexity"),
            F.col("trusted_id").isNotNull().alias("trusted"),
        ),
        "perplexity",
    )
    judged = scored.where(F.col("trusted") & (F.col("n_chars") >= min_chars))
    measures = {
        "perplexity": F.percentile_approx("perplexity", quantile, 10000) * margin,
        "word_perplexity": F.percentile_approx("word_perplexity", quantile, 10000) * margin,
        "single_perplexity": F.percentile_approx("single_perplexity", 1 - quantile, 10000) / margin,
    }
    found = [limit.alias(f"limit_{name}") for name, limit in measures.items()]
    limits = judged.groupBy(F.col("lang").alias("limit_lang")).agg(*found)
    overall = judged.agg(*found).first()
    most, most_words, least = (
        F.coalesce(f"limit_{name}", F.lit(of_all).cast("double"), F.lit(none))
        for name, of_all, none in zip(measures, overall, (float("inf"), float("inf"), 0.0))
    )
    usual = (F.col("perplexity") <= most) & (F.col("word_perplexity") <= most_words) & (F.col("single_perplexity") >= least)
    passed = (F.col("n_chars") > 0) & ((F.col("n_chars") < min_chars) | usual)
    return scored.join(limits, scored["lang"].eqNullSafe(limits["limit_lang"]), "left").select(
        "doc_id",
        "lang",
        "n_chars",
        "perplexity",
        most.alias("max_perplexity"),
        "word_perplexity",
        most_words.alias("max_word_perplexity"),
        "single_perplexity",
        least.alias("min_single_perplexity"),
        F.coalesce(passed, F.lit(False)).alias("kept"),
    )
