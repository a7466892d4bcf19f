"""Quality rules: how far a document's characters and common words are from its language's."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from costpulse.llm.batches import strings, text_slices, utf8_parts
from costpulse.llm.storage import stored

#: Classes of UTF-8 bytes. Continuation bytes belong to the character before them.
CONTINUATION, SPACE, LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, OTHER, WIDE = range(9)
SYMBOLS = b"#*$%&|<>"
PIECE_BYTES = 1 << 20
TRIMMED = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_classes() -> np.ndarray:
    table = np.full(256, OTHER, np.int64)
    table[0x80:0xC0], table[0xC0:] = CONTINUATION, WIDE
    table[[0x20, *range(0x09, 0x0E)]] = SPACE
    table[ord("a") : ord("z") + 1], table[ord("A") : ord("Z") + 1] = LOWER, UPPER
    table[ord("0") : ord("9") + 1] = DIGIT
    table[list(b".,;:!?'\"()-")] = PUNCTUATION
    table[list(SYMBOLS)] = SYMBOL
    return table


CLASSES = _byte_classes()
#: Classes in the character histogram; letters outside ASCII count as one class.
COMPARED = [LOWER, UPPER, DIGIT, PUNCTUATION, SYMBOL, OTHER, WIDE, SPACE]


def class_counts(texts: pa.Array) -> np.ndarray:
    """(texts, 9) numbers of bytes of each class.

    Counting takes 24 times the bytes looked at, so it takes ``PIECE_BYTES`` at a time.
    """
    data, offsets = utf8_parts(texts)
    counts = np.zeros((len(texts), 9), np.int64)
    for begin in range(0, len(data), PIECE_BYTES):
        end = min(begin + PIECE_BYTES, len(data))
        first, last = np.searchsorted(offsets, begin, "right") - 1, np.searchsorted(offsets, end)
        lengths = np.diff(np.clip(offsets[first : last + 1], begin, end))
        cells = np.repeat(np.arange(last - first) * 9, lengths) + CLASSES[data[begin:end]]
        counts[first:last] += np.bincount(cells, minlength=9 * (last - first)).reshape(-1, 9)
    return counts


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each word's code and text number, and the distinct words that the codes stand for."""
    split = pc.ascii_split_whitespace(strings(texts))
    coded = split.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    empty = pc.index(coded.dictionary, "").as_py()
    real = codes != empty
    return codes[real], owner[real], coded.dictionary


def repeated_words(codes: np.ndarray, owner: np.ndarray, texts: int, window: int = 5) -> np.ndarray:
    """Per text, the words that lie in a window found at least twice in that text."""
    n = len(codes) - window + 1
    if n < 2:
        return np.zeros(texts, np.int64)
    mixed = owner[:n].astype(np.uint64)
    for i in range(window):
        mixed = (mixed ^ codes[i : n + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = np.flatnonzero(owner[:n] == owner[window - 1 :])
    order = inside[np.argsort(mixed[inside], kind="stable")]
    near = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    a, b = order[near], order[near + 1]
    equal = owner[a] == owner[b]
    for i in range(window):
        equal &= codes[a + i] == codes[b + i]
    found = np.zeros(len(codes), bool)
    for i in range(window):
        found[a[equal] + i] = found[b[equal] + i] = True
    return np.bincount(owner[found], minlength=texts)


def repeated_lines(texts: pa.Array) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line of it."""
    split = pc.split_pattern(strings(texts), "\n")
    coded = split.flatten().dictionary_encode()
    blank = pc.equal(pc.ascii_trim_whitespace(coded.dictionary), "").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    codes, owner = codes[~blank[codes]], owner[~blank[codes]]
    first = np.unique(owner * max(1, len(blank)) + codes) // max(1, len(blank))
    return np.bincount(owner, minlength=len(texts)) - np.bincount(first, minlength=len(texts))


def plain(words: pa.Array) -> pa.Array:
    """Words in lower case without ASCII punctuation around them."""
    return pc.utf8_lower(pc.ascii_trim(words, characters=TRIMMED))


def distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to a reference histogram; 1 for an empty row."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return np.where(counts.sum(axis=1) > 0, np.sqrt(np.clip(terms.sum(axis=1) / 2, 0, 1)), 1.0)


def language_references(docs: DataFrame, text: str, lang: str, word_share: float) -> DataFrame:
    """(of_lang, reference): each language's character classes and common words with their counts, over all documents.

    A common word makes up at least ``word_share`` of its language's words, so a
    language has at most 1 / ``word_share`` of them; ``others`` counts the rest.
    The row of the null language describes the whole corpus.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            langs = batch.column("lang").dictionary_encode()
            own = pc.fill_null(langs.indices, len(langs.dictionary)).to_numpy().astype(np.int64)
            names = [*langs.dictionary.to_pylist(), None]
            codes, owner, distinct = word_codes(batch.column("text"))
            kinds = class_counts(batch.column("text"))
            words = plain(distinct)
            for i, name in enumerate(names):
                counts = np.bincount(codes[own[owner] == i], minlength=len(distinct))
                seen = np.flatnonzero(counts)
                classes = kinds[own == i].sum(axis=0)[COMPARED]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([name] * (len(seen) + len(COMPARED)), pa.string()),
                        pa.concat_arrays([words.take(pa.array(seen)), pa.array([str(c) for c in COMPARED])]),
                        pa.array(np.repeat([False, True], [len(seen), len(COMPARED)])),
                        pa.array(np.concatenate([counts[seen], classes])),
                    ],
                    names=["lang", "word", "is_class", "n"],
                )

    chosen = docs.select(docs[lang].cast("string").alias("lang"), docs[text].cast("string").alias("text"))
    counts = stored(
        chosen.mapInArrow(counted, "lang string, word string, is_class boolean, n bigint")
        .groupBy("lang", "word", "is_class")
        .agg(F.sum("n").alias("n")),
        "word-counts",
    )
    of_all = counts.groupBy("word", "is_class").agg(F.sum("n").alias("n"))
    counts = counts.where("lang is not null").unionByName(of_all.withColumn("lang", F.lit(None).cast("string")))
    totals = counts.groupBy(F.col("lang").alias("of_lang")).agg(F.sum(F.when(~F.col("is_class"), F.col("n"))).alias("total"))
    totals = F.broadcast(stored(totals, "word-totals"))  # a name and a number per language
    counted_word = F.struct("word", "n")
    common = ~F.col("is_class") & (F.col("n") >= F.greatest(F.lit(1.0), word_share * F.col("total")))
    rows = counts.join(totals, counts["lang"].eqNullSafe(totals["of_lang"])).where(F.col("is_class") | common)
    found = rows.groupBy("of_lang").agg(
        F.collect_list(F.when(F.col("is_class"), counted_word)).alias("classes"),
        F.sort_array(F.collect_list(F.when(common, counted_word))).alias("words"),
        (F.coalesce(F.max("total"), F.lit(0)) - F.coalesce(F.sum(F.when(common, F.col("n"))), F.lit(0))).alias("others"),
    )
    return stored(found.select("of_lang", F.struct("classes", "words", "others").alias("reference")), "references")


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, dict]]:
    """The rows of each language in a batch, and its reference."""
    langs = batch.column("lang").dictionary_encode()
    own = pc.fill_null(langs.indices, len(langs.dictionary)).to_numpy()
    for i in np.unique(own):
        rows = np.flatnonzero(own == i)
        yield rows, batch.column("reference")[int(rows[0])].as_py()


def word_distances(batch: pa.RecordBatch, codes: np.ndarray, owner: np.ndarray, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, the distance of its common words to its language's, and what that is for a text without any."""
    n = batch.num_rows
    found, without = np.zeros(n), np.zeros(n)
    spoken = plain(distinct)
    for rows, reference in by_language(batch):
        common = pa.array([w["word"] for w in reference["words"]], pa.string())
        counts = np.array([*(w["n"] for w in reference["words"]), reference["others"]], np.float64)
        known = pc.fill_null(pc.index_in(spoken, common), len(common)).to_numpy()
        place = np.full(n, -1)
        place[rows] = np.arange(len(rows))
        own = place[owner] >= 0
        cells = place[owner[own]] * len(counts) + known[codes[own]]
        seen = np.bincount(cells, minlength=len(rows) * len(counts)).reshape(len(rows), -1)
        found[rows] = distance(seen, counts)
        without[rows] = distance(np.eye(len(counts))[-1:], counts)[0]
    return found, without


def word_limits(texts: DataFrame, min_words: int) -> DataFrame:
    """(limit_lang, limits): the largest word distance of each language's texts, by the binary logarithm of their length.

    Short texts lie further from their language than long ones, so each length has
    a limit of its own. It leaves room for the spread of the language's texts, which
    the lower half tells, as texts in a wrong language lie in the upper one. It
    stays below the distance of a text without any common word, unless many of the
    language's own texts have none: then their lack tells nothing, and the limit is 1.
    """

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            codes, owner, distinct = word_codes(batch.column("text"))
            words = np.bincount(owner, minlength=batch.num_rows)
            columns = [batch.column("lang"), *map(pa.array, (words, *word_distances(batch, codes, owner, distinct)))]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "n_words", "found", "without"])

    distances = texts.select("lang", "text", "reference").mapInArrow(
        measured, "lang string, n_words bigint, found double, without double"
    )
    spread = (
        distances.where((F.col("n_words") >= min_words) & F.col("lang").isNotNull())
        .groupBy("lang", F.floor(F.log2("n_words")).cast("int").alias("size"))
        .agg(F.percentile_approx("found", [0.25, 0.5, 0.75], 1000).alias("q"), F.max("without").alias("without"))
    )
    low, middle, high = (F.col("q")[i] for i in range(3))
    below = 0.98 * F.col("without")
    # 4.5 times the distance from quartile to median is three standard deviations of a normal distribution.
    room = F.greatest((middle + F.col("without")) / 2, middle + 4.5 * (middle - low))
    limit = F.when(high < below, F.least(below, room)).otherwise(1.0)
    limits = spread.groupBy(F.col("lang").alias("limit_lang")).agg(F.collect_list(F.struct("size", limit.alias("most"))).alias("limits"))
    return stored(limits, "word-limits")


MEASURES = StructType(
    [StructField(n, LongType()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    + [StructField("base_failed", BooleanType()), StructField("kept", BooleanType())]
    + [StructField("class_distance", DoubleType()), StructField("word_distance", DoubleType())]
)


def judge(
    docs: DataFrame,
    keep: list[str],
    text_column: str = "text",
    lang_column: str = "lang",
    max_class_distance: float = 0.28,
    max_word_distance: float = 0.52,
    min_chars: int = 200,
    min_words: int = 50,
    word_share: float = 0.002,
) -> DataFrame:
    """One row per document: the columns ``keep`` in a struct ``row``, and its measures and verdict.

    A document fails outright with under 10 words, or when over a fifth of its
    words lie in 5-word windows that occur twice or more in it. Otherwise it is
    kept unless its character classes lie further than ``max_class_distance`` from
    those of its language, or its common words further than nearly all texts of its
    language and length do (Jensen-Shannon distances). Either test is skipped for
    texts too short for a stable histogram (``min_chars``, ``min_words``).

    References are counted over all documents of a language, however few. A null
    language is compared with the whole corpus, its words up to
    ``max_word_distance``. A null text counts as empty and so fails. An empty table
    gives no rows.
    """
    references = language_references(docs, text_column, lang_column, word_share)
    chosen = docs.select(
        F.struct(*[docs[c] for c in keep]).alias("row"),
        docs[text_column].cast("string").alias("text"),
        docs[lang_column].cast("string").alias("lang"),
    )
    texts = chosen.join(references, chosen["lang"].eqNullSafe(references["of_lang"]), "left")
    limits = word_limits(texts, min_words)
    texts = texts.join(limits, texts["lang"] == limits["limit_lang"], "left").select("row", "text", "lang", "reference", "limits")

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            texts, n = batch.column("text"), batch.num_rows
            kinds = class_counts(texts)
            codes, owner, distinct = word_codes(texts)
            words = np.bincount(owner, minlength=n)
            repeats = repeated_words(codes, owner, n)
            failed = (words < 10) | (100 * repeats > 20 * words)
            by_word, _ = word_distances(batch, codes, owner, distinct)
            by_class, most = np.zeros(n), np.full(n, max_word_distance)
            sizes = np.frexp(words)[1] - 1
            for rows, reference in by_language(batch):
                classes = {int(c["word"]): c["n"] for c in reference["classes"]}
                by_class[rows] = distance(kinds[rows][:, COMPARED], np.array([classes[c] for c in COMPARED], np.float64))
                if batch.column("lang")[int(rows[0])].is_valid:
                    own = {x["size"]: x["most"] for x in batch.column("limits")[int(rows[0])].as_py() or []}
                    most[rows] = [own.get(size, 1.0) for size in sizes[rows].tolist()]
            characters = kinds[:, 1:].sum(axis=1)
            odd = (characters >= min_chars) & (by_class > max_class_distance)
            odd |= (words >= min_words) & (by_word > most)
            columns = [
                words, characters - kinds[:, SPACE], kinds[:, SYMBOL], repeated_lines(texts), repeats,
                failed, ~failed & ~odd, by_class, by_word,
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *map(pa.array, columns)], names=["row", *MEASURES.names]
            )

    return texts.mapInArrow(judged, StructType([chosen.schema["row"], *MEASURES]))
