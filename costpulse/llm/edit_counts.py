"""Token counts that follow edits: only the words an edit touches are encoded again."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from costpulse.llm.batches import text_slices
from costpulse.llm.tokens import WordEncoder, word_encoder

SPACE = re.compile(r"[\x20\x09-\x0D]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDITS = ArrayType(
    StructType([StructField("start", LongType()), StructField("length", LongType()), StructField("text", StringType())])
)
COUNTS = ["n_tokens_before", "n_tokens", "n_leaves_read"]
#: Text that one step of ``recount_replaced`` holds, with its words and trees.
SLICE_BYTES = 2 << 20


def build_tree(leaf_ends: np.ndarray, leaf_tokens: np.ndarray) -> bytes:
    """A segment tree over runs of words: the end of each run in the text, then sums of tokens.

    Node 1 is the root, node i has children 2i and 2i + 1, and the leaves follow
    from a power of two on. All numbers are little-endian unsigned 32-bit integers.
    """
    width = 1 << max(0, len(leaf_ends) - 1).bit_length()
    sums = np.zeros(2 * width, "<u4")
    sums[width : width + len(leaf_tokens)] = leaf_tokens
    while width > 1:
        width //= 2
        sums[width : 2 * width] = sums[2 * width : 4 * width].reshape(-1, 2).sum(axis=1)
    return np.concatenate([[len(leaf_ends)], leaf_ends, sums]).astype("<u4").tobytes()


def read_tree(tree: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ends of the runs of words, and the tree's sums."""
    values = np.frombuffer(tree, "<u4")
    return values[1 : 1 + values[0]].astype(np.int64), values[1 + values[0] :].copy()


def matches(pattern: str, replacement: str, text: str | None) -> list[dict]:
    """Edits that replace each match of ``pattern`` in one text."""
    return [{"start": m.start(), "length": m.end() - m.start(), "text": replacement} for m in re.finditer(pattern, text or "")]


def pattern_edits(text: Column, pattern: str, replacement: str) -> Column:
    """Edits that replace each match of a Python regular expression; null text has none."""

    @F.udf(returnType=EDITS, useArrow=True)
    def find(value: str | None) -> list[dict]:
        return matches(pattern, replacement, value)

    return find(text)


def count_trees(encoder: WordEncoder, texts: pa.Array, leaf_words: int) -> list[bytes]:
    """The segment tree of each text's token counts."""
    counts, ends = encoder.counts(texts)
    first, built = 0, []
    for text, last in zip(texts.to_pylist(), ends.tolist()):
        own = counts[first:last]
        stops = leaf_stops(text or "", leaf_words)
        empty = 1 if text and SPACE.match(text) else 0  # splitting at leading space gives an empty word
        starts = np.arange(len(stops)) * leaf_words + empty
        starts[:1] = 0
        built.append(build_tree(stops, np.add.reduceat(own, starts) if len(stops) else own[:0]))
        first = last
    return built


def with_token_trees(docs: DataFrame, tokenizer: str, text_column: str = "text", tree_column: str = "token_tree", leaf_words: int = 32) -> DataFrame:
    """Add a column with the segment tree of each text's token counts, over runs of ``leaf_words`` words.

    A null or empty text has a tree without leaves. A column of the input that is
    already called ``tree_column`` is replaced.
    """

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text"):
            built = count_trees(encoder, batch.column("text"), leaf_words)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(built, pa.binary())], names=["row", "tree"])

    others = [docs[c] for c in docs.columns if c != tree_column]
    chosen = docs.select(F.struct(*others).alias("row"), docs[text_column].cast("string").alias("text"))
    schema = StructType([chosen.schema["row"], StructField("tree", BinaryType())])
    return chosen.mapInArrow(trees, schema).select("row.*", F.col("tree").alias(tree_column))


def leaf_stops(text: str, leaf_words: int) -> np.ndarray:
    """Character positions after every ``leaf_words``-th word and after the last one."""
    ends = [m.end() for m in WORD.finditer(text)]
    stops = ends[leaf_words - 1 :: leaf_words]
    if len(ends) % leaf_words:
        stops.append(ends[-1])
    return np.array(stops, np.int64)


def edited_regions(text: str, leaves: np.ndarray, edits: list[dict]) -> list[tuple[int, int, str]]:
    """(first leaf, last leaf, new text) of each stretch of leaves that edits touch.

    A leaf covers the text from the last leaf's end to its own. An edit that
    reaches a leaf's border may join words across it, so the leaf on the other side
    is read again too.
    """
    last = max(0, len(leaves) - 1)
    regions: list[list] = []
    for edit in sorted(edits, key=lambda e: e["start"]):
        start, stop = edit["start"], edit["start"] + edit["length"]
        a = min(last, int(np.searchsorted(leaves, start, "left")))
        b = min(last, int(np.searchsorted(leaves, stop, "right")))
        if regions and a <= regions[-1][1]:
            regions[-1][1] = max(b, regions[-1][1])
            regions[-1][2].append(edit)
        else:
            regions.append([a, b, [edit]])
    found = []
    for a, b, own in regions:
        at = int(leaves[a - 1]) if a else 0
        end = int(leaves[b]) if b < last else len(text)
        parts = []
        for edit in own:
            parts += [text[at : edit["start"]], edit["text"] or ""]
            at = edit["start"] + edit["length"]
        found.append((a, b, "".join([*parts, text[at:end]])))
    return found


def edit_trees(encoder: WordEncoder, texts: pa.Array, trees: list[bytes], changes: list) -> pa.RecordBatch:
    """The trees after each text's edits, with tokens before and after and the leaves read again."""
    trees = list(trees)
    regions, where = [], []
    for i, edits in enumerate(changes):
        if edits:
            for a, b, text in edited_regions(texts[i].as_py() or "", read_tree(trees[i])[0], edits):
                regions.append(text)
                where.append((i, a, b))
    counts, ends = encoder.counts(pa.array(regions, pa.string()))
    sums = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[ends]
    new = np.diff(sums, prepend=0).tolist()
    before = [int(read_tree(t)[1][1]) for t in trees]
    read = np.zeros(len(trees), np.int64)
    for (i, a, b), tokens in zip(where, new):
        leaves, nodes = read_tree(trees[i])
        width = len(nodes) // 2
        for leaf in range(a, b + 1):
            at = width + leaf
            change = (tokens if leaf == a else 0) - int(nodes[at])
            while at:
                nodes[at] = int(nodes[at]) + change
                at //= 2
        read[i] += b - a + 1
        trees[i] = np.concatenate([[len(leaves)], leaves, nodes]).astype("<u4").tobytes()
    after = [int(read_tree(t)[1][1]) for t in trees]
    columns = [pa.array(trees, pa.binary()), pa.array(before, pa.int64()), pa.array(after, pa.int64()), pa.array(read)]
    return pa.RecordBatch.from_arrays(columns, names=["tree", *COUNTS])


def recount(docs: DataFrame, tokenizer: str, text_column: str = "text", tree_column: str = "token_tree", edits_column: str = "edits") -> DataFrame:
    """Apply each row's edits to its tree of token counts.

    ``edits_column`` holds an array of (start, length, text): characters of the text
    to replace, without overlaps. Adds ``n_tokens_before``, ``n_tokens`` and
    ``n_leaves_read``, and puts the sums after the edits in ``tree_column``. A row without
    edits keeps its tree, and its text is not read. Leaves keep their places in the
    text as it was; store a tree built anew with the edited text. Columns of the
    input with the names of the added ones are replaced.
    """

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text"):
            found = edit_trees(encoder, batch.column("text"), batch.column("tree").to_pylist(), batch.column("edits").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found.columns], names=["row", "tree", *COUNTS])

    chosen = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c not in (tree_column, text_column, edits_column, *COUNTS)]).alias("row"),
        docs[text_column].cast("string").alias("text"),
        docs[tree_column].alias("tree"),
        docs[edits_column].cast(EDITS).alias("edits"),
    )
    schema = StructType([chosen.schema["row"], StructField("tree", BinaryType()), *[StructField(n, LongType()) for n in COUNTS]])
    return chosen.mapInArrow(edited, schema).select("row.*", F.col("tree").alias(tree_column), *COUNTS)


def recount_replaced(docs: DataFrame, tokenizer: str, pattern: str, replacement: str, text_column: str = "text", leaf_words: int = 32) -> DataFrame:
    """Count the tokens of new documents before and after each match of ``pattern`` is replaced.

    Does the work of ``with_token_trees``, ``pattern_edits`` and ``recount`` in one pass with
    one encoder, for documents whose trees are not kept. The text column is left out;
    ``n_tokens_before``, ``n_tokens`` and ``n_leaves_read`` are added, and replace
    columns of these names. A null or empty text has no tokens.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer)
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            edits = [matches(pattern, replacement, text) for text in texts.to_pylist()]
            found = edit_trees(encoder, texts, count_trees(encoder, texts, leaf_words), edits)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found.columns[1:]], names=["row", *COUNTS])

    chosen = docs.select(
        F.struct(*[docs[c] for c in docs.columns if c not in (text_column, *COUNTS)]).alias("row"),
        docs[text_column].cast("string").alias("text"),
    )
    schema = StructType([chosen.schema["row"], *[StructField(n, LongType()) for n in COUNTS]])
    return chosen.mapInArrow(counted, schema).select("row.*", *COUNTS)
