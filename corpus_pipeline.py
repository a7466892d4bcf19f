"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder) that works on all documents its
predecessor kept. ``run`` applies them to the table ``documents`` of a folder and
stores what each returns, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.llm import divergence, mixing, packing, simhash, suffix_dedup
from costpulse.llm.storage import stored
from costpulse.llm.tokens import default_tokenizer


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves, or read unlike their language."""
    return divergence.judge(docs, keep=docs.columns).where("kept").select("row.*")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle=3, max_distance=2)
    kept = found.where("kept").select(F.col("row_key").alias("__row_key")).distinct()
    keyed = docs.withColumn("__row_key", simhash.row_key(docs, "doc_id", "text"))
    return keyed.join(kept, "__row_key", "left_semi").dropDuplicates(["__row_key"]).drop("__row_key")


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; every document stays."""
    # What remains of the text comes back by itself, so the text as given need not travel along.
    marked = docs.withColumn("__has_text", F.col("text").isNotNull())
    others = [c for c in marked.columns if c != "text"]
    cut = suffix_dedup.cut_repeats(marked, keep=others, length=50, whole_characters=True)
    changed = cut.select("row.*", F.when(F.col("row.__has_text"), F.col("kept").cast("string")).alias("text"))
    return changed.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def source_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out sources to weights of 1, 2 and 3 in turn, none more than three times over."""
    sized = docs.withColumn("__size", mixing.word_count(docs["text"]))
    mixed = mixing.mix(sized, size="__size", source="source", order=["doc_id", "__size"])
    chosen = mixing.repeated(mixed, text="text", size="__size")
    return chosen.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of at most 2048 tokens."""
    return packing.pack(docs, default_tokenizer(), end_id=1)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("source weights", source_weights),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
