"""The corpus operators applied to the tables of a folder, as functions of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costpulse.llm import (
    divergence,
    edit_counts,
    embeddings,
    kneser_ney,
    lattice,
    lexical_search,
    mixing,
    packing,
    simhash,
    suffix_dedup,
    token_files,
    toxicity,
)
from costpulse.llm.tokens import default_tokenizer
from costpulse.plans.workspace import new_job_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_file_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    files = new_job_folder(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), files, default_tokenizer(), end_id=2)
    rows = token_files.read_token_files(spark, files)
    return rows.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    pieces = packing.pack(table(spark, folder, "documents"), default_tokenizer(), end_id=1)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents to source weights 1, 2, 3 in turn, no source more than three times over."""
    docs = table(spark, folder, "documents")
    sized = docs.select("doc_id", "source", mixing.word_count(docs["text"]).alias("size"))
    mixed = mixing.mix(sized, size="size", source="source", order=["doc_id", "size"])
    taken = F.col("mix.copies") * F.col("size") + F.col("mix.part")
    return mixed.select("doc_id", "size", "mix.source_size", "mix.target", taken.alias("taken"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose fingerprints of 3-word shingles differ in at most two bits."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, max_distance=2)
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return found.select("doc_id", fingerprint, "component_id")


def divergence_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure all documents and compare their characters and common words with their language's."""
    judged = divergence.judge(table(spark, folder, "documents"), keep=["doc_id"])
    return judged.select("row.doc_id", *divergence.MEASURES.names)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all vectors of a label whose cosine is at least 0.93."""
    return embeddings.near_duplicate_vectors(table(spark, folder, "embeddings"), threshold=0.93)


#: E-mail addresses and runs of seven or more digits, with the separators that phone and card numbers use.
CONTACT = r"\b[\w.+-]++@[\w-]+\.[\w.-]+|\+?\d(?:[ .()-]?\d){6,}"


def redaction_recount(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents before and after contact details are replaced by a placeholder."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return edit_counts.recount_replaced(docs, default_tokenizer(), CONTACT, "[redacted]")


def subword_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a subword lattice model that learns from nine tenths of them."""
    return lattice.score_documents(table(spark, folder, "documents"), default_tokenizer())


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Keep the documents that read like the ones labelled as good, judged per language."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return kneser_ney.classify(table(spark, folder, "documents"), trusted)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document also has; checksum what remains of each."""
    cut = suffix_dedup.cut_repeats(table(spark, folder, "documents"), length=50)
    return cut.select(
        "row.doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, of all documents."""
    index = lexical_search.build_index(table(spark, folder, "documents"))
    return lexical_search.rank(index, table(spark, folder, "benchmark"), k=50)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity, learning from the labels of three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.learn(docs, table(spark, folder, "labels").where(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text", held_out.alias("held_out")), model, score_column="score")
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
