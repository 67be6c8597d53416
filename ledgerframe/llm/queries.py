"""The operators over stored tables: each function takes the session and the folder of tables.

Intermediate files go below the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm import archives, contamination, filter_audit, near_documents, packing, ranked_search, repetition, substrings, token_files, tokens, toxicity, url_rules
from ledgerframe.session import scratch_path
from ledgerframe.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items."""
    return contamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol, line and repetition figures of every document, and whether it is kept."""
    return repetition.judge_repetition(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of them, by a checksum of the id, is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scores = toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), held_out)
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to allow by their URL; a page's labels are those of the document made from it."""
    labels = read_table(spark, folder, "labels")
    bad = labels.select(F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")).dropna()
    return url_rules.judge_urls(read_table(spark, folder, "pages"), bad)


def token_file_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as its token ids were written: position, length and checksum."""
    target = scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), target, tokens.tokenizer_path("byte_bpe_50k.json"), end=2)
    return tokens.with_crc32(token_files.read_token_files(spark, target))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 4096 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, scratch_path(spark, "packing"), tokens.tokenizer_path("word_bpe_49k.json"), end=1).drop("ids")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its archive record says, after a write of all pages."""
    target = scratch_path(spark, "archives")
    archives.write_archives(read_table(spark, folder, "pages"), target)
    return archives.read_archives(spark, target, payload=False).drop("payload", "url")


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = substrings.cut_repeats(read_table(spark, folder, "documents"), scratch_path(spark, "substrings"))
    removed = F.aggregate("cut", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["begin"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"), F.size("cut").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that near copies connect."""
    return near_documents.join_documents(read_table(spark, folder, "documents"), scratch_path(spark, "near-documents"))


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove in every order, by language, with the good and toxic documents lost."""
    labels = read_table(spark, folder, "labels")
    losses = {"good_lost": labels.where("quality = 1"), "toxic_lost": labels.where("toxic = 1")}
    return filter_audit.audit_filters(filter_audit.filter_results(read_table(spark, folder, "documents")), losses)


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    docs, items = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return ranked_search.rank_documents(docs, items, scratch_path(spark, "ranked-search"))
