"""Jaccard join of documents on their 5-word shingles.

Documents with the same shingles are one point of the metric space. Regions around pivots and
the links within them come from ``similar``; links connect points to components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.similar import Banding, connected, gather
from ledgerframe.llm.text import Hashes, map_texts, mix, shingle_sets

PERCENT = 80  # intersection of two linked documents' shingles, of their union
BANDING = Banding(bands=40, rows=5, least=0.6)  # two documents at the limit share no band once in 10 million
BLOCK = 256 << 10  # bytes of text worked on at once, to keep the memory of a task small
SENT_IDS = 1_000_000  # ids that may be sent to every task (8 bytes each)


def join_documents(docs: DataFrame, scratch: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id that links lead to) of every document.

    Texts without words have no shingles and link with nothing; shorter texts than five words are
    one shingle. Rows with the same id are one document to the links of others. ``doc_id`` is an
    integer; a null id keeps its row and is never a component's id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))

    def sketch(batch: pa.RecordBatch) -> pa.RecordBatch:
        value, bounds = shingle_sets(batch["text"])
        both = [Hashes(v).of(bounds[:-1], bounds[1:]).view(np.int64) for v in (value, mix(value))]
        columns = [batch["doc_id"], pa.array(np.diff(bounds)), *map(pa.array, both), *BANDING.sketch(value, bounds)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "key2", "bands", "sketch"])

    map_texts(rows, "text", sketch, "doc_id long, n_shingles long, key long, key2 long, bands array<long>, sketch binary", BLOCK).write.parquet(f"{scratch}/sketches")
    sketches = spark.read.parquet(f"{scratch}/sketches")

    # One document stands for all with the same shingles.
    same = ["n_shingles", "key", "key2"]
    points = sketches.where("n_shingles > 0 and doc_id is not null").groupBy(*same).agg(F.min("doc_id").alias("id"))
    points.write.parquet(f"{scratch}/points")
    points = spark.read.parquet(f"{scratch}/points")
    items = sketches.join(points.select("id", *same), same).where("doc_id = id").select("id", "bands", "sketch").dropDuplicates(["id"])

    def texts(ids: DataFrame) -> DataFrame:
        wanted = ids.withColumnRenamed("id", "doc_id")
        wanted = F.broadcast(wanted) if ids.count() <= SENT_IDS else wanted
        return rows.join(wanted, "doc_id", "left_semi").select(F.col("doc_id").alias("id"), "text")

    gather(items, scratch)
    groups = connected(spark, BANDING, texts, shingle_sets, PERCENT, scratch)
    joined = points.join(groups, "id", "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    return sketches.join(joined, same, "left").select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("component_id", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_one(docs: DataFrame, scratch: str, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that link to one with a smaller id, directly or through others."""
    joined = join_documents(docs, scratch, id_column, text)
    repeats = joined.where("component_id < doc_id").select(F.col("doc_id").alias(id_column)).distinct()
    return docs.join(repeats, id_column, "left_anti")
