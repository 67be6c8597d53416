"""Token ids as Parquet list columns, laid out for readers that want a few documents or only the counts.

Documents are written in ascending id order, so the page index of ``doc_id`` leads a reader to
the pages it needs; counts and positions are columns of their own, read without the ids. Ids
are dictionary-encoded (a vocabulary fits one dictionary page), counts and positions delta-encoded.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.text import slices
from ledgerframe.llm.tokens import encoder, id_lists
from ledgerframe.session import ship_package

LAYOUT = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding of integers without a dictionary
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#place": "false",
}


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end: int, id_column: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write ``folder``/ids and ``folder``/parts.

    A null or empty text is the end id alone. Rows with the same id are all kept, side by side.
    ``parts`` has one row per range of ids with the number of tokens before it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, place = encoder(tokenizer, end).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in slices(batch, text):
                ids = id_lists(encode(piece[text].to_pylist()))
                starts = ids.offsets.to_numpy().astype("int64")
                columns = [piece[id_column], pa.array([part] * len(ids), pa.int32()), pa.array(place + starts[:-1]), pa.array((starts[1:] - starts[:-1])), ids]
                place += int(starts[-1])
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "place", "n_tokens", "ids"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    ordered = docs.select(id_column, text).repartitionByRange(F.col(id_column)).sortWithinPartitions(id_column, text)
    encoded = ordered.mapInArrow(run, f"doc_id {kind}, part int, place long, n_tokens long, ids array<int>")
    encoded.write.options(**LAYOUT).parquet(f"{folder}/ids")
    parts = docs.sparkSession.read.parquet(f"{folder}/ids").groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    before = F.sum("part_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts.withColumn("before", F.coalesce(before, F.lit(0))).coalesce(1).write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and ids, as written."""
    parts = spark.read.parquet(f"{folder}/parts").select("part", "before")
    rows = spark.read.parquet(f"{folder}/ids").join(parts, "part")
    return rows.select("doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids")
