"""Best-fit packing of documents into training sequences of a fixed length.

Packing depends on lengths alone, and there are at most as many lengths as a sequence has
tokens. So the lengths are counted on the cluster, the counts are packed, and every piece looks
up its place by its length and its number among the pieces of that length.

Large pieces, above a third of a sequence, fit at most twice: the largest is matched with the
largest that still fits beside it. Smaller pieces then go, longest first, into the smallest gap
that takes them.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator, Mapping
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.llm.text import slices
from ledgerframe.llm.tokens import encoder, id_lists
from ledgerframe.session import ship_package

#: Pieces of one length placed alike: from the first-th on, each sequence from ``sequence`` on
#: takes ``each`` of them, the first at ``offset``.
Run = tuple[int, int, int, int, int]  # length, first, sequence, each, offset


def pack_lengths(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length; the result's size depends on the lengths only."""
    left, placed, runs, sequences = dict(counts), defaultdict(int), [], 0
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, how many)
    sizes: list[int] = []  # the keys of gaps in order

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    def put(length: int, n: int, sequence: int, each: int, offset: int) -> None:
        runs.append((length, placed[length], sequence, each, offset))
        placed[length] += n
        left[length] -= n

    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        x = large[-1]
        if not left[x]:
            large.pop()
            continue
        at = bisect_left(large, capacity - x + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == x):
            at -= 1
        y = large[at] if at >= 0 else 0
        n = left[x] // 2 if y == x else min(left[x], left[y]) if y else left[x]
        put(x, n, sequences, 1, 0)
        if y:
            put(y, n, sequences, 1, x)
        leave(capacity - x - y, sequences, n)
        sequences += n

    for x in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[x]:
            at = bisect_left(sizes, x)
            if at == len(sizes):
                n = -(-left[x] // (capacity // x))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = sizes[at]
            first, n = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            each = min(gap // x, left[x])
            used = min(n, left[x] // each)
            put(x, used * each, first, each, capacity - gap)
            leave(gap - each * x, first, used)
            leave(gap, first + used, n - used)
    return runs


def cut_documents(docs: DataFrame, tokenizer: str, end: int, capacity: int, id_column: str, text: str) -> DataFrame:
    """Pieces of at most ``capacity`` tokens, numbered by length within each task that cut them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task, seen = encoder(tokenizer, end).encode, TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for part in slices(batch, text):
                rows, place, number, ids = [], [], [], []
                for row, encoded in enumerate(encode(part[text].to_pylist())):
                    for at in range(0, len(encoded), 4 * capacity):
                        ids.append(encoded[at : at + 4 * capacity])
                        rows.append(row)
                        place.append(at // 4)
                        number.append(seen[len(ids[-1]) // 4])
                        seen[len(ids[-1]) // 4] += 1
                start = np.array(place, np.int64)
                columns = [part[id_column].take(pa.array(rows)), pa.array((start // capacity).astype(np.int32)), pa.array(start), pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array([task] * len(ids), pa.int32()), pa.array(number, pa.int64()), id_lists(ids), pa.array(map(crc32, ids), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "task", "number", "ids", "ids_crc32"])

    ship_package(docs.sparkSession)
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, task int, number long, ids array<int>, ids_crc32 long")


def pack_documents(docs: DataFrame, scratch: str, tokenizer: str, end: int, capacity: int = 4096, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every piece of every document with its ids and their checksum, its sequence_id and its offset there.

    A null or empty text is the end id alone. Only documents longer than ``capacity`` are cut.
    The encoded pieces are written below ``scratch``, a folder that all executors share.
    """
    spark: SparkSession = docs.sparkSession
    cut_documents(docs, tokenizer, end, capacity, id_column, text).write.option("compression", "zstd").parquet(f"{scratch}/pieces")
    pieces = spark.read.parquet(f"{scratch}/pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    by_task.withColumn("before", F.coalesce(before, F.lit(0))).write.parquet(f"{scratch}/counts")
    counts = spark.read.parquet(f"{scratch}/counts")

    # One row per length, so at most ``capacity`` rows.
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(pack_lengths(lengths, capacity)), np.int64).reshape(-1, 5)

    @F.arrow_udf("sequence_id long, offset long")
    def place(size: pa.Array, number: pa.Array) -> pa.Array:
        length, first, sequence, each, offset = runs.T
        size, number = size.to_numpy(), number.to_numpy()
        run = np.searchsorted((length << 48) + first, (size << 48) + number, "right") - 1
        nth = number - first[run]
        return pa.StructArray.from_arrays([pa.array(sequence[run] + nth // each[run]), pa.array(offset[run] + nth % each[run] * size)], ["sequence_id", "offset"])

    # Only lengths and numbers pass through Python; who leaves out the ids does not read them.
    placed = pieces.join(counts.select("length", "task", "before"), ["length", "task"]).withColumn("at", place("length", F.col("before") + F.col("number")))
    return placed.select("doc_id", "piece", "start", "length", "ids", "ids_crc32", "at.sequence_id", "at.offset")
