"""Links between texts with similar shingle sets, and the groups that links connect.

Texts that agree in a band of MinHash values form a region. Each member is first compared with the
region's pivots: the member that shares regions with the most others, and the one with the
smallest id. That connects most near copies, however many there are, at a cost that grows with
their number. Members of a region that are not connected yet are then joined on their rarest
shingles, which misses no link, so every similar pair of a region is compared or connected. What
agrees in too few MinHash values is dropped; every link was verified on the whole texts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.text import binary_rows, mix, text_bytes

Shingler = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]  # hashes of each text's shingles, bounds
FEW = 32  # members of a region that are all compared with each other
BUCKET_BITS = 10  # bands are searched in 1,024 buckets, each of 40 MB for 30 GB of text
DEALT = 1_000_000  # bands that a task deals out at once
PAIRS = 64  # pairs of texts that are compared at once
ROW_SHIFT = np.uint64(58)  # above it stands the number of a pair, below it a shingle's hash
COMMON = 200_000  # shingles whose frequency every task knows; the others count as rare


@dataclass(frozen=True)
class Banding:
    """``bands`` of ``rows`` MinHash values; pairs that agree in less than ``least`` of all are dropped."""

    bands: int
    rows: int
    least: float

    def sketch(self, value: np.ndarray, bounds: np.ndarray) -> tuple[pa.Array, pa.Array]:
        """The band keys of each text, and a byte of each of its MinHash values; null for empty sets."""
        full = np.flatnonzero(np.diff(bounds))
        factors = (mix(np.arange(1, self.bands * self.rows + 1)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        value = (value >> np.uint64(32)).astype(np.uint32)
        least = np.empty((len(full), len(factors)), np.uint32)
        product = np.empty_like(value)
        for i, factor in enumerate(factors if len(full) else ()):
            least[:, i] = np.minimum.reduceat(np.multiply(value, factor, out=product), bounds[full])
        keys = np.zeros((len(full), self.bands), np.uint64)
        for r in range(self.rows):
            keys = mix(keys ^ least[:, r :: self.rows]) + np.arange(self.bands, dtype=np.uint64)
        sketches = (mix(least) & np.uint64(255)).astype(np.uint8)
        at = np.full(len(bounds) - 1, -1)
        at[full] = np.arange(len(full))
        index = pa.array(at, mask=at < 0)
        lists = pa.ListArray.from_arrays(np.arange(len(full) + 1, dtype=np.int32) * self.bands, pa.array(keys.ravel().view(np.int64)))
        return lists.take(index), pa.array([s.tobytes() for s in sketches], pa.binary()).take(index)


def dealt(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """A row for each bucket of bands, with its bands and ids one after the other."""
    held = np.stack([np.concatenate(x) for x in zip(*parts)], axis=1)
    bucket = (held[:, 0].view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    found, counts = np.unique(bucket, return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), binary_rows(held[order].ravel(), 2 * np.append(0, np.cumsum(counts)))], ["bucket", "held"])


def gather(items: DataFrame, scratch: str) -> None:
    """Write the ``regions`` (band, id, n) and their ``members`` (id, sketch), from rows of id, ``bands`` and ``sketch``.

    Rows may repeat. Most texts share no band with another one, so all that follows reads only a part of them.
    """
    spark = items.sparkSession

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Bands and ids by the bands' upper bits, thousands in a row, so that few rows are shuffled."""
        parts, n = [], 0
        for batch in batches:
            parts.append((batch["bands"].flatten().to_numpy(), np.repeat(batch["id"].to_numpy(), pc.fill_null(pc.list_value_length(batch["bands"]), 0).to_numpy())))
            n += len(parts[-1][0])
            if n >= DEALT:
                yield dealt(parts)
                parts, n = [], 0
        if n:
            yield dealt(parts)

    def regions(rows: pa.Table) -> pa.Table:
        held = text_bytes(rows["held"].combine_chunks())[0].view(np.int64).reshape(-1, 2)
        held = held[np.argsort(held[:, 0])]
        same = held[1:, 0] == held[:-1, 0]
        held = held[np.append(same, False) | np.append(False, same)]  # most bands have one id
        held = held[np.lexsort((held[:, 1], held[:, 0]))]
        held = held[np.append(True, (held[1:] != held[:-1]).any(axis=1))[: len(held)]]
        _, at, n = np.unique(held[:, 0], return_inverse=True, return_counts=True)
        held, n = held[n[at] > 1], n[at][n[at] > 1]
        return pa.table({"band": held[:, 0], "id": held[:, 1], "n": n.astype(np.int64)})

    buckets = items.select("id", "bands").mapInArrow(deal, "bucket int, held binary").groupBy("bucket")
    buckets.applyInArrow(regions, "band long, id long, n long").write.parquet(f"{scratch}/regions")
    ids = spark.read.parquet(f"{scratch}/regions").select("id").distinct()
    items.select("id", "sketch").join(ids, "id", "left_semi").dropDuplicates(["id"]).write.parquet(f"{scratch}/members")


def candidates(held: DataFrame, items: DataFrame, banding: Banding) -> DataFrame:
    """Pairs (a, b) of a region's member and pivot, from the regions and the members' sketches."""
    central = held.groupBy("id").agg(F.sum("n").alias("company"))
    held = held.join(central, "id")
    pivots = held.groupBy("band").agg(F.max(F.struct("company", "id")).alias("most"), F.min("id").alias("first"))
    pivots = pivots.select("band", F.explode(F.array_distinct(F.array("most.id", "first"))).alias("b"))
    return agreeing(held.select("band", F.col("id").alias("a")).join(pivots, "band").where("a != b"), items, banding)


def unconnected(held: DataFrame, groups: DataFrame, texts: DataFrame, shingles: Shingler, percent: int, scratch: str) -> DataFrame:
    """Pairs (a, b) of a region's members that may link but that ``groups`` (id, component) leaves apart.

    Members of a region of up to ``FEW`` are all paired. Those of larger ones are joined on shingles:
    in any order of all shingles, two similar sets share one of the first few of each. With the rare
    ones first, members of a family that are not quite similar enough meet nowhere, however many
    they are: what sets them apart fills these first places.
    """
    spark = held.sparkSession
    held = held.join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    apart = held.groupBy("band").agg((F.min("component") < F.max("component")).alias("apart"), (F.count("*") <= FEW).alias("few")).where("apart")
    held.join(apart.select("band", "few"), "band").write.parquet(f"{scratch}/apart")
    held = spark.read.parquet(f"{scratch}/apart")
    a, b = (held.where("few").select("band", F.col("id").alias(name), F.col("component").alias(f"{name}_component")) for name in ("a", "b"))
    paired = a.join(b, "band").where("a < b and a_component != b_component").select("a", "b")
    held = held.where("not few").select("id", "component").distinct()

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                value, bounds = shingles(part["text"])
                value = [np.unique(value[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([part["id"], part["component"], pa.array(value, pa.list_(pa.int64()))], ["id", "component", "shingles"])

    known = texts.join(held, "id").select("id", "component", "text")
    known.mapInArrow(sets, "id long, component long, shingles array<long>").write.parquet(f"{scratch}/sets")
    known = spark.read.parquet(f"{scratch}/sets")
    common = common_shingles(known)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                yield rare_shingles(batch.slice(at, 64), common, percent)

    known.mapInArrow(pick, "key long, id long, component long, longer boolean").write.parquet(f"{scratch}/rare")
    rare = spark.read.parquet(f"{scratch}/rare")
    # Components meet before their members do, so that a large one is not compared with itself.
    met = rare.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare.join(met.select("key"), "key").write.parquet(f"{scratch}/met")
    rare = spark.read.parquet(f"{scratch}/met")
    a, b = (rare.where(side).select("key", F.col("id").alias(name), F.col("component").alias(f"{name}_component")) for name, side in (("a", "not longer"), ("b", "longer")))
    both = a.select("key", "a_component").distinct().join(b.select("key", "b_component").distinct(), "key").where("a_component != b_component")
    return a.join(both, ["key", "a_component"]).join(b, ["key", "b_component"]).select("a", "b").unionAll(paired)


def common_shingles(known: DataFrame) -> np.ndarray:
    """The shingles that many sets hold, the most frequent last; ``COMMON`` at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, np.unique(batch["shingles"].flatten().to_numpy(), return_counts=True))), ["shingle", "n"])

    total = known.agg(F.sum(F.size("shingles"))).first()[0] or 0
    counts = known.select("shingles").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") > max(3, total // COMMON)).collect()
    return np.array([r["shingle"] for r in sorted(rows, key=lambda r: (r["n"], r["shingle"]))], np.int64)


def rare_shingles(batch: pa.RecordBatch, common: np.ndarray, percent: int) -> pa.RecordBatch:
    """The first shingles of each set, rare ones first, once as the shorter and once as the longer of two sets.

    The longer set of a pair looks for shorter ones of the sizes that its remaining shingles allow.
    Sizes are in classes of about a tenth, and a key stands for a shingle and the shorter set's class.
    """
    value, size = batch["shingles"].flatten().to_numpy(), np.diff(batch["shingles"].offsets.to_numpy())
    row = np.repeat(np.arange(len(size)), size)
    order = np.argsort(common)
    at = np.searchsorted(common, value, sorter=order) if len(common) else np.zeros(len(value), np.int64)
    found = order[np.minimum(at, len(common) - 1)] if len(common) else at
    rank = np.where(common[found] == value, found, -1) if len(common) else np.full(len(value), -1)
    value = value[np.lexsort((value, rank, row))]
    place = np.arange(len(value)) - np.repeat(np.cumsum(size) - size, size)
    own = size[row]

    def size_class(n: np.ndarray) -> np.ndarray:
        return np.floor(np.log(np.maximum(n, 1)) / np.log(1.12)).astype(np.int64)

    shorter = np.flatnonzero(own - place >= -(-2 * percent * own // (100 + percent)))
    least, most = -(-percent * own // 100), np.minimum((own - place) * (100 + percent) // percent - own, own)
    longer = np.flatnonzero(most >= least)
    first = size_class(least[longer])
    times = size_class(most[longer]) - first + 1
    classes = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    picked = np.concatenate([shorter, np.repeat(longer, times)])
    keys = mix(value[picked].view(np.uint64) ^ mix(np.concatenate([size_class(own[shorter]), classes]))).view(np.int64)
    taken = pa.array(row[picked])
    return pa.RecordBatch.from_arrays([pa.array(keys), batch["id"].take(taken), batch["component"].take(taken), pa.array(np.arange(len(picked)) >= len(shorter))], ["key", "id", "component", "longer"])


def agreeing(pairs: DataFrame, items: DataFrame, banding: Banding) -> DataFrame:
    """The distinct pairs (a, b), smaller id first, that agree in enough MinHash values."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("id").alias(side), F.col("sketch").alias(f"{side}_sketch")), side)

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (text_bytes(batch[f"{side}_sketch"])[0].reshape(batch.num_rows, -1) for side in ("a", "b"))
                yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= banding.least))

    return pairs.select("a", "b", "a_sketch", "b_sketch").mapInArrow(agree, "a long, b long")


def distinct(value: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The distinct shingles of each of up to ``PAIRS`` texts in ascending order, the text's number in their upper bits."""
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    value = np.sort(row << ROW_SHIFT | value >> (np.uint64(64) - ROW_SHIFT))
    return value[np.append(True, value[1:] != value[:-1])] if len(value) else value


def verified(pairs: DataFrame, texts: DataFrame, shingles: Shingler, percent: int) -> DataFrame:
    """The pairs whose shingle sets have a Jaccard similarity of ``percent`` or more; ``texts`` has id and text."""
    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("id").alias(side), F.col("text").alias(f"{side}_text")), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PAIRS):
                part = batch.slice(at, PAIRS)
                every = np.sort(np.concatenate([distinct(*shingles(part[f"{side}_text"])) for side in ("a", "b")]))
                twice = every[1:][every[1:] == every[:-1]]
                total, both = (np.bincount((x >> ROW_SHIFT).astype(np.int64), minlength=part.num_rows) for x in (every, twice))
                yield part.select(["a", "b"]).filter(pa.array(100 * both >= percent * (total - both)))

    return pairs.select("a", "b", "a_text", "b_text").mapInArrow(compare, "a long, b long")


def connected(spark: SparkSession, banding: Banding, texts: Callable[[DataFrame], DataFrame], shingles: Shingler, percent: int, scratch: str) -> DataFrame:
    """(id, component) of what links connect among the members that ``gather`` wrote; ``texts`` gives id and text of a table of ids."""
    held, members = (spark.read.parquet(f"{scratch}/{name}") for name in ("regions", "members"))
    texts(members.select("id")).write.parquet(f"{scratch}/texts")
    known = spark.read.parquet(f"{scratch}/texts")
    candidates(held, members, banding).write.parquet(f"{scratch}/pairs")
    pairs = spark.read.parquet(f"{scratch}/pairs")
    groups = components(verified(pairs, known, shingles, percent), f"{scratch}/pivots")
    apart = agreeing(unconnected(held, groups, known, shingles, percent, scratch), members, banding)
    apart.join(pairs, ["a", "b"], "left_anti").write.parquet(f"{scratch}/rest")
    rest = spark.read.parquet(f"{scratch}/rest")
    if not rest.head(1):
        return groups
    links = verified(rest, known, shingles, percent)
    return components(links.unionAll(groups.select(F.col("id").alias("a"), F.col("component").alias("b"))), f"{scratch}/all")


def components(links: DataFrame, scratch: str) -> DataFrame:
    """(id, component): the smallest id that links connect each linked id with.

    Union-find in rounds: every id points to the smallest id around it, then links are replaced by
    links to those, until each group is a star. Rounds grow with the logarithm of a group's
    length; each is written below ``scratch``, so that a lost executor costs one round at most.
    """
    spark, step = links.sparkSession, 0
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    while True:
        links.write.parquet(f"{scratch}/links-{step}")
        links = spark.read.parquet(f"{scratch}/links-{step}")
        # Larger neighbours point to the smallest id around; then all smaller ones do.
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*").where("a != b").distinct()
        small.write.parquet(f"{scratch}/stars-{step}")
        after = spark.read.parquet(f"{scratch}/stars-{step}")
        # A star forest: each id points once, to an id that points nowhere.
        heads = after.select(F.col("b").alias("a")).distinct()
        if not after.join(heads, "a", "left_semi").head(1) and not after.groupBy("a").count().where("count > 1").head(1):
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        links, step = after, step + 1
