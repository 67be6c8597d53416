"""What each document filter removes, alone and in every order of all filters.

Most filters judge a document by itself. One drops repeats: texts identical to that of a document
with a smaller id. To find those, texts are dealt out by ranges of text, whose limits are prefixes
just long enough to tell neighbours apart, and each task inserts its range into a compressed trie
that holds the smallest id at the end of every text. Copies within a batch are settled before the
texts are moved, so that a text that makes up a third of all documents moves a few times only.

The filters that a document fails are a bit mask. All orders are worked out from the number of
documents with each mask.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator, Mapping
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import ship_package

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))  # bytes that only continue a character
MARKUP = b"#$%&*|"

FEW_WORDS, REPEATED_WORDS, CAPITALIZED, MARKED_UP, COPIED = "ABCDE"
RANGE_BYTES = 32 << 20  # text that one trie is to hold
SAMPLED = 8  # texts per range that set its limits; they decide who works, not what results
LONGEST = 1 << 16  # bytes of a sampled text that are looked at


def failed_filters(text: bytes) -> str:
    """The letters of the filters that a text fails by itself."""
    words = text.split()  # at space, tab, line feed, VT, FF and CR
    characters = len(text.translate(None, CONTINUED))
    found = {
        FEW_WORDS: len(words) < 200,
        REPEATED_WORDS: 100 * len(set(words)) < 50 * len(words),
        CAPITALIZED: 100 * (len(text) - len(text.translate(None, CAPITALS))) > 3 * characters,
        MARKED_UP: len(text.translate(None, MARKUP)) < len(text),
    }
    return "".join(letter for letter, fails in found.items() if fails)


def shared(text: bytes, at: int, edge: bytes) -> int:
    """How many bytes of ``edge`` follow in ``text`` from ``at`` on."""
    same, upto = 0, min(len(edge), len(text) - at)
    if text.startswith(edge[:upto], at):
        return upto
    while upto - same > 1:
        middle = (same + upto) // 2
        if text.startswith(edge[same:middle], at + same):
            same = middle
        else:
            upto = middle
    return same


class Node:
    """A point of a compressed trie, with the bytes that lead to it and the rows whose text ends there."""

    __slots__ = ("edge", "next", "least", "rows")

    def __init__(self, edge: bytes = b"") -> None:
        self.edge, self.next, self.least, self.rows = edge, {}, None, []

    def end_of(self, text: bytes) -> Node:
        """The node at which ``text`` ends, made if there is none."""
        node, at = self, 0
        while at < len(text):
            child = node.next.get(text[at])
            if child is None:
                node.next[text[at]] = child = Node(text[at:])
                return child
            same = shared(text, at, child.edge)
            if same < len(child.edge):  # the paths part within the edge
                fork = node.next[text[at]] = Node(child.edge[:same])
                child.edge = child.edge[same:]
                fork.next[child.edge[0]] = child
                child = fork
            node, at = child, at + same
        return node

    def ends(self) -> Iterator[Node]:
        """All nodes at which texts end."""
        left = [self]
        while left:
            node = left.pop()
            left.extend(node.next.values())
            if node.rows:
                yield node


def text_ranges(docs: DataFrame, text: str) -> tuple[int, list[bytes]]:
    """The number of ranges, and the shortest prefixes that part a few texts into as many."""
    n = docs.count()
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = docs.select(F.octet_length(text).alias("size"), F.substring(F.col(text).cast("binary"), 1, LONGEST).alias("text"))
    found = part.sample(min(1.0, SAMPLED * parts / max(n, 1)), seed=1).dropna().collect()
    parts = max(parts, int(sum(r["size"] for r in found) / max(len(found), 1) * n / RANGE_BYTES))
    texts = sorted({bytes(r["text"]) for r in found})
    limits = []
    for i in range(1, min(parts, len(texts))):
        at = i * len(texts) // min(parts, len(texts))
        limits.append(texts[at][: shared(texts[at], 0, texts[at - 1]) + 1])
    return parts, limits


def filter_results(docs: DataFrame, id_column: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed`` (letters) of every document, whole texts read.

    A null text is an empty one, and a null part an empty string. Rows with the same id are no
    copies of each other; a row without an id is no copy, and nothing is a copy of it.
    """
    ship_package(docs.sparkSession)
    parts, limits = text_ranges(docs, text)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"].to_pylist()
            least: dict[bytes, int] = {}
            for doc, own in zip(ids, texts):
                if doc is not None and doc <= least.get(own, doc):
                    least[own] = doc
            known: dict[bytes, str] = {}
            failed, moved, slots = [], [], []
            for doc, own in zip(ids, texts):
                if own not in known:
                    known[own] = failed_filters(own)
                copied = doc is not None and doc > least[own]
                settled = copied or doc is None
                failed.append(known[own] + COPIED * copied)
                moved.append(None if settled else own)
                slots.append((doc or 0) % parts if settled else bisect_right(limits, own))
            columns = [batch["doc_id"], batch["part"], pa.array(failed, pa.string()), pa.array(moved, pa.binary()), pa.array(slots, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "failed", "text", "slot"])

    def find_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, trie = ["doc_id", "part", "failed"], Node()

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], pa.schema([("doc_id", pa.int64()), ("part", pa.string()), ("failed", pa.string())]))

        for batch in batches:
            settled = []
            for doc, where, failed, own in zip(*[batch[c].to_pylist() for c in [*names, "text"]]):
                if own is None:
                    settled.append((doc, where, failed))
                    continue
                end = trie.end_of(own)
                if end.least is None or doc < end.least:
                    settled += [(*row[:2], row[2] + COPIED) for row in end.rows]
                    end.least, end.rows = doc, []
                if doc > end.least:
                    settled.append((doc, where, failed + COPIED))
                else:
                    end.rows.append((doc, where, failed))
            yield out(settled)
        kept = [row for end in trie.ends() for row in end.rows]
        for at in range(0, len(kept), 10_000):
            yield out(kept[at : at + 10_000])

    judged = rows.mapInArrow(judge, "doc_id long, part string, failed string, text binary, slot int")
    return judged.repartitionById(parts, "slot").drop("slot").mapInArrow(find_copies, "doc_id long, part string, failed string")


def audit_filters(results: DataFrame, losses: Mapping[str, DataFrame], filters: str = "ABCDE") -> DataFrame:
    """Per part, order of the filters and step: how many documents that filter removes there.

    ``results`` is what ``filter_results`` returns. ``losses`` names groups of documents (tables of
    ``doc_id``) whose removals are counted on their own. ``redundant`` documents fail the filter but
    are gone already; ``unique_fails`` fail no other; ``shapley`` sums the filter's removals over all
    orders. Parts without documents have no rows.
    """
    for name, group in losses.items():
        results = results.join(group.select("doc_id").distinct().withColumn(name, F.lit(1)), "doc_id", "left")
    counts = results.groupBy("part", "failed").agg(F.count("*").alias("n"), *[F.count(name).alias(name) for name in losses])
    steps = [F.struct(F.lit("".join(order)).alias("filter_order"), F.lit(k + 1).alias("step")) for order in permutations(filters) for k in range(len(order))]
    every = counts.select("*", F.inline(F.array(*steps)))
    before = F.expr("translate(failed, left(filter_order, step - 1), '') != failed")  # fails an earlier filter
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    fails = F.contains("failed", letter)

    def total(condition, count="n"):
        return F.coalesce(F.sum(F.when(condition, F.col(count))), F.lit(0))

    audited = every.groupBy("part", "filter_order", "step").agg(
        total(~before & ~fails).alias("kept"), total(~before & fails).alias("removed"), total(before & fails).alias("redundant"),
        total(F.col("failed") == letter).alias("unique_fails"), *[total(~before & fails, name).alias(name) for name in losses],
    )
    return audited.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", letter)))
