"""The best-matching documents of every query, by term weights that fall with a document's length.

Each task holds blocks of documents as trees. A document is the list of query terms it holds, the
most frequent first, so that documents with common terms share their way from the root. A subtree
knows, for each term below it, the most often that a document holds it, and its shortest document.
No document below can score more than one with all of these, so a query walks down the most
promising way first and leaves out whatever cannot reach its best results so far. The results are
those of comparing every document with every query.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.session import ship_package

# Terms are runs of digits, letters and all bytes beyond ASCII; A-Z count as a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
QUERIES_PER_PASS = 5_000  # queries that every task gets at once; more take further passes over the terms
BLOCK = 4_096  # documents in one tree
LEAF = 64  # documents that are no longer parted
NO_ID = np.iinfo(np.int64).max  # a document without an id, ranked after those that score alike


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def query_terms(queries: DataFrame, query_id: str, text: str) -> list[tuple[object, set[bytes]]]:
    """Each query's id and distinct terms; rows with the same id are one query."""
    found = defaultdict(set)
    for row in queries.select(query_id, text).collect():
        found[row[0]].update(terms_of(row[1]))
    return list(found.items())


def document_terms(docs: DataFrame, known: dict[bytes, int], id_column: str, text: str) -> DataFrame:
    """Per document its id, number of terms, and which known terms it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, often, ends = [], [], [], [0]
            for own in batch["text"]:
                all_terms = terms_of(own.as_py())
                held = Counter(filter(known.__contains__, all_terms))
                sizes.append(len(all_terms))
                terms.extend(map(known.__getitem__, held))
                often.extend(held.values())
                ends.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (terms, often)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "often"])

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "doc_id long, size long, terms array<int>, often array<int>")


def holders(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many documents hold each known term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], ["term", "n"])

    out = np.zeros(n_terms, np.int64)
    for row in counted.select("terms").mapInArrow(count, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        out[row["term"]] = row["n"]
    return out


def saturated(often: np.ndarray, length: np.ndarray | int) -> np.ndarray:
    """What a term adds to a score per unit of its weight; more if held more often, less in a longer document."""
    return (1_000_000_000 * often) // (1000 * often + 8 * length)


class Subtree:
    """Documents ``begin`` to ``end`` of a block, with bounds on what each term can add below."""

    def __init__(self, block: Block, begin: int, end: int, depth: int) -> None:
        self.begin, self.end = begin, end
        first, last = block.bounds[begin], block.bounds[end]
        order = np.argsort(block.terms[first:last], kind="stable") + first
        terms = block.terms[order]
        starts = np.flatnonzero(np.append(True, terms[1:] != terms[:-1])) if len(terms) else np.zeros(0, np.int64)
        self.terms = terms[starts]
        most = np.maximum.reduceat(block.often[order], starts) if len(starts) else terms
        self.most = saturated(most, block.length[begin:end].min())
        self.parts = [Subtree(block, a, b, d) for a, b, d in block.branches(begin, end, depth)] if end - begin > LEAF else []


class Block:
    """A tree of documents, each a list of term ranks in ascending order."""

    def __init__(self, ids: np.ndarray, length: np.ndarray, terms: list[np.ndarray], often: list[np.ndarray]) -> None:
        paths = [t.astype(">u4").tobytes() for t in terms]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        self.paths = [paths[i] for i in order]
        self.ids, self.length = ids[order], length[order]
        self.bounds = np.cumsum([0, *[len(terms[i]) for i in order]])
        self.terms = np.concatenate([terms[i] for i in order])
        self.often = np.concatenate([often[i] for i in order]).astype(np.int64)
        self.adds = saturated(self.often, np.repeat(self.length, np.diff(self.bounds)))
        self.root = Subtree(self, 0, len(ids), 0)

    def branches(self, begin: int, end: int, depth: int) -> Iterator[tuple[int, int, int]]:
        """Parts of a range of documents that part ways at the first term they do not share."""
        first, last = self.paths[begin], self.paths[end - 1]
        while depth < len(first) and first[depth : depth + 4] == last[depth : depth + 4]:
            depth += 4
        if depth >= len(last):  # all alike: halves, so that no leaf grows without bound
            yield begin, (begin + end) // 2, depth
            yield (begin + end) // 2, end, depth
            return
        at = begin
        while at < end:
            step, low, high = self.paths[at][depth : depth + 4], at + 1, end
            while low < high:  # the paths are in order, so those with the same next term follow each other
                middle = (low + high) // 2
                low, high = (middle + 1, high) if self.paths[middle][depth : depth + 4] == step else (low, middle)
            upto = low
            # Small branches stay together until they make up a leaf.
            while upto < end and upto - at < LEAF // 2:
                upto += 1
            yield at, upto, depth
            at = upto

    def search(self, weight: np.ndarray, best: list[tuple[int, int]], k: int) -> None:
        """Bring ``best``, a heap of (score, -id) of at most ``k`` documents, up to date with this block."""
        left = [(int(weight[self.root.terms] @ self.root.most), self.root)]
        while left:
            bound, tree = left.pop()
            if bound <= 0 or len(best) == k and bound < best[0][0]:
                continue
            if tree.parts:
                ways = [(int(weight[part.terms] @ part.most), part) for part in tree.parts]
                left += sorted(ways, key=lambda way: way[0])
                continue
            first, last = self.bounds[tree.begin], self.bounds[tree.end]
            sums = np.append(0, np.cumsum(weight[self.terms[first:last]] * self.adds[first:last]))
            at = self.bounds[tree.begin : tree.end + 1] - first
            scores = sums[at[1:]] - sums[at[:-1]]
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)).tolist():
                found = (int(scores[i]), -int(self.ids[tree.begin + i]))
                if len(best) < k:
                    heapq.heappush(best, found)
                elif found > best[0]:
                    heapq.heapreplace(best, found)


def search_counted(counted: DataFrame, queries: list[tuple[object, set[bytes]]], known: dict[bytes, int], k: int) -> DataFrame:
    """Per query (its place in ``queries``) the best documents of each task."""
    totals = counted.agg(F.count_if(F.col("size") > 0).alias("docs"), F.sum("size").alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"] or 0
    held = holders(counted, len(known))
    rank = np.argsort(np.argsort(-held, kind="stable"), kind="stable").astype(np.int32)
    weights = np.zeros(len(known), np.int64)
    weights[rank] = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()]
    wanted = [np.array([rank[known[t]] for t in terms], np.int64) for _, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in wanted]
        weight = np.zeros(len(weights), np.int64)
        for batch in batches:
            for begin in range(0, batch.num_rows, BLOCK):
                part = batch.slice(begin, BLOCK)
                ids = part["doc_id"].fill_null(NO_ID).to_numpy()
                length = 10 + 90 * part["size"].to_numpy() * n_docs // n_terms
                ends = part["terms"].offsets.to_numpy()
                terms, often = (part[c].values.to_numpy() for c in ("terms", "often"))
                ways = [np.argsort(rank[terms[a:b]]) for a, b in zip(ends[:-1], ends[1:])]
                block = Block(ids, length, [rank[terms[a:b]][w] for a, b, w in zip(ends[:-1], ends[1:], ways)], [often[a:b][w] for a, b, w in zip(ends[:-1], ends[1:], ways)])
                for own, found in zip(wanted, best):
                    weight[own] = weights[own]
                    block.search(weight, found, k)
                    weight[own] = 0
        rows = [(q, -doc, score) for q, found in enumerate(best) for score, doc in found]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.int64(), pa.int64()))] if rows else []
        if rows:
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return counted.where("size(terms) > 0").mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, scratch: str, k: int = 10, id_column: str = "doc_id", text: str = "text", query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents of every query with a score above 0: query id, ``rank``, ``doc_id``, ``score``.

    Equal scores go by id, documents without one last. Null texts hold no terms. Queries with the
    same id are one query with all their terms; repeated documents each have a rank. Document ids
    are integers. What the documents hold of the queries' terms is written below ``scratch``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    kind = queries.schema[query_id].dataType
    passes = max(1, -(-queries.count() // QUERIES_PER_PASS))
    for n in range(passes):
        own = query_terms(queries.where(F.pmod(F.xxhash64(query_id), F.lit(passes)) == n), query_id, query_text)
        known = {term: i for i, term in enumerate(sorted(set().union(*[terms for _, terms in own])))}
        document_terms(docs, known, id_column, text).write.parquet(f"{scratch}/terms-{n}")
        found = search_counted(spark.read.parquet(f"{scratch}/terms-{n}"), own, known, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, q) for i, (q, _) in enumerate(own)], f"query int, `{query_id}` {kind.simpleString()}")
        top.join(names, "query").select(query_id, "rank", F.nullif("doc_id", F.lit(int(NO_ID))).alias("doc_id"), "score").write.parquet(f"{scratch}/found/pass={n}")
    return spark.read.parquet(f"{scratch}/found").drop("pass")
