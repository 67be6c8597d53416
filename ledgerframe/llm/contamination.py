"""Benchmark decontamination: documents that contain test items.

Test items are short and documents may be very long, so a document as a whole resembles none of
its items. Items are therefore grouped by size (number of 5-word shingles, in powers of two) and
each group is searched in windows of twice its size, half overlapping: an item lies whole in one
of them and makes up at least a quarter of it. Windows and items are compared by MinHash; what
agrees in any value is verified by the share of the item's shingles that the document holds.
Items of few shingles would be lost in such windows, so their shingles are looked up one by one;
an item of fewer than five words is looked up as a whole among the document's runs of as many words.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text import Words, map_texts, mix, shingle_sets, text_bytes

CONTAINMENT = 0.8  # share of an item's shingles that a document must hold
HASHES = 48  # an item at the limit is missed with a probability below 1 in 10,000
SMALLEST = 16  # shingles in the smallest size group
FEW = 8  # shingles up to which an item's are looked up one by one
WIDTH = 5  # words in a shingle
ITEMS_PER_PASS = 20_000  # items sent to every task at once; more take further passes
FACTORS = mix(np.arange(1, HASHES + 1)) | np.uint64(1)


class Items:
    """Test items with their signatures by size group."""

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        values, bounds = shingle_sets(pa.array(texts, pa.string()))
        self.ids = ids
        self.sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        size = np.array([SMALLEST << max(0, (len(s) - 1).bit_length() - 4) if len(s) > FEW else 0 for s in self.sets])
        self.groups = {}
        for width in sorted(set(size.tolist()) - {0}):
            members = np.flatnonzero(size == width)
            least = np.array([[(self.sets[m] * f).min() for m in members] for f in FACTORS])
            order = np.argsort(least, axis=1)
            self.groups[width] = members[order], np.take_along_axis(least, order, axis=1)
        # Shingles of short items in ascending order with their items, by the number of words in a shingle.
        words = np.minimum(Words(*text_bytes(pa.array(texts, pa.string())), lower=True).count, WIDTH)
        self.short = {}
        for width in sorted(set(words.tolist()) - {0}):
            members = [i for i in np.flatnonzero(words == width) if len(self.sets[i]) <= FEW]
            if members:
                value, item = np.concatenate([self.sets[i] for i in members]), np.repeat(members, [len(self.sets[i]) for i in members])
                order = np.argsort(value, kind="stable")
                self.short[width] = value[order], item[order]

    def find(self, column: pa.Array) -> list[tuple[int, int, float]]:
        """(text, item, share of the item's shingles) for every item that a text contains."""
        data, bounds = text_bytes(column)
        words = Words(data, bounds, lower=True)
        found = [hit for width in self.short for hit in self.looked_up(words, width)]
        _, value, row = words.shingles(WIDTH)
        if not len(value) or not self.groups:
            return found
        begin = np.searchsorted(row, np.arange(len(column) + 1))
        place = np.arange(len(value)) - begin[row]
        start = np.flatnonzero(place % SMALLEST == 0)
        owner, width = row[start], SMALLEST
        least = np.array([np.minimum.reduceat(value * f, start) for f in FACTORS])
        pairs = set()
        while True:
            if width in self.groups:
                pairs |= self.matches(width, owner, least)
            if width >= max(self.groups):
                break
            # Blocks of the next size: two neighbours of one text, or the last alone.
            nth = np.arange(len(owner)) - np.searchsorted(owner, owner)
            first = np.flatnonzero(nth % 2 == 0)
            owner, least, width = owner[first], np.minimum.reduceat(least, first, axis=1), width * 2
        for text, item in sorted(pairs):
            wanted = self.sets[item]
            share = np.isin(wanted, value[begin[text] : begin[text + 1]]).mean()
            if share >= CONTAINMENT:
                found.append((text, item, float(share)))
        return found

    def looked_up(self, words: Words, width: int) -> list[tuple[int, int, float]]:
        """What ``find`` returns, for the short items with shingles of ``width`` words."""
        theirs, items = self.short[width]
        _, value, row = words.shingles(width)
        at = np.searchsorted(theirs, value)
        hit = np.flatnonzero(theirs[np.minimum(at, len(theirs) - 1)] == value)
        # Each shingle of a text counts once.
        hit = hit[np.unique(row[hit] * len(theirs) + at[hit], return_index=True)[1]]
        n = np.searchsorted(theirs, value[hit], "right") - at[hit]
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(at[hit], n)
        pairs, held = np.unique(np.repeat(row[hit], n) * len(self.sets) + items[place], return_counts=True)
        shares = [(int(text), int(item), float(k / len(self.sets[item]))) for text, item, k in zip(*np.divmod(pairs, len(self.sets)), held)]
        return [hit for hit in shares if hit[2] >= CONTAINMENT]

    def matches(self, width: int, owner: np.ndarray, least: np.ndarray) -> set[tuple[int, int]]:
        """Texts and items of one size group that agree in a MinHash value of some window."""
        members, wanted = self.groups[width]
        joined = np.append(owner[1:] == owner[:-1], False)
        pairs = set()
        for mine, theirs, items in zip(least, wanted, members):
            window = np.where(joined, np.minimum(mine, np.append(mine[1:], 0)), mine)
            at = np.searchsorted(theirs, window)
            hit = np.flatnonzero(theirs[np.minimum(at, len(theirs) - 1)] == window)
            upto = np.searchsorted(theirs, window[hit], "right")
            for text, a, b in zip(owner[hit].tolist(), at[hit].tolist(), upto.tolist()):
                pairs.update((text, int(i)) for i in items[a:b])
        return pairs


def item_passes(items: DataFrame, item_id: str, text: str) -> list[Items]:
    """The items in groups small enough to send to every task."""
    passes = -(-items.count() // ITEMS_PER_PASS)
    rows = [items.where(F.pmod(F.xxhash64(item_id, text), F.lit(passes)) == k).select(item_id, text).collect() for k in range(passes)]
    return [Items([r[0] for r in part], [r[1] for r in part]) for part in rows]


def find_contamination(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and item it contains, with the share of the item's shingles found.

    Texts without words hold nothing and are found nowhere; an item of fewer than five words is
    found wherever the same words follow each other. Repeated rows give repeated results.
    """
    kind, item_kind = docs.schema[id_column].dataType.simpleString(), items.schema[item_id].dataType
    schema = f"doc_id {kind}, item_id {item_kind.simpleString()}, containment double"
    from pyspark.sql.pandas.types import to_arrow_type

    def search(known: Items) -> DataFrame:
        def each(batch: pa.RecordBatch) -> pa.RecordBatch:
            found = known.find(batch[text])
            ids = batch[id_column].take(pa.array([t for t, _, _ in found], pa.int64()))
            named = pa.array([known.ids[i] for _, i, _ in found], to_arrow_type(item_kind))
            return pa.RecordBatch.from_arrays([ids, named, pa.array([s for _, _, s in found], pa.float64())], ["doc_id", "item_id", "containment"])

        return map_texts(docs.select(id_column, text), text, each, schema)

    found = [search(known) for known in item_passes(items, item_id, item_text)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)


def drop_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that contain no test item, with all their columns as they were."""
    for known in item_passes(items, item_id, item_text):
        def each(batch: pa.RecordBatch, known: Items = known) -> pa.RecordBatch:
            clean = np.ones(batch.num_rows, bool)
            clean[[t for t, _, _ in known.find(batch[text])]] = False
            return batch.filter(pa.array(clean))

        docs = map_texts(docs, text, each, docs.schema)
    return docs
