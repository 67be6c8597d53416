"""Removal of long byte strings that occur more than once anywhere in a collection.

A suffix array over the whole collection would have to be sorted as one. Instead, every place
where a string of ``LENGTH`` bytes can start is filed under the string's anchor: the stretch of
``ANCHOR`` bytes in it with the smallest hash. Equal strings have equal anchors, neighbouring
strings mostly share theirs, and so a text falls into a few segments, each with one anchor. Only
segments whose anchor occurs again are looked at further. Those that share an anchor but differ
are put side by side: their suffixes are sorted by their first ``LENGTH`` bytes, and every
interval of suffixes with that much in common is a repeated string with all its occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.llm.text import BYTE_VALUES, Hashes, map_texts, mix, text_bytes

LENGTH = 200  # bytes of a string that counts as repeated
ANCHOR = 40
CROWDED = 20_000  # differing segments of one anchor from which their strings are counted one by one
SENT_IDS = 1_000_000  # document keys that may be sent to every task (8 bytes each)
SIDE_BY_SIDE = 4 << 20  # bytes of segments compared at once


def segments(column: pa.Array, length: int = LENGTH) -> dict[str, np.ndarray]:
    """Runs of string starts with one anchor: text, first and last start, anchor and content hash."""
    data, bounds = text_bytes(column)
    full = np.flatnonzero(np.diff(bounds) >= length)
    if not len(full):
        return {k: np.zeros(0, np.int64) for k in ("row", "first", "last", "anchor", "content")}
    hashes, anchor = Hashes(BYTE_VALUES[data]), min(ANCHOR, length)
    at = np.arange(len(data) - anchor + 1)
    value = mix(hashes.of(at, at + anchor))
    # The smallest value of each string's stretches, the leftmost of equal ones: the place is in the low bits.
    bits = np.uint64(int(len(data)).bit_length())
    low, width, spread = (value >> bits << bits) | at.astype(np.uint64), 1, length - anchor + 1
    while 2 * width <= spread:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    if spread > width:
        low = np.minimum(low[: width - spread], low[spread - width :])
    inside = np.zeros(len(data) + 1, np.int64)
    np.add.at(inside, bounds[full], 1)
    np.add.at(inside, bounds[full + 1] - length + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:-1]))
    least = low[start]
    new = np.ones(len(start), bool)
    new[1:] = (least[1:] != least[:-1]) | (start[1:] != start[:-1] + 1)
    first = np.flatnonzero(new)
    begin, end = start[first], start[np.append(first[1:], len(start)) - 1]
    row = np.searchsorted(bounds, begin, "right") - 1
    place = (least[first] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    content = mix(hashes.of(begin, end + length))
    return {"row": row, "first": begin - bounds[row], "last": end - bounds[row], "anchor": value[place].view(np.int64), "content": content.view(np.int64)}


def repeated_starts(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Where in each text a string starts that also starts elsewhere in one of the texts."""
    data, bounds = text_bytes(texts)
    counts = np.diff(bounds) - length + 1
    row = np.repeat(np.arange(len(texts)), counts)
    start = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[row]
    # Suffixes by the hash of their first bytes: equal ones form an interval, which is all that counts.
    key = Hashes(BYTE_VALUES[data]).of(start, start + length)
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    again = np.zeros(len(key), bool)
    again[order[1:]] = same
    again[order[:-1]] |= same
    return [s - b for s, b in zip(np.split(start[again], np.searchsorted(row[again], np.arange(1, len(texts)))), bounds[:-1])]


def runs(start: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each stretch that the strings at the sorted ``start`` cover."""
    if not len(start):
        return start, start
    cut = np.flatnonzero(np.diff(start) > length)
    return start[np.append(0, cut + 1)], start[np.append(cut, len(start) - 1)] + length


def compare(length: int) -> callable:
    """Spans of the repeated strings of segments sorted by anchor; those of one anchor are compared together."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        spans = [runs(s, length) for s in repeated_starts(rows["bytes"].combine_chunks(), length)]
        n = [len(a) for a, _ in spans]
        first = np.repeat(rows["first"].to_numpy(), n)
        doc = np.repeat(rows["doc"].to_numpy(), n)
        begin, end = (np.concatenate([s[i] for s in spans]) + first for i in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(begin), pa.array(end)], ["doc", "begin", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b["bytes"].nbytes for b in held) >= SIDE_BY_SIDE:
                rows = pa.Table.from_batches(held)
                anchor = rows["anchor"].to_numpy()
                cut = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on
                if cut:
                    yield solve(rows.slice(0, cut))
                held = rows.slice(cut).to_batches()
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def repeated_spans(docs: DataFrame, scratch: str, length: int = LENGTH) -> DataFrame:
    """Byte spans (doc, begin, end) covered by strings of ``length`` bytes that also start elsewhere.

    ``docs`` has a 64-bit key ``doc`` and a ``text``. Spans of one document may overlap.
    """
    spark = docs.sparkSession

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = segments(batch["text"], length)
        row = pa.array(found.pop("row"))
        return pa.RecordBatch.from_arrays([batch["doc"].take(row), *map(pa.array, found.values())], ["doc", *found])

    parts = map_texts(docs, "text", cut, "doc long, first long, last long, anchor long, content long")
    again = parts.groupBy("anchor").agg(F.count("*").alias("n"), (F.min("content") == F.max("content")).alias("alike")).where("n > 1")
    parts.join(again.select("anchor", "alike"), "anchor").write.partitionBy("alike").parquet(f"{scratch}/shared")
    shared = spark.read.schema("anchor long, doc long, first long, last long, content long, alike boolean").parquet(f"{scratch}/shared")
    spans = [shared.where("alike").select("doc", F.col("first").alias("begin"), (F.col("last") + length).alias("end"))]

    # Of equal segments one goes on; the others are repeated as a whole, and so is it.
    mixed = shared.where("not alike")
    kinds = mixed.groupBy("anchor", "content").agg(F.count("*").alias("n"), F.min(F.struct("doc", "first", "last")).alias("one"))
    whole = mixed.join(kinds.where("n > 1").select("anchor", "content"), ["anchor", "content"])
    spans.append(whole.select("doc", F.col("first").alias("begin"), (F.col("last") + length).alias("end")))
    per_doc = kinds.groupBy("one.doc").agg(F.collect_list(F.struct("anchor", "one.first", "one.last")).alias("parts"))
    per_doc.write.parquet(f"{scratch}/open")
    open_ = spark.read.parquet(f"{scratch}/open")
    keys = open_.select("doc")
    few = docs.join(F.broadcast(keys), "doc", "left_semi") if keys.count() <= SENT_IDS else docs
    part = F.explode("parts").alias("part")
    data = F.col("text").cast("binary")
    pieces = few.dropDuplicates(["doc"]).join(open_, "doc").select("doc", data.alias("text"), part)
    pieces = pieces.select("doc", "part.anchor", "part.first", F.substring("text", F.col("part.first").cast("int") + 1, (F.col("part.last") - F.col("part.first")).cast("int") + length).alias("bytes"))
    crowded = kinds.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor")
    pieces.write.parquet(f"{scratch}/pieces")
    pieces = spark.read.parquet(f"{scratch}/pieces")
    ordered = pieces.join(crowded, "anchor", "left_anti").repartition("anchor").sortWithinPartitions("anchor")
    spans.append(ordered.mapInArrow(compare(length), "doc long, begin long, end long"))

    starts = F.sequence(F.lit(0), F.length("bytes") - length)
    each = pieces.join(crowded, "anchor").select("doc", "first", "bytes", F.explode(starts).alias("at"))
    each = each.select("doc", (F.col("first") + F.col("at")).alias("begin"), F.sha2(F.substring("bytes", F.col("at") + 1, F.lit(length)), 256).alias("string"))
    twice = each.groupBy("string").count().where("count > 1").select("string")
    spans.append(each.join(twice, "string").select("doc", "begin", (F.col("begin") + length).alias("end")))
    return spans[0].unionAll(spans[1]).unionAll(spans[2]).unionAll(spans[3])


def cut_repeats(docs: DataFrame, scratch: str, id_column: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """doc_id, the UTF-8 bytes of its text that are left (``kept``), and the spans cut out of it.

    Every byte that a repeated string covers goes, in all its occurrences; a null text is empty.
    Intermediate tables are written below ``scratch``, a folder that all executors share.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")).withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = repeated_spans(rows.select("doc", "text"), scratch, length).groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, cut = [], []
        for text, spans in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
            data, left, at, merged = (text or "").encode(), [], 0, []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()):
                if merged and begin <= merged[-1]["end"]:
                    merged[-1]["end"] = max(end, merged[-1]["end"])
                else:
                    merged.append({"begin": begin, "end": end})
            for span in merged:
                left.append(data[at : span["begin"]])
                at = span["end"]
            kept.append(b"".join([*left, data[at:]]))
            cut.append(merged)
        spans_type = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(kept, pa.binary()), pa.array(cut, spans_type)], ["doc_id", "kept", "cut"])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(rows.join(spans, "doc", "left").select("doc_id", "text", "spans"), "text", each, f"doc_id {kind}, kept binary, cut array<struct<begin:long,end:long>>")
