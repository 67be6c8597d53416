"""WARC archives of web pages, written in parallel with the same files on every run.

Pages are sorted into shards: ranges of their id that hold about as many bytes each. The ranges, a
shard's records and their order depend on the pages alone, so every run writes the same files. A task writes its files under temporary names; the names that Spark commits
are then moved into place and listed in a manifest, which is written last. What an interrupted or
repeated task left is never listed. Readers start from the manifest.
"""

from __future__ import annotations

import base64
import hashlib
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.numbering import number_rows

SHARD_BYTES = 1 << 30  # of payload in a shard, which one task compresses
SMALL_SHARD = 4 << 20  # bytes in each shard of a collection too small for ``SHARDS`` larger ones
SHARDS = 64  # shards that a collection has at least, if they are not that small
ROLL_BYTES = 128 << 20  # compressed bytes after which a shard goes on in another file
DATE = "1970-01-01T00:00:00Z"  # of records whose capture time is unknown
MANIFEST = "shard long, file string, temporary string, records long, bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(name: str, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP header of its page and leaves out the body."""
    body = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    digest = sha1(payload)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or f"urn:page:{page_id}")
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Target-URI": target, "WARC-Date": DATE}
    if refers_to is None:
        body += payload
    else:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": profile}
    fields |= {"WARC-Payload-Digest": f"sha1:{digest}", "WARC-Block-Digest": f"sha1:{sha1(body)}"}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(body))}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    packer = zlib.compressobj(wbits=31)
    return packer.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n") + packer.flush()


def write_shards(folder: str) -> callable:
    """A task that writes sorted rows of whole shards and yields the manifest row of each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        out, file, shard, page = None, {}, None, object()

        def close() -> Iterator[pa.RecordBatch]:
            if out:
                out.close()
                yield pa.RecordBatch.from_pylist([file], pa.schema([("shard", pa.int64()), ("file", pa.string()), ("temporary", pa.string()), ("records", pa.int64()), ("bytes", pa.int64())]))

        for batch in batches:
            for row in zip(*[batch[c] for c in ("shard", "page_id", "first", "digest", "url", "html")]):
                new_shard, page_id, first, digest, url, html = [v.as_py() for v in row]
                if page_id != page:
                    page, originals, seen = page_id, {}, 0
                if first is not None:  # stands before its page and names the page it repeats
                    originals[digest] = first
                    continue
                if out is None or new_shard != shard or file["bytes"] >= ROLL_BYTES:
                    yield from close()
                    nth = file["nth"] + 1 if out and new_shard == shard else 0
                    shard = new_shard
                    file = {"shard": shard, "nth": nth, "file": f"pages-{shard:012d}-{nth:05d}.warc.gz", "temporary": uuid.uuid4().hex, "records": 0, "bytes": 0}
                    out = store.open_output_stream(f"{root}/{file['temporary']}", compression=None)
                name = f"{page_id}:{seen}" if seen else str(page_id)
                packed = record(name, page_id, url, (html or "").encode(), originals.get(digest))
                originals.setdefault(digest, page_id)  # of repeated rows the first is the response
                seen += 1
                file["records"] += 1
                file["bytes"] += len(packed)
                out.write(packed)
        yield from close()

    return run


def tasks(spark: SparkSession) -> int:
    """In how many tasks files are dealt with; without a number, the few bytes of their names would end up in one."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shard_starts(rows: DataFrame) -> list[int]:
    """The smallest page id of every shard but the first: about one for each GB of payload."""
    pages, size = rows.where("page_id is not null").agg(F.count("*"), F.sum(F.octet_length("html"))).first()
    target = min(SHARD_BYTES, max(SMALL_SHARD, -(-(size or 0) // SHARDS)))
    if (size or 0) <= target:
        return []
    each = -(-pages // -(-size // target))
    numbered = number_rows(rows.select("page_id").where("page_id is not null"), "page_id", name="place")
    return sorted({r["page_id"] for r in numbered.where((F.col("place") > 1) & (F.col("place") % each == 1 % each)).select("page_id").collect()})


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write a record per page and the manifest ``folder``/manifest.

    Of pages with equal payloads the one with the smallest id is a response, the others revisit
    it. A null payload is empty; a null id sorts first, in a shard of its own. Repeated rows each get a record. ``folder`` is new
    and on a file system that all executors reach.
    """
    spark = pages.sparkSession
    work = f"{folder}/writing-{uuid.uuid4().hex}"
    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.coalesce(html, F.lit("")).alias("html"), F.col(url).alias("url")).withColumn("digest", F.sha1("html"))
    ids = rows.select("page_id", "digest").where("page_id is not null")
    firsts = ids.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last").select("digest", "first")
    repeats = ids.join(firsts, "digest").where("page_id > first").distinct().withColumns({"html": F.lit(None).cast("string"), "url": F.lit(None).cast("string")})
    splits = [-math.inf, *sorted(set(map(float, shard_starts(rows)))), math.inf]
    both = rows.withColumn("first", F.lit(None).cast("long")).unionByName(repeats).withColumn("place", F.coalesce(F.col("page_id").cast("double"), F.lit(math.nan)))
    if len(splits) > 2:
        both = Bucketizer(splits=splits, inputCol="place", outputCol="range", handleInvalid="keep").transform(both)
    else:
        both = both.withColumn("range", F.lit(0))
    both = both.withColumn("shard", F.when(F.col("page_id").isNull(), 0).otherwise(F.col("range") + 1).cast("long"))
    ordered = both.repartition("shard").sortWithinPartitions("shard", "page_id", F.col("first").asc_nulls_last(), "digest", "url")
    ordered.select("shard", "page_id", "first", "digest", "url", "html").mapInArrow(write_shards(work), MANIFEST).write.parquet(f"{work}/manifest")

    def publish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for temporary, file in zip(batch["temporary"].to_pylist(), batch["file"].to_pylist()):
                source = f"{root}/{work.rsplit('/', 1)[1]}/{temporary}"
                if store.get_file_info(source).type != fs.FileType.NotFound:  # else moved by a lost task
                    store.move(source, f"{root}/{file}")
            yield batch

    moved = spark.read.parquet(f"{work}/manifest").repartition(tasks(spark), "file").mapInArrow(publish, MANIFEST)
    moved.drop("temporary").write.parquet(f"{folder}/manifest")
    store, root = fs.FileSystem.from_uri(work)
    store.delete_dir(root)  # made above; holds only what no committed task listed


def members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """The records of an archive, one after the other."""
    unpack, parts = zlib.decompressobj(31), []
    while data := stream.read(size):
        while data:
            parts.append(unpack.decompress(data))
            data = unpack.unused_data
            if unpack.eof:
                yield b"".join(parts)
                unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the archive ends within a record")


def parse(raw: bytes) -> dict:
    """A record's page, type, references and payload; raises if the payload differs from its digest."""
    head, _, block = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    name, original = (fields.get(f, "").strip("<>").split(":")[2:3] for f in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    response = fields["WARC-Type"] == "response"
    if response and sha1(payload) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} differs from its digest")
    return {
        "page_id": None if name == ["None"] else int(name[0]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
        "refers_to": int(original[0]) if original else None, "payload_digest": digest,
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload": payload if response else None,
    }


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """Every record of the archives that the manifest lists; revisits have no payload of their own."""
    types = [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for file in batch["file"].to_pylist():
                rows, size = [], 0
                with store.open_input_stream(f"{root}/{file}", compression=None) as stream:
                    for raw in members(stream):
                        rows.append(parse(raw) | ({} if payload else {"payload": None}))
                        size += len(raw)
                        if size > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, pa.schema(types))
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, pa.schema(types))

    return spark.read.parquet(f"{folder}/manifest").select("file").repartition(tasks(spark), "file").mapInArrow(run, RECORDS)
