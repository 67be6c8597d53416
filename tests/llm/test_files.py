"""Token files, packed sequences and page archives: exact round trips of small made-up rows."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerframe.llm import archives, packing, token_files, tokens
from ledgerframe.session import scratch_path
from tests.llm.test_filters import prose

TEXTS = ["One two,  three.", None, "", " don't | stop ||\n\n x", "ab\u00a0 cd 中文 ", "word " * 9000, "y" * 500, prose(1, 500), prose(1, 500), "<|endoftext|>", "a <|endoftext|> b<|startoftext|>c <|endoftext| >"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(99 - i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")


def expected(name: str, end: int) -> dict[int, list[int]]:
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(name))
    return {99 - i: tokenizer.encode(t or "", add_special_tokens=False).ids + [end] for i, t in enumerate(TEXTS)}


def test_token_files_return_every_id_in_order(spark, docs):
    folder, wanted, start = scratch_path(spark, "test"), expected("byte_bpe_50k.json", 2), 0
    token_files.write_token_files(docs, folder, tokens.tokenizer_path("byte_bpe_50k.json"), end=2)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    sums = {r.doc_id: r.ids_crc32 for r in tokens.with_crc32(token_files.read_token_files(spark, folder)).collect()}
    for key in sorted(wanted):
        assert (rows[key].start, rows[key].n_tokens, rows[key].ids) == (start, len(wanted[key]), wanted[key])
        assert sums[key] == zlib.crc32(np.array(wanted[key], "<u4").tobytes())
        start += len(wanted[key])


def test_sequences_hold_every_piece_without_gaps(spark, docs):
    wanted = expected("word_bpe_49k.json", 1)
    rows = packing.pack_documents(docs, scratch_path(spark, "test"), tokens.tokenizer_path("word_bpe_49k.json"), 1, 512).collect()
    sequences: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert (r.start, r.length) == (512 * r.piece, len(r.ids))
        assert r.ids == wanted[r.doc_id][r.start : r.start + 512] and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert sum(r.length for r in rows) == sum(map(len, wanted.values()))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512


@pytest.mark.parametrize("counts", [{}, {10: 7}, {4: 3, 6: 2}, {5: 5, 3: 9, 1: 4}, {k: 50 - k for k in range(1, 41)}])
def test_lengths_fill_sequences(counts):
    capacity, used, placed = (10 if max(counts, default=0) <= 10 else 40), {}, dict.fromkeys(counts, 0)
    runs = sorted(packing.pack_lengths(counts, capacity))
    for i, (length, first, sequence, each, offset) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for n in range(last - first):
            used.setdefault(sequence + n // each, []).append((offset + n % each * length, length))
            placed[length] += 1
    assert placed == counts
    for places in used.values():
        places.sort()
        assert places[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and sum(places[-1]) <= capacity
    assert len(used) <= 1.15 * sum(k * n for k, n in counts.items()) / capacity + 1


def test_archives_return_every_page(spark, monkeypatch):
    monkeypatch.setattr(archives, "ROLL_BYTES", 600)
    pages = [(5, "http://a/ b", "<p>same</p>"), (1003, None, "<p>same</p>"), (2, "http://c", None), (7, "http://d", ""), (9, "http://e", "é" * 5000), (None, "http://f", "x"), (5, "http://a/ b", "<p>same</p>")]
    folder = scratch_path(spark, "test")
    archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    got = archives.read_archives(spark, folder).collect()
    assert sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in got) == sorted([
        (0, "response", None, 1), (2, "response", None, 0), (7, "revisit", 2, 0), (5, "response", None, 11), (5, "revisit", 5, 11), (9, "response", None, 10000), (1003, "revisit", 5, 11)], key=lambda r: (r[0], r[1]))
    assert {r.payload_digest for r in got if r.page_id == 9} == {archives.sha1(("é" * 5000).encode())}


def test_archives_are_the_same_files_on_every_run(spark, monkeypatch):
    monkeypatch.setattr(archives, "SMALL_SHARD", 20_000)
    monkeypatch.setattr(archives, "SHARDS", 5)
    monkeypatch.setattr(archives, "ROLL_BYTES", 4_000)
    ids = [*range(300), *range(10**12, 10**12 + 100)]  # a few ids far from the others
    pages = spark.createDataFrame([(i, prose(i % 390, 60), i) for i in ids], "page_id long, html string, shard long").withColumn("url", F.lit("http://a"))
    listed = []
    for parts in (3, 7):
        folder = scratch_path(spark, "test")
        archives.write_archives(pages.repartition(parts), folder)
        listed.append(sorted(spark.read.parquet(f"{folder}/manifest").select("file", "shard", "records", "bytes").collect()))
        got = archives.read_archives(spark, folder).collect()
        assert sorted(r.page_id for r in got) == ids
    assert listed[0] == listed[1]
    shards = {shard: sum(r.records for r in listed[0] if r.shard == shard) for shard in {r.shard for r in listed[0]}}
    assert len(shards) == 5 and max(shards.values()) == 80
    last = {max(r.file for r in listed[0] if r.shard == shard) for shard in shards}
    assert all(4_000 <= r.bytes < 5_000 for r in listed[0] if r.file not in last)
    archives.write_archives(pages.limit(0), folder := scratch_path(spark, "test"))
    assert archives.read_archives(spark, folder).count() == 0


def test_new_words_are_encoded_in_parts():
    encoder = tokens.Encoder(tokens.tokenizer_path("word_bpe_49k.json"), 1)
    whole, parts = encoder.tokenizer, []

    class Watched:
        encode = whole.encode

        def encode_batch_fast(self, texts, **options):
            parts.extend(text.count(tokens.MARK) for text in texts)
            return whole.encode_batch_fast(texts, **options)

    encoder.tokenizer = Watched()
    text = " ".join(f"w{n}x" for n in range(10_000))
    ids = memoryview(encoder.encode([text])[0]).cast("I").tolist()
    assert ids == whole.encode(text, add_special_tokens=False).ids + [1]
    assert sum(parts) == 10_000 and max(parts) <= tokens.TOGETHER
