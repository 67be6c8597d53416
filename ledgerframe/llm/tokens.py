"""Token ids of texts, encoded with a public tokenizer file inside Spark tasks."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

KNOWN_WORDS = 300_000  # encoded words a worker remembers; the first ones, which hold the frequent words
TOGETHER = 4096  # words encoded together; the library keeps some hundred bytes for each of their tokens
LONG_WORD = 64  # characters from which a word is encoded each time
MARK = "|"  # stands between words that are encoded together

# White space before a space belongs to one token with it, so such texts are encoded in one go.
MERGED_SPACE = r"\s "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with one tokenizer file, each distinct word once.

    The tokenizers split at a space before they merge, so a text's ids are those of its words,
    each with the space before it. Texts that write out a special token are encoded in one go.
    """

    def __init__(self, path: str, end: int) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        special = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([MERGED_SPACE, *special]))
        self.end = np.array([end], np.uint32).tobytes()
        self.mark = self.ids(" " + MARK)
        self.stops = {stop: self.ids(stop) for stop in ",."}
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def learn(self, words: set[str]) -> None:
        """Add the ids of words that follow a space to the known ones, encoding them together."""
        # Letters never share a token with the comma or full stop after them.
        stopped = {w for w in words if w[-1:] in (",", ".") and w[:-1].isalpha()}
        words = words - stopped | {w[:-1] for w in stopped} - self.known.keys()
        plain = [w for w in words if MARK not in w and len(w) < LONG_WORD]
        self.known.update((w, self.ids(" " + w)) for w in words if MARK in w and len(w) < LONG_WORD)
        for at in range(0, len(plain), TOGETHER):
            part = plain[at : at + TOGETHER]
            text = "".join([f" {w} {MARK}" for w in part])
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(ids == np.frombuffer(self.mark, np.uint32)[0]) * 4
            raw = ids.tobytes()
            self.known.update(zip(part, [raw[a:b] for a, b in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]))
        self.known.update((w, self.known[w[:-1]] + self.stops[w[-1]]) for w in stopped if len(w) <= LONG_WORD)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Little-endian 32-bit ids of each whole text and the end id; null counts as empty."""
        split = [None if not t or self.whole.search(t) else t.split(" ") for t in texts]
        new: set[str] = set()
        for words in split:
            new.update(words or ())
        before = len(self.known)
        self.learn(new - self.known.keys())
        out = []
        for text, words in zip(texts, split):
            if words is None:
                out.append(self.ids(text or "") + self.end)
                continue
            try:
                rest = b"".join(map(self.known.__getitem__, words[1:]))
            except KeyError:  # a long word
                rest = b"".join([self.known.get(w) or self.ids(" " + w) for w in words[1:]])
            out.append(self.ids(words[0]) + rest + self.end)
        for _ in range(len(self.known) - max(before, KNOWN_WORDS)):
            self.known.popitem()  # the newest
        return out


@lru_cache(maxsize=1)
def encoder(path: str, end: int) -> Encoder:
    """The encoder of a Python worker, which keeps the words it knows from task to task."""
    return Encoder(path, end)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """An Arrow list column from little-endian 32-bit ids."""
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def with_crc32(df: DataFrame, ids: str = "ids") -> DataFrame:
    """Replace a column of id lists by ``<name>_crc32``, the checksum of the little-endian 32-bit ids."""
    rest = [f for f in df.schema if f.name != ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch[ids]
            ends = lists.offsets.to_numpy()
            values = memoryview(np.ascontiguousarray(lists.values.to_numpy(), np.uint32)).cast("B")
            sums = [zlib.crc32(values[4 * a : 4 * b]) for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*[batch[f.name] for f in rest], pa.array(sums, pa.int64())], [*[f.name for f in rest], f"{ids}_crc32"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in rest], f"`{ids}_crc32` long"])
    return df.select(*[f.name for f in rest], ids).mapInArrow(run, schema)
