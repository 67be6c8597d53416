"""Quality rules: documents that mostly repeat themselves, found by a suffix array over their words.

A document's suffixes are sorted by their words. Neighbours in that order share the longest
common prefixes, so the common-prefix intervals of the array are the substrings that occur
more than once. The spans of those with at least ``MIN_WORDS`` words are united; a document is
rejected when they cover too much of it or when one of them is too long a share of it. Both limits
lie well below what the plain rule on short windows allows, so that long passages weigh more.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerframe.llm.text import BYTE_VALUES, Hashes, Words, line_spans, map_texts, mix, owners, text_bytes

WINDOW = 5  # words in a window of the plain repetition rule
MIN_WORDS = 10  # shortest repeated substring that counts as repetition
MAX_COVERED = 0.1  # share of a document's words that repeated substrings may cover; 99 % of clean texts stay below
MAX_LONGEST = 0.05  # share of a document's words that one repeated substring may span; likewise
NOTICE = 15  # words of a notice that clean short texts hold twice, such as a license line
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))

MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, base_failed boolean, kept boolean"
)


def repeated(key: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    out = np.zeros(len(key), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def covered(start: np.ndarray, end: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the spans."""
    step = np.zeros(size + 1, np.int64)
    np.add.at(step, start, 1)
    np.add.at(step, end, -1)
    return np.cumsum(step[:-1]) > 0


def suffix_array(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Places of ``value`` in the order of the rows' suffixes, by prefix doubling."""
    n, k = len(value), 1
    rank = np.unique(mix(value ^ mix(row)), return_inverse=True)[1]
    end = np.searchsorted(row, row, "right")
    while n and rank.max() < n - 1:
        place = np.arange(n) + k
        after = np.where(place < end, rank[np.minimum(place, n - 1)] + 1, 0)
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1]
        k *= 2
    return np.argsort(rank)


def common_prefixes(order: np.ndarray, value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Words that each suffix shares with the one before it in the array; 0 across documents."""
    left, right = order[:-1], order[1:]
    room = np.searchsorted(row, row, "right")
    most = np.where(row[left] == row[right], np.minimum(room[left] - left, room[right] - right), 0)
    low, hashes = np.zeros(len(most), np.int64), Hashes(value)
    while (open_ := low < most).any():
        middle = (low + most + 1) // 2
        same = hashes.of(left, left + middle) == hashes.of(right, right + middle)
        low, most = np.where(open_ & same, middle, low), np.where(open_ & ~same, middle - 1, most)
    return np.concatenate([[0], low, [0]])


def repeats(value: np.ndarray, row: np.ndarray) -> np.ndarray:
    """Length of the longest substring starting at each word that occurs elsewhere in its document.

    That is the value of the deepest common-prefix interval that holds the word's suffix.
    """
    out = np.zeros(len(value), np.int64)
    if len(value):
        order = suffix_array(value, row)
        shared = common_prefixes(order, value, row)
        out[order] = np.maximum(shared[:-1], shared[1:])
    return out


def measure(column: pa.Array) -> dict[str, np.ndarray]:
    """The rules' figures and verdict for each text."""
    data, bounds = text_bytes(column)
    size, words = len(column), Words(data, bounds)

    def count(mask: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask)])
        return sums[ends[1:]] - sums[ends[:-1]]

    owner = owners(words.count)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    letters = np.bincount(owner, chars[words.end] - chars[words.start], size).astype(np.int64)

    # Lines without a word do not count.
    line_start, line_end, line_row, _ = line_spans(data, bounds)
    full = np.searchsorted(words.start, line_start) < np.searchsorted(words.start, line_end)
    line_start, line_end, line_row = line_start[full], line_end[full], line_row[full]
    line = mix(mix(Hashes(BYTE_VALUES[data]).of(line_start, line_end)) ^ mix(line_row))
    again = np.ones(len(line), bool)
    again[np.unique(line, return_index=True)[1]] = False
    dup_lines = np.bincount(line_row, again, size).astype(np.int64)

    first, value, row = words.shingles(WINDOW)
    whole = words.count[row] >= WINDOW
    first, row = first[whole], row[whole]
    twice = repeated(mix(value[whole] ^ mix(row)))
    in_window = covered(first[twice], first[twice] + WINDOW, len(words.hash))
    repeat_words = count(in_window, words.bounds)

    # Only documents with a repeated window can have a longer repeat.
    looked = (repeat_words > 0)[owner]
    length = np.zeros(len(owner), np.int64)
    length[looked] = repeats(words.hash[looked], owner[looked])
    start = np.flatnonzero(length >= MIN_WORDS)
    covered_words = count(covered(start, start + length[start], len(owner)), words.bounds)
    longest = np.zeros(size, np.int64)
    np.maximum.at(longest, owner[start], length[start])

    failed = (words.count < 10) | (100 * repeat_words > 20 * words.count)
    kept = ~failed & (covered_words <= np.maximum(MAX_COVERED * words.count, 2 * NOTICE)) & (longest <= np.maximum(MAX_LONGEST * words.count, NOTICE))
    return {
        "n_words": words.count, "word_chars": letters, "n_symbols": count(SYMBOLS[data], bounds), "n_dup_lines": dup_lines,
        "n_repeat_words": repeat_words, "n_covered_words": covered_words, "longest_repeat": longest, "base_failed": failed, "kept": kept,
    }


def judge_repetition(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Figures and verdict of every document; a null or empty text has no words and fails."""

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = measure(batch[text])
        return pa.RecordBatch.from_arrays([batch[id_column], *map(pa.array, found.values())], [id_column, *found])

    kind = docs.schema[id_column].dataType.simpleString()
    return map_texts(docs.select(id_column, text), text, each, f"`{id_column}` {kind}, {MEASURES}")


def drop_repetitive(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with all their columns as they were."""
    return map_texts(docs, text, lambda batch: batch.filter(pa.array(measure(batch[text])["kept"])), docs.schema)
