"""Filter audits equal a brute-force version over small made-up texts."""

import random
import re
from itertools import permutations

import pytest

from ledgerframe.llm.filter_audit import Node, audit_filters, filter_results, shared

COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "lost", "shapley"]


def failures(rows) -> dict:
    """The letters that each (id, text) fails, by the rules written out."""
    out = []
    for doc, text, part in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": any(d is not None and doc is not None and d < doc and (t or "") == text for d, t, _ in rows),
        }
        out.append((doc, part or "", "".join(k for k, v in fails.items() if v)))
    return out


def made_up_rows():
    rng = random.Random(4)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", "A", "a b|c", " " * 300, "x " * 300, " ".join(words), " ".join(words) + " #", " ".join(words) * 30, " ".join(words[:200]), "B" * 9 + " ".join(words[:250])]
    rows = [(i, rng.choice(texts), rng.choice([None, "en", "de"])) for i in rng.sample(range(-50, 900), 300)]
    return rows + rows[:20] + [(None, "A", "en"), (None, None, None)]


def test_masks_and_orders_equal_brute_force(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, p, "x", 1) for d, t, p in rows], "doc_id long, text string, lang string, part string, slot int")
    found = filter_results(docs.repartition(5)).cache()
    wanted = failures(rows)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(wanted, key=str)
    lost = {d for d, _, _ in rows if d is not None and d % 3 == 0}
    group = spark.createDataFrame([(d,) for d in [*lost, *lost, 10**6]] + [(None,)], "doc_id long")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(found, {"lost": group}).collect()}
    assert len(got) == 3 * 120 * 5
    for part in ("", "en", "de"):
        masks = [(d, f) for d, p, f in wanted if p == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = masks
            for step, letter in enumerate(order, 1):
                r = got[part, order, step]
                gone = [x for x in left if letter in x[1]]
                left = [x for x in left if letter not in x[1]]
                shapley[letter] += len(gone)
                assert (r.kept, r.removed, r.lost) == (len(left), len(gone), sum(d in lost for d, _ in gone))
                assert (r.redundant, r.unique_fails) == (sum(letter in f for _, f in masks) - len(gone), sum(f == letter for _, f in masks))
        assert all(r.shapley == shapley[o[s - 1]] for (p, o, s), r in got.items() if p == part)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert audit_filters(filter_results(docs), {}).count() == 0


def test_tries_part_texts_where_they_differ():
    texts = [b"", b"abc", b"abd", b"ab", b"abcde", b"x" * 70_000, b"x" * 69_999 + b"y", b"\xff\x00"]
    trie = Node()
    for i, text in enumerate(texts * 2):
        trie.end_of(text).rows.append(i % len(texts))
    assert sorted(end.rows for end in trie.ends()) == [[i, i] for i in range(len(texts))]
    assert [shared(b"xabcd", 1, e) for e in (b"abc", b"abx", b"b", b"", b"abcdef")] == [3, 2, 0, 0, 4]


@pytest.mark.parametrize("size", [3_000_000])
def test_very_long_texts(spark, size):
    texts = ["a" * size + end for end in ("b", "c", "b")]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.failed for r in filter_results(docs).collect()) == ["A", "A", "AE"]
