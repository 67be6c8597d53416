"""Ranked search equals scoring every document for every query."""

import math
import random
import re

import pytest

from ledgerframe.llm import ranked_search
from ledgerframe.session import scratch_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def best(docs, items, k) -> list[tuple]:
    """The rows of the result, by the formula written out."""
    held = [(d, terms(t)) for d, t in docs]
    n_docs, total = sum(bool(t) for _, t in held), sum(len(t) for _, t in held)
    queries, out = {}, []
    for item, text in items:
        queries.setdefault(item, set()).update(terms(text))
    for item, wanted in queries.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in own for _, own in held) + 1))) for t in wanted}
        found = []
        for doc, own in held:
            m = 10 + 90 * len(own) * n_docs // max(total, 1)
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 8 * m)) for t, w in weight.items() if t in own)
            if score > 0:
                found.append((-score, doc is None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:k], 1)]
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    words = [f"{w}{i}" for i in range(60) for w in ("É", "b", "C")]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.choice([1, 5, 40, 300]))) for _ in range(400)]
    docs = [(i * 7 % 1000, rng.choice([t, t.replace(" ", "-\x7f_"), t.upper()])) for i, t in enumerate(texts + texts[:100])]
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, texts[0]), (None, texts[1]), (2003, "only here"), *docs[:5]]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 25])))) for i in range(25)] + [(3, "b1 b2"), (50, None), (51, "nowhere"), (None, "only É0"), (52, texts[5])]
    return docs, items


@pytest.mark.parametrize("leaf, block, per_pass", [(64, 4096, 5000), (2, 90, 9)])
def test_results_equal_brute_force(spark, rows, monkeypatch, leaf, block, per_pass):
    for name, value in (("LEAF", leaf), ("BLOCK", block), ("QUERIES_PER_PASS", per_pass)):
        monkeypatch.setattr(ranked_search, name, value)
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows[0]], "doc_id long, text string, size int").repartition(3)
    items = spark.createDataFrame(rows[1], "item_id long, text string")
    got = ranked_search.rank_documents(docs, items, scratch_path(spark, "test")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(best(*rows, 10), key=str)


def test_subtrees_leave_out_what_cannot_win(rows):
    """A query for a rare term looks at few documents' scores."""
    import numpy as np

    lists = [np.array([0, 1, 2 + i % 40], np.int32) for i in range(4000)]
    block = ranked_search.Block(np.arange(4000), np.full(4000, 100), lists, [np.ones(3, np.int32)] * 4000)
    weight, found = np.zeros(42, np.int64), []
    weight[7] = 5
    block.search(weight, found, 3)
    assert sorted(-d for _, d in found) == [5, 45, 85]
    assert sum(7 in part.terms for part in block.root.parts) <= 2 < len(block.root.parts)


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables(spark, docs, items):
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert ranked_search.rank_documents(*frames, scratch_path(spark, "test")).collect() == []
