"""Near documents, repeated lines and repeated substrings, against comparing everything with everything."""

import random
from itertools import combinations

import pytest

from ledgerframe.llm import near_documents, similar, substrings
from ledgerframe.session import scratch_path
from tests.llm.test_filters import WORD, prose


def edited(text: str, edits: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"edit{pick.random()}"
    return " ".join(words)


def swapped(text: str, places: int, seed: int) -> str:
    pick, words = random.Random(seed), text.split(" ")
    for i in pick.sample(range(len(words)), places):
        words[i] = prose(pick.random(), 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    texts = [edited(base, i % 9, i) for i in range(60)] + [prose(i, 80) for i in range(2, 30)]
    texts += [texts[5], texts[5], edited(texts[8], 1, 99), None, "", "  ", "two words", "Two  WORDS", "\n".join([prose(2, 80), prose(77, 9), "", "ok"])]
    return spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_lines string")


def groups(sets: dict, linked) -> dict:
    smallest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a, b in combinations(sets, 2):
            if sets[a] and sets[b] and smallest[a] != smallest[b] and linked(sets[a], sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
                changed = True
    return smallest


def test_document_groups_match_all_pairs(spark, docs):
    sets = {}
    for r in docs.collect():
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    expected = groups(sets, lambda a, b: 100 * len(a & b) >= 80 * len(a | b))
    got = near_documents.join_documents(docs, scratch_path(spark, "test")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (len(sets[k]), expected[k]) for k in sets}
    kept = near_documents.keep_one(docs, scratch_path(spark, "test"))
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_close_pairs_within_a_template_are_one_document(spark):
    template = prose(21, 150)
    family = [swapped(template, 3, i) for i in range(200)]
    rows = dict(enumerate(family + [swapped(text, 3, 9000 + i) for i, text in enumerate(family)]))
    sets = {k: {hash(tuple(t.split(" ")[i : i + 5])) for i in range(146)} for k, t in rows.items()}
    expected = groups(sets, lambda a, b: 9 * len(a & b) >= 4 * len(a) + 4 * len(b))  # 80 percent of the union
    got = near_documents.join_documents(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), scratch_path(spark, "test"))
    assert {r.doc_id: r.component_id for r in got.collect()} == expected


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = similar.components(spark.createDataFrame(links, "a long, b long"), scratch_path(spark, "test"))
    assert {r.id: r.component for r in got.collect()} == {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 130)} | {201: 200}


@pytest.mark.parametrize("crowded", [20_000, 1])
def test_repeated_bytes_match_a_search_of_every_place(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    passage, size = prose(3, 20), 50
    texts = [f"{prose(i, 15)} {passage[i:]} {prose(i + 50, 15)}" for i in range(12)] + ["a" * 120, "é" * 60, None, "", "short", passage, passage]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    data = {k: (t or "").encode() for k, t in enumerate(texts)}
    places: dict[bytes, int] = {}
    for b in data.values():
        for i in range(len(b) - size + 1):
            places[b[i : i + size]] = places.get(b[i : i + size], 0) + 1
    for r in substrings.cut_repeats(docs, scratch_path(spark, "test"), length=size).collect():
        b = data[r.doc_id]
        gone = {i + k for i in range(len(b) - size + 1) if places[b[i : i + size]] > 1 for k in range(size)}
        assert bytes(r.kept) == bytes(x for i, x in enumerate(b) if i not in gone)
        assert sum(s.end - s.begin for s in r.cut) == len(gone)


def test_rarest_shingles_miss_no_similar_pair():
    """Every pair of sets at the limit or above shares a key, as the shorter and the longer one."""
    import numpy as np
    import pyarrow as pa

    from ledgerframe.llm.similar import rare_shingles

    rng = np.random.default_rng(5)
    base = rng.integers(-(2**62), 2**62, 400)
    sets = [np.unique(np.concatenate([base[rng.random(400) < keep][: rng.integers(1, 400)], rng.integers(0, 2**62, extra)])) for keep in (0.85, 0.95, 1) for extra in (0, 1, 9, 40) for _ in range(12)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(sets))), pa.array(range(len(sets))), pa.array(sets, pa.list_(pa.int64()))], ["id", "component", "shingles"])
    for common in (np.zeros(0, np.int64), base[::-1], base[:50]):
        rows = rare_shingles(batch, common, 80).to_pylist()
        keys = [[{r["key"] for r in rows if r["id"] == i and r["longer"] == side} for i in range(len(sets))] for side in (False, True)]
        similar = 0
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                both = len(np.intersect1d(a, b))
                if 100 * both >= 80 * (len(a) + len(b) - both):
                    x, y = (i, j) if (len(a), i) <= (len(b), j) else (j, i)
                    similar += 1
                    assert keys[0][x] & keys[1][y]
        assert similar > 50


def test_regions_hold_each_text_of_a_shared_band_once(spark):
    """Repeated rows count once, and bands of a single text or of none leave nothing. The bands are made up."""
    pick = random.Random(4)
    rows = [(i, [pick.randrange(-(2**63), 2**63) if pick.random() < 0.5 else pick.randrange(40) << 57 for _ in range(4)], b"aa") for i in range(200)]
    rows += rows[:50] + [(900, None, None), (901, [5], b"aa"), (901, [5], b"aa")]
    scratch, held = scratch_path(spark, "test"), {}
    for i, bands, _ in rows:
        for band in bands or ():
            held.setdefault(band, set()).add(i)
    similar.gather(spark.createDataFrame(rows, "id long, bands array<long>, sketch binary"), scratch)
    got = [tuple(r) for r in spark.read.parquet(f"{scratch}/regions").select("band", "id", "n").collect()]
    assert sorted(got) == sorted((band, i, len(ids)) for band, ids in held.items() if len(ids) > 1 for i in ids)
