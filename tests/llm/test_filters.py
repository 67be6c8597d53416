"""Document and URL filters on small made-up rows, against step-by-step versions."""

import random
import re
from collections import Counter

import pytest

from ledgerframe.llm import contamination, repetition, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string"  # the last clashes with a name the operators use


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    item = prose(1, 30)
    texts = [None, "", " \n\t", "short", prose(2, 300), prose(3, 40) + "\n" + item + "\n" + prose(4, 3000), item, item,
             "again and again " * 60, prose(5, 50) + "\n" + prose(5, 50), "# $ é\u00a0ü |\n" * 4, "x" * 100_000]
    return spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], SCHEMA)


def test_repetition_figures_match_counting(docs):
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)} if len(windows) < 500 else set()
        lines = [line for line in text.split("\n") if WORD.search(line)]
        found = got[row.doc_id]
        assert (found.n_words, found.word_chars) == (len(words), sum(map(len, words)))
        assert (found.n_repeat_words, found.n_dup_lines) == (len(twice), len(lines) - len(set(lines)))
        assert found.base_failed == (len(words) < 10 or len(twice) > 0.2 * len(words))


def test_longest_repeat_is_found_with_its_span(spark):
    passage = prose(7, 60)
    text = " ".join([prose(8, 100), passage, prose(9, 50), passage])
    found = repetition.judge_repetition(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (found.longest_repeat, found.n_covered_words, found.kept) == (60, 120, False)


def test_long_passages_weigh_more_than_short_windows(spark):
    def twice(n: int, rest: int) -> str:
        return " ".join([prose(8, rest), prose(7, n), prose(9, rest), prose(7, n)])

    texts = [twice(70, 430), twice(13, 60), twice(20, 430)]  # a passage, a short notice and a passage of a small share
    found = repetition.judge_repetition(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_covered_words, r.base_failed, r.kept) for r in sorted(found)] == [(140, False, False), (26, False, True), (40, False, True)]


def test_kept_documents_keep_their_columns(docs):
    kept = repetition.drop_repetitive(docs)
    assert kept.schema == docs.schema
    assert {r.doc_id for r in kept.collect()} == {4, 5, 6, 7}
    assert repetition.drop_repetitive(docs.limit(0)).count() == 0


def test_items_are_found_inside_long_documents(spark, docs):
    items = spark.createDataFrame([(1, prose(1, 30)), (2, prose(11, 30)), (3, None), (4, "")], "item_id int, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(5, 1), (6, 1), (7, 1)]
    assert contamination.drop_contaminated(docs, items).count() == 9
    assert contamination.find_contamination(docs, items.limit(0)).count() == 0


def test_short_items_are_found_inside_long_documents(spark):
    texts = {i: prose(i, n) for i, n in enumerate([1, 2, 3, 4] + [5, 6, 7, 9, 12, 13] * 10)}
    texts = {i: t.replace(" ", " q", 1) + "z" for i, t in texts.items()}  # words of no other text
    rows = [(i, f"{prose(i + 100, 700)} {t.upper()}\n{prose(i + 200, 700)}") for i, t in texts.items()] + [(999, prose(999, 900)), (1000, None)]
    items, docs = (spark.createDataFrame(x, s) for x, s in ((list(texts.items()), "item_id int, text string"), (rows, "doc_id long, text string")))
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in found) == [(i, i, 1.0) for i in texts]
    assert {r.doc_id for r in contamination.drop_contaminated(docs, items).collect()} == {999, 1000}


def test_toxic_words_are_learned_from_a_few_documents(spark):
    # Made-up texts; "vile" stands for an insult.
    rows = [(i, prose(i, 40) + (" Vile, " if i % 5 == 0 else " ") + prose(i + 999, 40)) for i in range(400)] + [(400, None), (401, "")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 300)], "doc_id long, toxic int")
    from pyspark.sql import functions as F

    scores = {r.doc_id: r for r in toxicity.score_toxicity(texts, labels, F.col("doc_id") >= 200).collect()}
    assert len(scores) == 402 and all(0 <= r.score <= 1 for r in scores.values())
    right = sum((scores[i].score >= 0.5) == (i % 5 == 0) for i in range(200, 400))
    assert right >= 190


def test_url_rules_written_and_mined(spark):
    urls = ["http://A.Example.org/es/1", "x://org", "https://b.com/de/9?x", "https://com/fr/", None, "no scheme", "http://notorg/", "http://u.example.org/en/12"]
    bad = [f"http://{h}.net/casino/{i}" for i, h in enumerate("abcdefghijklmnop")]
    good = [f"http://{h}.net/news/{i}" for i, h in enumerate("abcdefghijklmnop" * 4)]
    pages = spark.createDataFrame(list(enumerate(urls + bad + good)), "page_id long, url string")
    labels = spark.createDataFrame([(len(urls) + i, i < len(bad)) for i in range(len(bad + good)) if i % 5], "page_id long, bad boolean")
    got = {r.page_id: r for r in url_rules.judge_urls(pages, labels).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(len(urls))] == [
        ("a.example.org", "/es/1", "example.org/es/", "block"), ("org", "", None, "allow"), ("b.com", "/de/9", "com/de/", "block"), ("com", "/fr/", "com/fr/", "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("notorg", "/", None, "allow"), ("u.example.org", "/en/12", "example.org/en/1", "block")]
    assert {got[len(urls) + i].verdict for i in range(len(bad))} == {"block"}
    assert {got[len(urls) + len(bad) + i].verdict for i in range(len(good))} == {"allow"}


def test_words_of_a_url_template_are_mined_as_one(spark):
    words = "/".join(chr(97 + i) * 3 for i in range(25))
    urls = [f"http://x.net/{words}/{i}" for i in range(50)] + [f"http://x.net/news/{i}" for i in range(50)] + ["http://y.net/aaa", "http://y.net/other"]
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(urls)], "page_id long, url string, tokens string")
    labels = spark.createDataFrame([(i, i < 50) for i in range(100)], "page_id long, bad boolean")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, labels).collect()}
    assert {i for i in got if got[i] == "block"} == {*range(50), 100}
    assert url_rules.judge_urls(pages.limit(0), labels).count() == 0
