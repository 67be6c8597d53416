"""The security list: next batch, the batch schedule and duplicates."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from ledgerframe.operators.listing import (
    batch_schedule,
    derive_short_list,
    listing_changes,
    listing_duplicates,
    listing_reconcile,
    names_over_time,
    next_batch,
    security_list_from_pages,
)
from ledgerframe.schema import LISTING_PAGES
from tests.fixtures import listings, statement_rows


def test_next_batch(spark):
    lst = listings(spark, ["00005", "00001", "00003", "00002"])
    got = [(r.rank, r.code) for r in next_batch(lst, "00005", n=2).orderBy("rank").collect()]
    assert got == [(1, "00001"), (2, "00003")]
    assert [r.code for r in next_batch(lst, "5", n=10).orderBy("rank").collect()] == ["00001", "00003", "00002"]


def test_unknown_checkpoint_is_an_error(spark):
    with pytest.raises(ValueError):
        next_batch(listings(spark, ["00005"]), "00009")


def _schedule_by_steps(codes, checkpoint, n):
    """The next-batch rule repeated one batch at a time, as a brute-force check."""
    norm = [None if c is None else (c.strip().zfill(5) if c.strip().isdigit() and len(c.strip()) <= 4 else c.strip()) for c in codes]
    out, seen, c, k = [], set(), checkpoint, 0
    while True:
        start = norm.index(c)
        batch = tuple(range(start + 1, min(start + 1 + n, len(norm))))
        if not batch or batch in seen:
            break
        seen.add(batch)
        k += 1
        out += [(k, i + 1, p + 1, norm[p]) for i, p in enumerate(batch)]
        c = norm[batch[-1]]
        if c is None:
            break
    return out


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_batch_schedule_equals_stepwise_rule(spark, seed):
    rng = random.Random(seed)
    pool = ["00001", "2", "00003", "00004", "5", None]
    codes = [rng.choice(pool) for _ in range(rng.randint(3, 25))]
    codes[0] = "00009"
    n = rng.randint(1, 4)
    got = sorted(tuple(r) for r in batch_schedule(listings(spark, codes), "00009", n=n).collect())
    assert got == sorted(_schedule_by_steps(codes, "00009", n))


def test_listing_duplicates(spark):
    lst = listings(spark, ["700", "00700", " 700", "00001", None, None], ["甲", "乙", None, "丙", "丁", "戊"])
    got = [tuple(r) for r in listing_duplicates(lst).collect()]
    assert got == [("00700", [1, 2, 3], ["乙", "甲"], [" 700", "00700", "700"])]


def _listing_page(rows):
    cells = "".join(f"<tr><td>{code}</td><td>{name}</td><td>1,000</td><td>{kind}</td></tr>" for code, name, kind in rows)
    head = "<tr><th>股份代號</th><th>股份簡稱</th><th>每手買賣單位</th><th>類別</th></tr>"
    return f'<table class="table-stocklist">{head}{cells}</table>'


def _listing_pages(spark):
    """Made-up snapshots: two with a list, the second of two pages, and a last one without a table."""
    day = [dt.datetime(2025, 1, d, 8) for d in (1, 2, 3)]
    pages = [
        (3, day[1], _listing_page([("00004", "丁", "基金")])),
        (1, day[0], _listing_page([("00001", "甲", "股本"), ("00002", "乙", "股本")])),
        (2, day[1], _listing_page([("00003", "丙", "股本"), ("00001", "甲二", "股本")])),
        (4, day[2], "<p>closed</p>"),
    ]
    return spark.createDataFrame(pages, "page_id long, fetched_at timestamp, html string")


def test_list_positions_follow_fetch_time_page_and_row(spark):
    got = [(r.list_pos, r.page_id, r.code, r.lot_size) for r in security_list_from_pages(_listing_pages(spark)).orderBy("list_pos").collect()]
    assert got == [(1, 1, "00001", 1000), (2, 1, "00002", 1000), (3, 2, "00003", 1000), (4, 2, "00001", 1000), (5, 3, "00004", 1000)]


def test_changes_between_snapshots(spark):
    got = {(r.snapshot_date.day, r.code): (r.change, r.old_name, r.new_name) for r in listing_changes(_listing_pages(spark)).collect()}
    assert got == {
        (2, "00001"): ("renamed", "甲", "甲二"), (2, "00002"): ("removed", "乙", None), (2, "00003"): ("added", None, "丙"),
        (2, "00004"): ("added", None, "丁"), (3, "00001"): ("removed", "甲二", None), (3, "00003"): ("removed", "丙", None),
        (3, "00004"): ("removed", "丁", None),
    }


def test_reconcile_and_short_list_use_the_latest_snapshot(spark):
    pages, working = _listing_pages(spark), listings(spark, ["1", "00002", "00003"], ["甲", "乙", "丙"])
    assert sorted((r.code, r.status) for r in listing_reconcile(working, pages).collect()) == [(c, "not_listed") for c in ("00001", "00002", "00003")]
    listed = pages.where("page_id < 4")
    assert sorted((r.code, r.status) for r in listing_reconcile(working, listed).collect()) == [("00001", "renamed"), ("00002", "not_listed")]
    short = [tuple(r) for r in derive_short_list(listed, working.where("code = '1'")).orderBy("list_pos").collect()]
    assert short == [(1, "00003", "丙", "股本", False), (2, "00001", "甲二", "股本", True)]


def test_facts_keep_the_name_of_their_time(spark):
    """Two made-up snapshots; the second renames one security and drops the other."""
    row = "<tr><td>{}</td><td>{}</td></tr>"
    page = '<table class="table-stocklist"><tr><th>股份代號</th><th>股份簡稱</th></tr>{}</table>'
    at = [dt.datetime(2026, 1, d, 12) for d in (2, 5)]
    snapshots = [page.format(row.format("7", "old") + row.format("00007", "again") + row.format("8", "")), page.format(row.format("00007", "new"))]
    pages = spark.createDataFrame([(i, t, 1, h) for i, (t, h) in enumerate(zip(at, snapshots))], LISTING_PAGES)
    days = [("lrb_1", dt.datetime(2026, 1, 1)), ("lrb_2", dt.datetime(2026, 1, 2, 1)), ("lrb_4", dt.datetime(2026, 1, 4)), ("lrb_9", dt.datetime(2026, 1, 9)), ("x_9", dt.datetime(2026, 1, 9))]
    rows = statement_rows(spark, [(f, i, c, "25-12-31", "12-31", "g", "m", "1", None, t) for f, t in days for i, c in enumerate(["7", "8", None, "9"])])
    got = names_over_time(rows.union(rows), pages)
    first, second = (t.date() for t in at)
    assert sorted(((r.file_name, r.code, r.snapshot_date, r.name) for r in got.collect()), key=str) == [
        ("lrb_2", "00007", first, "old"), ("lrb_2", "00008", first, None), ("lrb_4", "00007", first, "old"), ("lrb_4", "00008", first, None),
        ("lrb_9", "00007", second, "new"),
    ]
