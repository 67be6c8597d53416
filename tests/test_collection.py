"""Settling a batch, the failure log's order, and how often pages are parsed. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from ledgerframe.plans import jobs
from ledgerframe.plans.collection import run_collection_batch, settle_batch
from ledgerframe.schema import CAPTURES
from ledgerframe.sources.files import append_lines, read_lines
from tests.fixtures import attempts, statement_rows
from tests.test_pages import LRB_TABLE, PAGE

RUN = [("00001", 1, "error"), ("00001", 2, "ok"), ("00002", 1, "Fund page"), ("00003", 1, "error")]


def _captures(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(10, 2, "B1", "1", t, PAGE), (11, 4, "B1", "3", t, PAGE + LRB_TABLE), (12, 99, "B0", "1", t, PAGE)]
    return spark.createDataFrame(rows, CAPTURES)


def test_settled_codes_count_the_facts_of_their_deciding_page(spark):
    got = sorted(tuple(r) for r in settle_batch(attempts(spark, RUN), _captures(spark)).collect())
    assert got == [("00001", "ok", 2, 2), ("00002", "Fund page", 1, 0), ("00003", "pending", 1, 0)]


def test_repeated_and_resumed_runs_write_nothing_twice(spark, tmp_path):
    store, log = str(tmp_path / "store"), str(tmp_path / "log")

    def run(rows):
        out = run_collection_batch(attempts(spark, rows), _captures(spark), store, log).collect()
        lines = [r.line for r in read_lines(spark, log).orderBy("line_id").collect()]
        return [tuple(r) for r in out], spark.read.parquet(store).count(), lines

    first = ([("B1", 1, 1, 1, "00002", ["00003"])], 2, ["00002: Fund page"])
    assert run(RUN) == first
    assert run(RUN) == first
    counts, facts, lines = run([*RUN, ("00003", 2, "Page not found")])
    assert counts == [("B1", 1, 2, 0, "00003", [])]
    assert (facts, lines) == (2, ["00002: Fund page", "00003: Page not found"])


def test_failure_log_keeps_the_order_of_appends(spark, tmp_path):
    log = str(tmp_path / "log")
    many = spark.range(2000).select("id", F.concat(F.lpad(F.col("id").cast("string"), 5, "0"), F.lit(": Fund page")).alias("line"))
    again = spark.createDataFrame([("00007: Exceeded maximum retry attempts",)], "line string")
    append_lines(many.orderBy("id"), log)
    append_lines(again, log, batch="a/b 中-1")
    append_lines(many.where("id = 8"), log)
    got = [r.line[:5] for r in read_lines(spark, log).orderBy("line_id").collect()]
    assert got == [*[f"{i:05d}" for i in range(2000)], "00007", "00008"]
    assert [r.line[:5] for r in read_lines(spark, log, "a/b 中-1").collect()] == ["00007"]

    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    facts = [("lrb_a", i, str(i), "24-12-31", "12-31", None, "营业额", "5") for i in (7, 8, 3000)]
    statement_rows(spark, facts).write.parquet(store)
    jobs.audit_store(spark, store, log, out)
    retry = spark.read.option("header", True).csv(f"{out}/retry")
    assert sorted(r.code for r in retry.collect()) == ["00007", "03000"]
