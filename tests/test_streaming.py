"""Incremental loads: reruns, replays and repeated deliveries add nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerframe.schema import ATTEMPTS, STATEMENT_ROWS
from ledgerframe.streaming.ingest import ingest_fact_files, read_store
from ledgerframe.streaming.ledger import deliver_new, ledger_of, write_load
from ledgerframe.streaming.state import (
    attempt_monitor_stream,
    attempt_outcome_stream,
    coverage_stream,
    read_attempt_outcomes,
    read_attempt_windows,
    read_coverage,
)


def _rows(spark, file_name, n, code="700"):
    t = dt.datetime(2025, 5, 1)
    data = [(file_name, i + 1, t, "24-12-31", "12-31", "1", "g", f"m{i}", code, "港元") for i in range(n)]
    return spark.createDataFrame(data, STATEMENT_ROWS)


def test_ingest_is_idempotent(spark, tmp_path):
    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    _rows(spark, "lrb_a", 5).coalesce(1).write.mode("append").parquet(landing)
    _rows(spark, "zyzb_a", 3).union(_rows(spark, "junk_a", 2)).coalesce(1).write.mode("append").parquet(landing)
    ingest_fact_files(spark, landing, store, ckpt, max_files_per_trigger=1)
    assert read_store(spark, store).count() == 8
    ingest_fact_files(spark, landing, store, ckpt, max_files_per_trigger=1)
    assert read_store(spark, store).count() == 8
    # The same file delivered again, and one new file.
    _rows(spark, "lrb_a", 5).coalesce(1).write.mode("append").parquet(landing)
    _rows(spark, "xjllb_b", 4).coalesce(1).write.mode("append").parquet(landing)
    ingest_fact_files(spark, landing, store, ckpt, max_files_per_trigger=1)
    out = read_store(spark, store)
    assert out.count() == 12
    assert out.filter(F.col("code") != "00700").count() == 0
    # A restart from a fresh checkpoint replays everything and still adds nothing.
    ingest_fact_files(spark, landing, store, str(tmp_path / "ckpt2"), max_files_per_trigger=2)
    assert read_store(spark, store).count() == 12


def test_coverage_stream_upserts(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "cov"), str(tmp_path / "ckpt")
    _rows(spark, "lrb_a", 2).coalesce(1).write.mode("append").parquet(landing)
    coverage_stream(spark, landing, target, ckpt, max_files_per_trigger=1)
    assert [tuple(r) for r in read_coverage(spark, target).collect()] == [("00700", ["lrb"], 1, 1)]
    _rows(spark, "zyzb_a", 2).coalesce(1).write.mode("append").parquet(landing)
    _rows(spark, "lrb_a", 2).coalesce(1).write.mode("append").parquet(landing)
    coverage_stream(spark, landing, target, ckpt, max_files_per_trigger=1)
    assert [tuple(r) for r in read_coverage(spark, target).collect()] == [("00700", ["lrb", "zyzb"], 2, 2)]


def test_attempt_windows_count_late_rows(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "w"), str(tmp_path / "ckpt")
    t = dt.datetime(2026, 1, 1, 10, 30)

    def batch(rows):
        data = [(i, "B", "c", 1, "p", ts, o, None) for i, ts, o in rows]
        spark.createDataFrame(data, ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)

    batch([(1, t, "ok"), (2, t + dt.timedelta(hours=2), "error")])
    attempt_monitor_stream(spark, landing, target, ckpt)
    batch([(3, t - dt.timedelta(minutes=10), "ok"), (1, t, "ok"), (4, t, None)])
    attempt_monitor_stream(spark, landing, target, ckpt)
    got = sorted((r.window_start.hour, r.outcome, r.n_attempts) for r in read_attempt_windows(spark, target).collect())
    assert got == [(10, "ok", 2), (10, "unknown", 1), (12, "error", 1)]


def test_part_of_a_file_delivered_again_adds_the_rest(spark, tmp_path):
    landing, store, ckpt = str(tmp_path / "in"), str(tmp_path / "store"), str(tmp_path / "ckpt")
    rows = _rows(spark, "lrb_a", 9)
    for kept in ("line_no in (2, 3, 7)", "line_no between 3 and 8", "true"):
        rows.filter(kept).coalesce(1).write.mode("append").parquet(landing)
        ingest_fact_files(spark, landing, store, ckpt)
    assert sorted(r.line_no for r in read_store(spark, store).collect()) == list(range(1, 10))


def test_a_replayed_load_ends_with_the_same_rows(spark, tmp_path):
    """The load stops after its rows are stored, before and after the ledger notes them."""
    store, rows = str(tmp_path / "store"), _rows(spark, "lrb_a", 4).withColumn("statement", F.lit("lrb"))
    for _ in range(2):
        deliver_new(rows, F.col("file_name"), "line_no", ledger_of(store), "s-0", lambda new: write_load(new, store, "s-0"))
        assert spark.read.parquet(store).count() == 4
    deliver_new(rows, F.col("file_name"), "line_no", ledger_of(store), "s-1", lambda new: write_load(new, store, "s-1"))
    assert spark.read.parquet(store).count() == 4


def test_outcomes_are_given_once_decided_and_corrected_by_late_attempts(spark, tmp_path):
    landing, target, ckpt = str(tmp_path / "in"), str(tmp_path / "o"), str(tmp_path / "ckpt")
    t = dt.datetime(2026, 1, 1, 10, 30)

    def outcomes_after(*rows):
        data = [(i, "B", code, no, "p", t, o, None) for i, code, no, o in rows]
        spark.createDataFrame(data, ATTEMPTS).coalesce(1).write.mode("append").parquet(landing)
        attempt_outcome_stream(spark, landing, target, ckpt, n=2)
        return sorted((r.code, r.outcome, r.decided_at) for r in read_attempt_outcomes(spark, target).collect())

    assert outcomes_after((1, "a", 1, "error"), (2, "b", 1, None), (3, "c", 3, "ok")) == [("c", "ok", 3)]
    assert outcomes_after((1, "a", 1, "error"), (4, "b", 2, "Fund page")) == [("b", "Fund page", 2), ("c", "ok", 3)]
    exceeded = "Exceeded maximum retry attempts"
    assert outcomes_after((5, "a", 2, "error"), (6, "c", 1, "error"), (7, "c", 2, "error")) == [("a", exceeded, 2), ("b", "Fund page", 2), ("c", exceeded, 2)]
