"""Completeness audit, failure log parsing and the retry decision."""

from __future__ import annotations

from ledgerframe.operators.audit import (
    completeness_audit,
    incomplete_securities,
    last_failure_reason,
    retry_candidates,
    scan_failure_log,
)
from tests.fixtures import failure_lines, listings, statement_rows


def _store(spark):
    rows = []
    for t in ("lrb", "xjllb", "zcfzb", "zyzb"):
        rows.append((f"{t}_a", 1, "00001", "24-12-31", "12-31", "g", "m", "1"))
    rows += [
        ("lrb_a", 2, "2", "24-12-31", "12-31", "g", "m", "1"),
        ("zyzb_a", 2, "00002", "24-12-31", None, "g", "m", "1"),
        ("zyzb_a", 3, "00003", "24-12-31", None, "g", "m", "1"),
        ("zyzb_a", 4, " 4 ", "24-12-31", None, "g", "m", "1"),
        ("lrb_a", 5, "00005", "24-12-31", "12-31", "g", "m", "1"),
        ("lrb_b", 1, "00005", "24-12-31", "12-31", "g", "m", "1"),
        ("zyzb_a", 5, "00005", "24-12-31", None, "g", "m", "1"),
        ("zyzb_b", 1, "00005", "24-12-31", None, "g", "m", "1"),
        ("zyzb_b", 2, None, "24-12-31", None, "g", "m", "1"),
        ("backup_lrb_a", 1, "00002", "24-12-31", "12-31", "g", "m", "1"),
    ]
    return statement_rows(spark, rows)


# Failure-log lines as a collection run writes them, with some damage.
LOG = [
    "00003: Exceeded maximum retry attempts",
    "3: Fund page\r",
    "00004 : Page not found",
    "4:\tExceeded maximum retry attempts",
    "",
    "00007",
    "00008：Fund page",
    "00009: a: b",
]


def test_scan_failure_log(spark):
    got = [tuple(r) for r in scan_failure_log(failure_lines(spark, LOG)).orderBy("seq").collect()]
    assert got == [
        (1, "00003", "Exceeded maximum retry attempts"), (2, "3", "Fund page"), (3, "00004", "Page not found"),
        (4, "4", "Exceeded maximum retry attempts"), (8, "00009", "a: b"),
    ]


def test_last_reason_keeps_codes_as_written(spark):
    got = {r.code: (r.reason, r.n_lines) for r in last_failure_reason(failure_lines(spark, LOG)).collect()}
    assert got["3"] == ("Fund page", 1) and got["00003"] == ("Exceeded maximum retry attempts", 1)


def test_completeness_audit(spark):
    got = {r.code: r for r in completeness_audit(_store(spark), failure_lines(spark, LOG)).collect()}
    assert set(got) == {"00002", "00003", "00004", "00005"}
    assert got["00002"].statements == ["lrb", "zyzb"] and got["00002"].missing == ["xjllb", "zcfzb"]
    assert got["00002"].retry is True and got["00002"].last_reason is None
    assert got["00003"].last_reason == "Fund page" and got["00003"].retry is False
    assert got["00004"].last_reason == "Exceeded maximum retry attempts" and got["00004"].retry is True
    assert got["00005"].n_files == 4 and got["00005"].statements == ["lrb", "zyzb"]


def test_retry_candidates(spark):
    got = sorted(tuple(r) for r in retry_candidates(_store(spark), failure_lines(spark, LOG)).collect())
    assert got == [("00002", 2), ("00004", 1), ("00005", 2)]


def test_incomplete_with_list(spark):
    lst = listings(spark, ["00001", "00006", "6", None])
    got = {r.code: (r.missing, r.n_types) for r in incomplete_securities(_store(spark), lst, with_list=True).collect()}
    assert got["00006"] == (["lrb", "xjllb", "zcfzb", "zyzb"], 0)
    assert "00001" not in got and None not in got
    without = {r.code for r in incomplete_securities(_store(spark)).collect()}
    assert "00006" not in without
