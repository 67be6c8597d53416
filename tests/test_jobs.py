"""Entry-point jobs write their outputs to new locations."""

from __future__ import annotations

import os

import pytest

from ledgerframe.plans import jobs
from ledgerframe.schema import LIST_HEADERS
from tests.fixtures import attempts, listings, statement_rows
from tests.report_rows import report_inputs


def test_compact_store_keeps_one_file_per_input_file(spark, tmp_path):
    rows, _ = report_inputs(spark)
    store, out = str(tmp_path / "store"), str(tmp_path / "compact")
    rows.union(rows).write.parquet(store)
    jobs.compact_store(spark, store, out)
    folders = sorted(d for d in os.listdir(out) if d.startswith("file_name="))
    assert folders == ["file_name=lrb_b", "file_name=other_b", "file_name=zyzb_b"]
    for d in folders:
        assert len([f for f in os.listdir(os.path.join(out, d)) if f.endswith(".parquet")]) == 1
    back = spark.read.parquet(out)
    assert back.count() == 12
    lines = sorted(r.line_no for r in back.filter("file_name = 'lrb_b'").collect())
    assert lines == list(range(1, 8))


def test_quarantine_keeps_unreadable_values_apart(spark, tmp_path):
    store, out = str(tmp_path / "store"), str(tmp_path / "out")
    rows = [("lrb_b", i, "7", "23-12-31", "12-31", "收入", name, value) for i, name, value in [(1, "毛利", "5万"), (2, "税项", "abc")]]
    statement_rows(spark, rows).write.parquet(store)
    jobs.quarantine_values(spark, store, out)
    assert [r.value_raw for r in spark.read.parquet(f"{out}/quarantine").collect()] == ["abc"]
    clean = {(r.code, r.metric_name): r.value for r in spark.read.parquet(f"{out}/clean").collect()}
    assert clean["00007", "毛利"] == 50000.0 and clean.get(("00007", "税项")) is None


def test_normalized_list_is_written_in_list_order(spark, tmp_path):
    source, out = str(tmp_path / "list"), str(tmp_path / "out")
    listings(spark, ["700", "5", "00001"]).write.parquet(source)
    jobs.normalize_list(spark, source, out)
    back = spark.read.option("header", True).csv(out)
    assert [r[0] for r in back.select(dict(LIST_HEADERS)["code"]).collect()] == ["00700", "00005", "00001"]


def test_resume_point_never_replaces_a_folder(spark, tmp_path):
    source, out = str(tmp_path / "attempts"), str(tmp_path / "resume")
    attempts(spark, [("00001", 1, "success"), ("00002", 1, "success")]).write.parquet(source)
    jobs.store_resume_point(spark, source, out)
    assert spark.read.parquet(out).count() == 1
    with pytest.raises(Exception, match="exist"):
        jobs.store_resume_point(spark, source, out)
