"""Fact CSV folders and sinks: leading zeros, line order, unknown files, header checks."""

from __future__ import annotations

import csv
import os

import pytest

from ledgerframe.schema import CSV_HEADERS
from ledgerframe.sources.files import append_store, read_statement_folder, write_csv


def _write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        w = csv.writer(f)
        w.writerow(header)
        w.writerows(rows)


def test_read_folder_keeps_text_and_order(spark, tmp_path):
    folder = str(tmp_path / "facts")
    os.makedirs(folder)
    lrb = [["24-12-31", "12-31", f"{i},5万" if i % 3 == 0 else "--", "收入", f"m{i}", "00700", "港元"] for i in range(500)]
    _write(folder, "lrb_data_1.csv", CSV_HEADERS["lrb"], lrb)
    _write(folder, "zyzb_data_1.csv", CSV_HEADERS["zyzb"], [["24-12-31", "0.5", "每股", 'say "hi"', "07", ""]])
    _write(folder, "notes_1.csv", ["x"], [["y"]])
    df = read_statement_folder(spark, folder)
    got = df.orderBy("statement", "seq").collect()
    assert len(got) == 501
    first = [r for r in got if r.statement == "lrb"]
    assert [r.metric_name for r in first] == [f"m{i}" for i in range(500)]
    assert [r.seq for r in first] == list(range(1, 501))
    assert first[0].code == "00700" and first[0].value_raw == "0,5万" and first[1].value_raw == "--"
    z = [r for r in got if r.statement == "zyzb"][0]
    assert (z.code, z.metric_name, z.fy_end_raw, z.currency) == ("07", 'say "hi"', None, None)


def test_header_mismatch_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    os.makedirs(folder)
    swapped = list(CSV_HEADERS["xjllb"])
    swapped[0], swapped[2] = swapped[2], swapped[0]
    _write(folder, "xjllb_1.csv", swapped, [["1", "12-31", "24-12-31", "g", "n", "1", "港元"]])
    with pytest.raises(Exception):
        read_statement_folder(spark, folder).collect()


def test_csv_and_store_sinks(spark, tmp_path):
    df = spark.createDataFrame([("lrb", "00700", 'a "q"'), ("zyzb", "00001", "b")], "statement string, code string, name string")
    out = str(tmp_path / "list")
    write_csv(df.select("code", "name"), out, [("code", "股份代號"), ("name", "股份簡稱")])
    back = spark.read.option("header", True).option("escape", '"').csv(out).collect()
    assert sorted(tuple(r) for r in back) == [("00001", "b"), ("00700", 'a "q"')]
    with pytest.raises(Exception):
        write_csv(df, out)
    store = str(tmp_path / "store")
    append_store(df, store)
    append_store(df.filter("statement = 'lrb'"), store)
    counts = {r.statement: r["count"] for r in spark.read.parquet(store).groupBy("statement").count().collect()}
    assert counts == {"lrb": 2, "zyzb": 1}


@pytest.fixture()
def small_splits(spark):
    """Split every file scan into pieces of about 2 KB, so one file is read by several tasks."""
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_line_order_survives_files_split_across_tasks(spark, tmp_path, small_splits):
    folder = str(tmp_path / "facts")
    os.makedirs(folder)
    for b in range(3):
        rows = [["24-12-31", "12-31", str(i), "组", f"b{b}m{i}", f"{i % 7:05d}", "港元"] for i in range(300 + 50 * b)]
        _write(folder, f"lrb_data_{b}.csv", CSV_HEADERS["lrb"], rows)
    df = read_statement_folder(spark, folder)
    assert df.rdd.getNumPartitions() > 3
    got = df.collect()
    for b in range(3):
        mine = sorted((r.seq, r.metric_name) for r in got if r.batch_id == f"lrb_data_{b}.csv")
        assert mine == [(i + 1, f"b{b}m{i}") for i in range(300 + 50 * b)]


def test_security_list_positions_across_splits_and_files(spark, tmp_path, small_splits):
    from ledgerframe.sources.files import read_security_list

    folder = str(tmp_path / "list")
    os.makedirs(folder)
    expected = []
    for part in ("a", "b"):
        rows = [[f"{i:05d}" if i % 4 else str(i), f"{part}名{i}", "1,000", "股本"] for i in range(200)]
        _write(folder, f"list_{part}.csv", ["股份代號", "股份簡稱", "每手買賣單位", "類別"], rows)
        expected += [(r[0], r[1]) for r in rows]
    got = read_security_list(spark, folder).collect()
    assert sorted((r.list_pos, r.code, r.name) for r in got) == [(i + 1, c, n) for i, (c, n) in enumerate(expected)]
