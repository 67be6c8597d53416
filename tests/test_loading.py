"""Loads of new fact files, repaired codes, recomputed indicators and traces, each beside a step-by-step version."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from ledgerframe.operators import repair
from ledgerframe.operators.audit import trace_securities
from ledgerframe.operators.ratios import RATIOS, recomputed_indicators
from ledgerframe.operators.report import statement_report
from ledgerframe.plans import jobs
from ledgerframe.plans.loading import load_new_files, read_loaded, read_rejected
from ledgerframe.sources.csv_text import scan_statement_csv
from tests.fixtures import statement_rows
from tests.sqlcheck import normalized
from tests.stepwise import code_of, date_of, differ, facts, value_of


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def table(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return lambda name: spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_loads_report_what_each_file_brings(spark, table, tmp_path):
    files, rows, store = table("statement_csv"), table("statement_rows"), str(tmp_path / "store")
    known = {(f.code, f.statement, f.period_end, f.group, f.name): f.value for f in facts(rows)}
    by_file = defaultdict(list)
    for r in scan_statement_csv(files).orderBy("seq").collect():
        by_file[r.file_id].append(r)
    want, accepted = [], 0
    for f in sorted(files.drop("content").collect(), key=lambda f: (f.landed_at, f.file_id)):
        statement, own, rejected = f.file_name.split("_")[0], {}, 0
        if statement not in ("lrb", "xjllb", "zcfzb", "zyzb"):
            continue
        for r in by_file[f.file_id]:
            if code_of(r.code) is None or date_of(r.period_raw) is None:
                rejected += 1
            else:
                own[code_of(r.code), statement, date_of(r.period_raw), r.metric_group, r.metric_name] = value_of(r.value_raw)
        kinds = Counter("new" if k not in known else "changed" if differ(v, known[k]) else "same" for k, v in own.items())
        want.append((f.file_id, f.file_name, statement, len(by_file[f.file_id]), rejected, kinds["new"], kinds["changed"], kinds["same"]))
        accepted += len(by_file[f.file_id]) - rejected
        known |= own
    got = load_new_files(files, rows, store)
    assert normalized(got.collect()) == normalized(want)
    assert read_loaded(spark, store).count() == accepted and read_rejected(spark, store).filter("reason is null").count() == 0
    assert load_new_files(files, rows, store).count() == 0
    assert read_loaded(spark, store).count() == accepted


def test_later_files_are_compared_with_earlier_ones(spark, tmp_path):
    """The files are made up; the second corrects a value, the third has no rows."""
    head, source, report = "截止日期,数值,指标组,指标名称,股票代码,币种\n", tmp_path / "in", tmp_path / "report"
    source.mkdir()
    for i, (name, text) in enumerate([("zyzb_a", "24-12-31,5,g,m,7,\n24-12-31,6,g,m,07,\n?,6,g,m,7,\n24-12-31,6,g,m,,\n"), ("zyzb_b", "24-12-31,7,g,m,7,\n24-12-31,1,,m,7,\n"), ("zyzb_c", ""), ("x_d", "")]):
        (source / f"{name}.csv").write_text(head + text, encoding="utf-8")
        os.utime(source / f"{name}.csv", (1e9 + i, 1e9 + i))
    statement_rows(spark, [("zyzb_0", 1, "00007", "24-12-31", None, "g", "m", "6.0")]).write.parquet(str(tmp_path / "known"))
    jobs.load_files(spark, str(source), str(tmp_path / "known"), str(tmp_path / "store"), str(report))
    rows = spark.read.option("header", True).csv(str(report)).drop("file_id").collect()
    assert sorted(tuple(r) for r in rows) == [("zyzb_a.csv", "zyzb", "4", "2", "0", "0", "1"), ("zyzb_b.csv", "zyzb", "2", "0", "1", "1", "0"), ("zyzb_c.csv", "zyzb", "0", "0", "0", "0", "0")]
    assert sorted(r.reason for r in read_rejected(spark, str(tmp_path / "store")).collect()) == ["no code", "no period"]


def repaired(rows):
    """(file, line, code, repair) of each line, by the rules written out."""
    files, out = defaultdict(dict), []
    for r in rows.collect():
        files[r.file_name][r.line_no] = r.code
    for name, lines in files.items():
        own = {n: code_of(re.sub(r"^([0-9]+)\.0$", r"\1", (c or "").strip())) or None for n, c in lines.items()}
        order, before, after = sorted(lines), {}, {}
        for places, side in ((order, before), (order[::-1], after)):
            last = None
            for n in places:
                side[n] = last
                last = own[n] or last
        for n in order:
            if own[n]:
                out.append((name, n, own[n], "decimal" if re.fullmatch(r"[0-9]+\.0", lines[n].strip()) else "none"))
            else:
                code = before[n] if before[n] == after[n] else None
                out.append((name, n, code, "filled" if code else "lost"))
    return out


@pytest.mark.parametrize("block", [65_536, 7])
def test_codes_are_restored_from_their_neighbours(table, monkeypatch, block):
    monkeypatch.setattr(repair, "LINES_IN_BLOCK", block)
    got = repair.repair_codes(table("statement_rows"))
    want = repaired(table("statement_rows"))
    assert normalized(got.select("file_name", "line_no", "code", "repair").collect()) == normalized(want)


def test_codes_missing_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(repair, "LINES_IN_BLOCK", 2)
    codes = ["700.0", None, "00700", None, "5", *[" "] * 9, "5.0", None, "0.0x"]
    rows = statement_rows(spark, [("x_1", i, c, None, None, None, "m", None) for i, c in enumerate(codes)])
    got = repair.repair_codes(rows.union(rows))
    found = got.orderBy("line_no").collect()
    assert [r.code for r in found] == ["00700", "00700", "00700", None, *["00005"] * 11, None, "0.0x"]
    assert [r.repair for r in found][:5] == ["decimal", "filled", "none", "lost", "none"]
    assert normalized(repair.repair_codes(got.drop("repair")).drop("repair").collect()) == normalized(got.drop("repair").collect())


def test_indicators_equal_a_step_by_step_version(spark, table):
    newest, text = {}, {}
    for r in table("statement_rows").collect():
        key = (code_of(r.code), r.file_name.split("_")[0], date_of(r.period_raw), r.metric_name)
        if None not in key[:3] and (key not in newest or newest[key][0] < (r.landed_at, r.file_name, r.line_no)):
            newest[key] = ((r.landed_at, r.file_name, r.line_no), r.value_raw, r.currency)
    want = []
    for (code, statement, end, name), (_, raw, _) in newest.items():
        if statement == "zyzb" and name in RATIOS:
            factor, source, *names = RATIOS[name]
            a, b = (newest.get((code, source, end, n)) for n in names)
            x, y = (value_of(f[1]) if f else None for f in (a, b))
            same = a and b and (None in (a[2], b[2]) or a[2] == b[2])
            number = re.sub("%$", "", (raw or "").strip())
            plain = re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", number)
            want.append((code, end, name, float(number) if plain else None, factor * x / y if same and x is not None and y else None))
    assert any(r[4] is not None for r in want)
    assert normalized(recomputed_indicators(table("statement_rows")).collect()) == normalized(want)
