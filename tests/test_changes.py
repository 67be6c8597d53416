"""Report changes, fact histories and figures of other stretches, each beside a step-by-step version."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from ledgerframe.operators.interims import interim_figures, trailing_twelve_months
from tests.fixtures import listings, statement_rows
from tests.sqlcheck import normalized
from tests.stepwise import differ, facts, year_earlier

D = dt.date


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return [spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("statement_rows", "listings")]


def shown_values(found, listed):
    """The values that the statement reports over these facts show."""
    latest, months = {}, defaultdict(set)
    for f in found:
        if f.statement == "lrb":
            months[f.code].add(f.fiscal_month)
            if f.period_end:
                latest[f.code] = max(latest.get(f.code, f.period_end), f.period_end)
    out = {}
    for f in found:
        ends = months[f.code] if f.statement == "zyzb" else {f.fiscal_month}
        if f.code in listed and f.period_end and (f.period_end.month in ends or f.period_end == latest.get(f.code)):
            out[f.statement, f.code, f.period_end, f.group, f.name] = f.value
    return out


def income(rows):
    """The newest row of each income figure, by metric and period."""
    newest = defaultdict(dict)
    for f in facts(rows):
        if f.statement == "lrb" and f.period_end:
            newest[f.code, f.group, f.name][f.period_end] = f
    return newest


def test_twelve_months_combine_three_periods(tables):
    latest, annual = {}, {}
    for f in facts(tables[0]):
        if f.statement == "lrb" and f.period_end:
            latest[f.code] = max(latest.get(f.code, f.period_end), f.period_end)
            if f.period_end.month == f.fiscal_month:
                annual[f.code] = max(annual.get(f.code, f.period_end), f.period_end)
    want = []
    for (code, group, name), periods in income(tables[0]).items():
        p, a = latest[code], annual.get(code)
        if p not in periods:
            continue
        q, value = year_earlier(p), None
        used = [periods.get(x) for x in (p, a, q)]
        if p == a:
            value = periods[p].value
        elif a and a > q and all(used) and None not in [f.value for f in used]:
            if all(len({x for x in field if x is not None}) <= 1 for field in zip(*[(f.currency, f.fiscal_month) for f in used])):
                value = used[0].value + used[1].value - used[2].value
        want.append((code, group, name, p, a, value))
    assert normalized(trailing_twelve_months(tables[0]).collect()) == normalized(want)


def test_twelve_months_of_a_half_year(spark):
    """營業額 combines; the others lack a figure, differ in currency or have no row in the latest period."""
    periods = [("25-02-28", "30"), ("24-08-31", "100"), ("24-02-29", "20"), ("23-08-31", "90")]
    rows = [("lrb_a", i, "7", p, "08-31", None, m, v) for i, (p, v) in enumerate(periods) for m in ("營業額", "稅項")]
    rows = [r for r in rows if r[3:7:3] != ("24-02-29", "稅項")]
    rows += [("lrb_b", 1, "7", "24-02-29", "08-31", "g", "毛利", "1", "人民币"), ("lrb_b", 2, "7", "24-08-31", "08-31", "g", "毛利", "1"), ("lrb_b", 3, "7", "25-02-28", None, "g", "毛利", "1")]
    rows += [("lrb_b", 4, "7", "24-08-31", "08-31", "g", "其他", "1"), ("lrb_b", 5, "8", "25-06-30", "06-30", "g", "毛利", "4万")]
    got = trailing_twelve_months(statement_rows(spark, rows)).collect()
    half, year = D(2025, 2, 28), D(2024, 8, 31)
    assert normalized(got) == normalized([
        ("00007", None, "營業額", half, year, 110.0), ("00007", None, "稅項", half, year, None),
        ("00007", "g", "毛利", half, year, None), ("00008", "g", "毛利", D(2025, 6, 30), D(2025, 6, 30), 40000.0),
    ])


def test_interim_figures_add_up_to_the_year(spark):
    rows = statement_rows(spark, [
        ("lrb_a", i, "7", period, "06-30", "g", "m", value, currency)
        for i, (period, value, currency) in enumerate([
            ("24-09-30", "1", "港元"), ("24-12-31", "3", "港元"), ("25-06-30", "10", None), ("25-12-31", "4", "港元"), ("26-03-31", "5", "人民币"),
        ])
    ])
    got = interim_figures(rows).orderBy("period_end").select("year_end", "previous_end", "value").collect()
    assert [tuple(r) for r in got] == [
        (D(2025, 6, 30), None, 1.0), (D(2025, 6, 30), D(2024, 9, 30), 2.0), (D(2025, 6, 30), D(2024, 12, 31), 7.0),
        (D(2026, 6, 30), None, 4.0), (D(2026, 6, 30), D(2025, 12, 31), None),
    ]


def test_interim_figures_step_by_step(tables):
    dated = defaultdict(dict)
    for f in facts(tables[0]):
        if f.statement == "lrb" and f.period_end and f.fiscal_month in range(1, 13):
            dated[f.code, f.group, f.name][f.period_end] = f
    want = []
    for key, periods in dated.items():
        before = {}
        for end in sorted(periods):
            f = periods[end]
            month = end.year * 12 + end.month - 1 + (f.fiscal_month - end.month) % 12
            year_end = D((month + 1) // 12, (month + 1) % 12 + 1, 1) - dt.timedelta(1)
            last, value = before.get(year_end), f.value
            if last and value is not None:
                same = None in (last.currency, f.currency) or last.currency == f.currency
                value = value - last.value if same and last.value is not None else None
            want.append((*key, end, year_end, last and last.period_end, value))
            before[year_end] = f
    assert normalized(interim_figures(tables[0]).collect()) == normalized(want)
