"""Fact rows read one by one in plain Python, for tests that restate a job step by step."""

from __future__ import annotations

import datetime as dt
import re
from collections import namedtuple

Fact = namedtuple("Fact", "statement code period_end group name value currency fiscal_month order landed_at")
SCALES = {"万亿": 1e12, "亿": 1e8, "万": 1e4}


def code_of(text):
    text = text and text.strip()
    return text.zfill(5) if text and re.fullmatch(r"[0-9]{1,4}", text) else text


def date_of(text):
    if not text or not re.fullmatch(r"\d\d-\d{1,2}-\d{1,2}", text):
        return None
    try:
        return dt.date(*(int(x) + 2000 * (i == 0) for i, x in enumerate(text.split("-"))))
    except ValueError:
        return None


def value_of(text):
    if text is None:
        return None
    number = re.sub("[一-鿿]", "", text).strip()
    if not re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?", number):
        return None
    return float(number) * SCALES.get(re.sub("[^一-鿿]", "", text), 1.0)


def month_of(text):
    head = (text or "").split("-")[0].strip()
    return int(head) if re.fullmatch(r"[+-]?\d+", head) else None


def facts(rows) -> list[Fact]:
    """Rows of known type with a code, oldest first."""
    out = []
    for r in rows.collect():
        statement = r.file_name.split("_")[0]
        if statement in ("lrb", "xjllb", "zcfzb", "zyzb") and r.code is not None:
            order = (r.landed_at, r.file_name, r.line_no)
            out.append(Fact(statement, code_of(r.code), date_of(r.period_raw), r.metric_group, r.metric_name, value_of(r.value_raw), r.currency, month_of(r.fy_end_raw), order, r.landed_at))
    return sorted(out, key=lambda f: f.order)


def differ(a, b) -> bool:
    if a is None or b is None:
        return (a is None) != (b is None)
    return abs(a - b) > 1e-9 * max(abs(a), abs(b))


def year_earlier(day: dt.date) -> dt.date:
    """A month end gives the month end a year before."""
    if (day + dt.timedelta(1)).day == 1:
        return dt.date(day.year - 1 + day.month // 12, day.month % 12 + 1, 1) - dt.timedelta(1)
    return day.replace(year=day.year - 1)
