"""Outcomes of collection attempts, run summaries and the failure log lines."""

from __future__ import annotations

from ledgerframe.operators.attempts import attempt_outcomes, failure_log_lines, resume_point, run_summary
from tests.fixtures import attempts


def test_outcomes_with_two_tries(spark):
    rows = [
        ("a", 1, "error"), ("a", 2, "ok"),
        ("b", 1, "Fund page"),
        ("c", 1, "error"), ("c", 2, "error"), ("c", 3, "ok"),
        ("d", 1, "error"),
        ("e", 1, None),
        ("f", 1, "error"), ("f", 2, None), ("f", 3, "Page not found"),
    ]
    got = {r.code: (r.outcome, r.decided_at, r.n_attempts) for r in attempt_outcomes(attempts(spark, rows), n=2).collect()}
    assert got == {
        "a": ("ok", 2, 2), "b": ("Fund page", 1, 1), "c": ("Exceeded maximum retry attempts", 2, 3),
        "d": ("pending", None, 1), "e": ("pending", None, 0), "f": ("Page not found", 3, 2),
    }


def test_relogged_attempt_counts_once(spark):
    df = attempts(spark, [("a", 1, "error"), ("a", 2, "ok")])
    doubled = df.unionByName(df.filter("attempt_no = 1"))
    got = attempt_outcomes(doubled, n=5).collect()
    assert [(r.outcome, r.n_attempts) for r in got] == [("ok", 2)]


def test_summary_lines_and_resume(spark):
    rows = [("a", 1, "ok"), ("b", 1, "Fund page"), ("c", 1, "error"), ("c", 2, "error"), ("d", 1, "error")]
    df = attempts(spark, rows)
    s = run_summary(df, n=2).collect()[0]
    assert (s.n_codes, s.n_ok, s.n_fund, s.n_exceeded, s.n_pending, s.n_failed, s.n_attempts) == (4, 1, 1, 1, 1, 2, 5)
    lines = [tuple(r) for r in failure_log_lines(df, n=2).orderBy("seq").collect()]
    assert lines == [(1, "b: Fund page"), (2, "c: Exceeded maximum retry attempts")]
    r = resume_point(df, n=2).collect()[0]
    assert (r.checkpoint_code, r.n_settled, r.n_pending, r.pending_codes) == ("c", 3, 1, ["d"])
