"""Plan shape: Python runs only to parse pages, filters reach the scan, results ignore partitioning."""

from __future__ import annotations

import pytest

from ledgerframe.plans import stored
from tests.sqlcheck import normalized

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["statement_report", "clean_facts", "completeness_audit", "attempt_outcomes", "annual_history"])
def test_fact_jobs_have_no_python(spark, sf001, name):
    plan = _plan(getattr(stored, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_pages_are_parsed_once(spark, sf001):
    plan = _plan(stored.pages_to_facts(spark, sf001))
    assert plan.count("MapInArrow") == 1


def test_statement_filter_reaches_scan(spark, sf001):
    plan = _plan(stored.metric_catalog(spark, sf001))
    assert "PushedFilters: [" in plan and "StringStartsWith(file_name,lrb_)" in plan


@pytest.mark.parametrize("name", ["statement_report", "latest_facts", "attempt_outcomes", "propagate_sections"])
def test_results_do_not_depend_on_partitioning(spark, sf001, name):
    results = []
    for n in ("1", "7"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        results.append(normalized(getattr(stored, name)(spark, sf001).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
