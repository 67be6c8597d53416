"""Every query with a SQL statement of its result returns the same rows as DuckDB does.

The SQL files live beside the library (``ledgerframe/sql``); they restate each
result independently, over the stored test tables.
"""

from __future__ import annotations

import pytest

from ledgerframe.plans import stored
from ledgerframe.sql import statements
from tests.sqlcheck import compare

CASES = sorted(n for n in statements() if hasattr(stored, n))


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql(spark, sf001, name):
    df = getattr(stored, name)(spark, sf001)
    assert compare(df, sf001, statements()[name]) == []
