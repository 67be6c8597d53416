"""Scalar Column expressions: codes, periods, values, labels and log lines.

Every function maps Columns to a Column built from Spark's native functions, so
expressions stay inside whole-stage code generation and push into scans.
"""

from ledgerframe.functions.codes import normalize_code, statement_of, trim_ws, known_statement
from ledgerframe.functions.periods import (
    parse_period_end,
    period_month,
    fiscal_year_end_month,
    annual_flag,
    latest_flag,
)
from ledgerframe.functions.values import extract_unit, parse_number, scale_by_unit, parse_value, is_plain_decimal, values_differ, with_value

__all__ = [
    "normalize_code", "statement_of", "trim_ws", "known_statement",
    "parse_period_end", "period_month", "fiscal_year_end_month", "annual_flag", "latest_flag",
    "extract_unit", "parse_number", "scale_by_unit", "parse_value", "is_plain_decimal", "values_differ", "with_value",
    
]
