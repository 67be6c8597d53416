"""Values with Chinese magnitude units, such as ``1.5亿``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerframe.functions.codes import _col, trim_ws
from ledgerframe.schema import UNIT_SCALE

# Runs of CJK unified ideographs, the range unit characters are taken from, and of all other characters.
_CJK = r"[\x{4E00}-\x{9FFF}]+"
_NOT_CJK = r"[^\x{4E00}-\x{9FFF}]+"
# A plain decimal: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent. No separators, percent signs, inf or NaN.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def extract_unit(c: Column | str) -> Column:
    """All CJK characters of the value text, in order; ``''`` when there is none, null for null."""
    return F.regexp_replace(_col(c), _NOT_CJK, "")


def _number_text(c: Column | str) -> Column:
    return trim_ws(F.regexp_replace(_col(c), _CJK, ""))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the value text without its CJK characters, trimmed, is a plain decimal."""
    return _number_text(c).rlike(_PLAIN_DECIMAL)


def parse_number(c: Column | str) -> Column:
    """The number left after removing the unit characters; null unless it is a plain decimal."""
    text = _number_text(c)
    number = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))
    return F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)


def scale_by_unit(number: Column | str, unit: Column | str) -> Column:
    """Multiply by 10^12, 10^8 or 10^4 for a unit of exactly 万亿, 亿 or 万; other units leave the number."""
    u = _col(unit)
    factor = F.lit(1.0)
    for name, scale in UNIT_SCALE.items():
        factor = F.when(u == name, F.lit(scale)).otherwise(factor)
    scaled = _col(number) * factor
    return F.when(F.abs(scaled) != F.lit(float("inf")), scaled)


def parse_value(c: Column | str) -> Column:
    """Numeric value in base units of a raw value text; null when it does not parse."""
    return scale_by_unit(parse_number(c), extract_unit(c))


def _factor(unit: Column) -> Column:
    f = F.lit(1.0)
    for name, scale in UNIT_SCALE.items():
        f = F.when(unit == name, F.lit(scale)).otherwise(f)
    return f


def with_value(df, source: str = "value_raw", value: str = "value", unit: str | None = "unit"):
    """Add the parsed ``value`` (and the ``unit`` text, unless ``unit`` is None) of a raw value column.

    The same result as ``parse_value`` and ``extract_unit``, staged as separate
    projections so that each regular expression runs once per row: the
    optimizer keeps a non-trivial column that is used twice in its own
    projection instead of copying it into every use.
    """
    out = df.withColumn("_lf_text", _number_text(source)).withColumn("_lf_unit", extract_unit(source))
    out = out.withColumn(
        "_lf_num", F.when(F.col("_lf_text").rlike(_PLAIN_DECIMAL), F.col("_lf_text").try_cast("double"))
    )
    out = out.withColumn("_lf_scaled", F.col("_lf_num") * _factor(F.col("_lf_unit")))
    finite = F.abs(F.col("_lf_scaled")) != F.lit(float("inf"))
    out = out.withColumn(value, F.when(finite, F.col("_lf_scaled")))
    if unit is not None:
        out = out.withColumn(unit, F.col("_lf_unit"))
    return out.drop("_lf_text", "_lf_unit", "_lf_num", "_lf_scaled")


def values_differ(a: Column | str, b: Column | str) -> Column:
    """True when exactly one value is null or their relative difference exceeds 1e-9; never null."""
    a, b = _col(a), _col(b)
    apart = F.abs(a - b) > F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
    return (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))
