"""Key indicators computed again from the statements they are made of."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerframe.functions import parse_number, parse_period_end, parse_value, trim_ws
from ledgerframe.operators.facts import typed_rows
from ledgerframe.schema import INDICATORS

# Indicator: its factor, the statement type of both figures, the figure above and the one below.
RATIOS = {
    "毛利率": (100, "lrb", "毛利", "营业额"),
    "净利率": (100, "lrb", "股东应占溢利", "营业额"),
    "资产负债率": (100, "zcfzb", "总负债", "总资产"),
    "流动比率": (1, "zcfzb", "流动资产", "流动负债总额"),
}


def recomputed_indicators(rows: DataFrame) -> DataFrame:
    """Margins, gearing and liquidity as the source reports them, beside the same from the statements.

    ``recomputed`` is null where a figure is missing, the divisor is 0 or the two
    figures differ in currency. Only the figures needed are read, the newest row
    of each counts, and one aggregation brings those of a period together.
    """
    figures = {(s, n) for _, s, *names in RATIOS.values() for n in names} | {(INDICATORS, n) for n in RATIOS}
    typed = typed_rows(rows.filter(F.col("metric_name").isin(*{n for _, n in figures})), drop_null_codes=True)
    dated = typed.withColumn("period_end", parse_period_end("period_raw")).filter("period_end is not null")
    row = F.struct("landed_at", "file_name", "line_no", "value_raw", "currency")
    newest = {
        figure: F.max(F.when((F.col("statement") == figure[0]) & (F.col("metric_name") == figure[1]), row)).alias(f"_{i}")
        for i, figure in enumerate(sorted(figures))
    }
    names = {figure: f"_{i}" for i, figure in enumerate(sorted(figures))}
    found = dated.groupBy("code", "period_end").agg(*newest.values())

    def ratio(factor: int, statement: str, above: str, below: str):
        a, b = (F.col(names[statement, name]) for name in (above, below))
        same = F.coalesce(a["currency"] == b["currency"], F.lit(True))
        divisor = parse_value(b["value_raw"])
        return F.when(same & (divisor != 0), F.lit(float(factor)) * parse_value(a["value_raw"]) / divisor)

    reported = {name: F.col(names[INDICATORS, name]) for name in RATIOS}
    text = {name: F.regexp_replace(trim_ws(r["value_raw"]), r"%\z", "") for name, r in reported.items()}
    # A number with a unit is no indicator.
    number = {name: F.when(~t.rlike(r"[\x{4E00}-\x{9FFF}]"), parse_number(t)) for name, t in text.items()}
    each = [
        F.struct(F.lit(name).alias("metric_name"), number[name].alias("reported"), ratio(*RATIOS[name]).alias("recomputed"), r.isNotNull().alias("_given"))
        for name, r in reported.items()
    ]
    return found.select("code", "period_end", F.inline(F.array(*each))).filter("_given").drop("_given")
