"""Security codes that rewriting a fact file has damaged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerframe.functions import normalize_code, trim_ws

LINES_IN_BLOCK = 65_536  # lines of a file that one task looks through


def _nearest(column: str, order: WindowSpec) -> Column:
    """The last value before a row in an order; looking ahead instead would read the rest anew for every row."""
    return F.last(column, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))


def repair_codes(rows: DataFrame) -> DataFrame:
    """Every line of every fact file with its code restored, and ``repair`` telling how.

    A spreadsheet turns ``00700`` into ``700.0`` (``decimal``) or drops it. A line
    without a code takes that of the nearest lines with one, if the one before
    and the one after agree (``filled``); else it has none (``lost``). Files are
    looked through in blocks, so one of any length is repaired by many tasks:
    where a block has no code before or after a line, the nearest block that
    has one gives it.
    """
    lines = rows.withColumn("_trimmed", trim_ws("code"))
    lines = lines.withColumn("_decimal", F.coalesce(F.col("_trimmed").rlike(r"^[0-9]+\.0\z"), F.lit(False)))
    lines = lines.withColumn("_text", F.when(F.col("_decimal"), F.substring_index("_trimmed", ".", 1)).otherwise(F.col("_trimmed")))
    lines = lines.withColumn("_text", normalize_code("_text")).withColumns({
        "_own": F.when(F.col("_text") != "", F.col("_text")), "_block": F.floor(F.col("line_no") / LINES_IN_BLOCK),
    })
    # Blocks without any code stay, as they need their neighbours too.
    coded = F.when(F.col("_own").isNotNull(), F.col("line_no"))
    blocks = lines.groupBy("file_name", "_block").agg(F.min_by("_own", coded).alias("_first"), F.max_by("_own", coded).alias("_last"))
    # The lines are dealt out once, by block; copies of a line meet there, and the windows work there.
    lines = lines.repartition("file_name", "_block").dropDuplicates(["file_name", "_block", "line_no"])
    in_file = Window.partitionBy("file_name")
    blocks = blocks.select(
        "file_name", "_block",
        _nearest("_last", in_file.orderBy("_block")).alias("_earlier"),
        _nearest("_first", in_file.orderBy(F.desc("_block"))).alias("_later"),
    )
    in_block = Window.partitionBy("file_name", "_block")
    before, after = _nearest("_own", in_block.orderBy("line_no")), _nearest("_own", in_block.orderBy(F.desc("line_no")))
    # The lines are dealt out by block already; the hash table is that of the few blocks.
    near = lines.withColumns({"_before": before, "_after": after}).join(blocks.hint("shuffle_hash"), ["file_name", "_block"])
    before, after = F.coalesce("_before", "_earlier"), F.coalesce("_after", "_later")
    fixed = near.withColumn("code", F.coalesce("_own", F.when(before == after, before)))
    repair = (
        F.when(F.col("_decimal"), F.lit("decimal")).when(F.col("_own").isNotNull(), F.lit("none"))
        .when(F.col("code").isNotNull(), F.lit("filled")).otherwise(F.lit("lost"))
    )
    return fixed.select(*rows.columns, repair.alias("repair"))
