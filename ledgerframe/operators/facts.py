"""Fact rows: typing, per-file deduplication, metric order and store profiles.

Input is the fact store as ``statement_rows``: one row per line of a fact file,
every column text except ``line_no`` and ``landed_at``. Work is expressed as
aggregations with map-side partial aggregation, so a security that dominates
the store (one holds about a tenth of all rows) never lands in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions import (
    annual_flag,
    extract_unit,
    fiscal_year_end_month,
    is_plain_decimal,
    normalize_code,
    parse_period_end,
    period_month,
    statement_of,
    trim_ws,
    with_value,
)
from ledgerframe.operators.numbering import number_rows
from ledgerframe.schema import FACT_DATA_COLUMNS, STATEMENTS, UNIT_SCALE


def known_file(file_name: Column | str = "file_name") -> Column:
    """True for files of the four statement types.

    Written as prefix tests so that the predicate reaches the Parquet scan
    (``StringStartsWith`` / ``In`` filters) and skips row groups of other files.
    """
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    prefixes = [c.startswith(f"{s}_") for s in STATEMENTS]
    return reduce(lambda a, b: a | b, prefixes) | c.isin(*STATEMENTS)


def with_statement(rows: DataFrame) -> DataFrame:
    """Add the statement type of each row, taken from its file name."""
    return rows.withColumn("statement", statement_of("file_name"))


def typed_rows(rows: DataFrame, drop_null_codes: bool = False) -> DataFrame:
    """Rows of known statement type, tagged with the type and with normalized codes."""
    out = with_statement(rows.filter(known_file())).withColumn("code", normalize_code("code"))
    if drop_null_codes:
        out = out.filter(F.col("code").isNotNull())
    return out


def with_dates(rows: DataFrame) -> DataFrame:
    """Add ``period_end``, ``period_month`` and ``fy_end_month``."""
    return (
        rows.withColumn("period_end", parse_period_end("period_raw"))
        .withColumn("period_month", period_month("period_end"))
        .withColumn("fy_end_month", fiscal_year_end_month("fy_end_raw"))
    )


def with_parsed(rows: DataFrame) -> DataFrame:
    """Add ``period_end``, ``period_month``, ``fy_end_month``, ``unit`` and ``value``."""
    return with_value(with_dates(rows))


ROWS_IN_TASK = 1_000_000  # stored rows whose facts one task sorts


def dealt_out(rows: DataFrame, by: list[str], fact: list[str], n_rows: int = 0) -> DataFrame:
    """Rows dealt out by the columns ``by``, with a hash of the columns ``fact`` as ``_fact``.

    For aggregations that keep texts and so sort their rows. Copies of a fact stand in different files: sorting
    what a task has read of them joins hardly any and takes memory with the size of the scan. Dealt out first,
    rows are sorted once, where their copies are. Grouped by ``_fact`` before the columns of a fact, most are told
    apart by one number instead of several texts. With ``n_rows``, the number of stored rows, a large store is dealt
    out to more tasks than the session's shuffle partitions, so that the memory of one does not grow with it.
    """
    n_tasks = -(-n_rows // ROWS_IN_TASK)
    more = [n_tasks] if n_tasks > int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) else []
    return rows.repartition(*more, *by).withColumn("_fact", F.xxhash64(*fact))


def dedup_within_file(rows: DataFrame) -> DataFrame:
    """Keep the first line of rows equal in every column but ``line_no`` within one file.

    ``rows`` must already carry normalized codes. One hash aggregation, keyed by
    file and all fact columns; a file stored twice collapses with it.
    """
    extra = [c for c in rows.columns if c not in ("file_name", "line_no", *FACT_DATA_COLUMNS)]
    keys = ["file_name", *FACT_DATA_COLUMNS, *extra]
    return rows.groupBy(*keys).agg(F.min("line_no").alias("line_no"))


def dedup_facts(rows: DataFrame) -> DataFrame:
    """Groups of rows repeated within a file, any prefix: first line and copy count per group."""
    normalized = rows.withColumn("code", normalize_code("code"))
    return normalized.groupBy("file_name", *FACT_DATA_COLUMNS).agg(
        F.min("line_no").alias("first_line"),
        F.count(F.lit(1)).alias("n_copies"),
    ).select("file_name", "first_line", "n_copies", *FACT_DATA_COLUMNS)


def metric_order(rows: DataFrame) -> DataFrame:
    """0-based order of each (group, name) by its first line, restarting in each file of known type.

    The window runs over one row per file and metric, so its partitions hold a
    file's distinct metrics, not its facts.
    """
    firsts = (
        rows.filter(known_file())
        .groupBy("file_name", "metric_group", "metric_name")
        .agg(F.min("line_no").alias("first_line"))
    )
    w = Window.partitionBy("file_name").orderBy("first_line")
    return firsts.withColumn("order_index", (F.row_number().over(w) - 1).cast("int"))


def attach_metric_order(facts: DataFrame, order: DataFrame) -> DataFrame:
    """Left join the per-file metric order onto facts; a null group matches a null group."""
    o = order.select(
        F.col("file_name").alias("_o_file"),
        F.col("metric_group").alias("_o_group"),
        F.col("metric_name").alias("_o_name"),
        "order_index",
    )
    cond = (
        (F.col("file_name") == F.col("_o_file"))
        & (F.col("metric_name") == F.col("_o_name"))
        & F.col("metric_group").eqNullSafe(F.col("_o_group"))
    )
    return facts.join(o, cond, "left").drop("_o_file", "_o_group", "_o_name")


CLEAN_COLUMNS = [
    "statement", "file_name", "line_no", "code", "period_end", "period_month", "fy_end_month",
    "is_annual", "metric_group", "metric_name", "value_raw", "unit", "value", "currency",
    "order_index",
]


def clean_facts(rows: DataFrame, keep: tuple[str, ...] = (), values: bool = True, repeats: bool = False) -> DataFrame:
    """Typed facts: normalized code, parsed period and value, annual flag and per-file metric order.

    Rows of unknown statement type are dropped and rows repeated within a file
    keep their first line. ``keep`` names extra input columns to carry along.
    With ``values=False`` the ``unit`` and ``value`` columns are left out, for
    callers that filter first and parse the values of the kept rows only. With
    ``repeats`` repeated rows stay, for callers that drop repeats from their own result.
    """
    typed = typed_rows(rows)
    deduped = typed if repeats else dedup_within_file(typed)
    parsed = (with_parsed if values else with_dates)(deduped)
    parsed = parsed.withColumn("is_annual", annual_flag("period_month", "fy_end_month"))
    ordered = attach_metric_order(parsed, metric_order(rows))
    cols = CLEAN_COLUMNS if values else [c for c in CLEAN_COLUMNS if c not in ("unit", "value")]
    return ordered.select(*cols, *[c for c in keep if c not in cols])


def compact_facts(rows: DataFrame) -> DataFrame:
    """The store with normalized codes and without rows repeated within a file.

    Every file is kept whatever its prefix; the kept rows are renumbered 1.. in
    their original line order.
    """
    # Equal rows meet by file and code. A security's lines stand together in a file and are much alike:
    # kept together, they take half the room in this shuffle and in the one that renumbers them.
    kept = dedup_within_file(rows.withColumn("code", normalize_code("code")).repartition("file_name", "code"))
    # Buckets of 65,536 lines: a file of any length is renumbered by many tasks.
    renumbered = number_rows(kept, "line_no", name="_line", by=("file_name",), width=65536)
    return renumbered.select("file_name", F.col("_line").alias("line_no"), *FACT_DATA_COLUMNS).select(
        "file_name", "line_no", "landed_at", "period_raw", "fy_end_raw", "value_raw",
        "metric_group", "metric_name", "code", "currency",
    )


def parse_values(rows: DataFrame) -> DataFrame:
    """Every distinct non-null raw value with its unit, its value in base units and its row count."""
    counted = rows.filter(F.col("value_raw").isNotNull()).groupBy("value_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    return with_value(counted).select("value_raw", "unit", "value", "n_rows")


def parse_periods(rows: DataFrame) -> DataFrame:
    """Every distinct (period text, fiscal year-end text) pair, parsed, with its row count."""
    counted = rows.groupBy("period_raw", "fy_end_raw").agg(F.count(F.lit(1)).alias("n_rows"))
    parsed = (
        counted.withColumn("period_end", parse_period_end("period_raw"))
        .withColumn("period_month", period_month("period_end"))
        .withColumn("fy_end_month", fiscal_year_end_month("fy_end_raw"))
        .withColumn("is_annual", annual_flag("period_month", "fy_end_month"))
    )
    return parsed.select(
        "period_raw", "fy_end_raw", "period_end", "period_month", "fy_end_month", "is_annual", "n_rows"
    )


def unparsed_values(rows: DataFrame) -> DataFrame:
    """Rows of known type whose non-null value text is not a number, with the reason.

    Reasons, first match wins: ``marker`` (``--`` or ``N/A``), ``percent``,
    ``separator`` (a comma), ``other``.
    """
    typed = with_statement(rows.filter(known_file()))
    bad = typed.filter(F.col("value_raw").isNotNull() & ~is_plain_decimal("value_raw"))
    v = F.col("value_raw")
    reason = (
        F.when(trim_ws(v).isin("--", "N/A"), "marker")
        .when(v.contains("%"), "percent")
        .when(v.contains(","), "separator")
        .otherwise("other")
    )
    return bad.select("file_name", "line_no", "statement", "value_raw", reason.alias("reason")).dropDuplicates(
        ["file_name", "line_no"]
    )


def unit_usage(rows: DataFrame) -> DataFrame:
    """Per statement type and unit text: rows, rows whose number parses, and whether the unit scales."""
    typed = with_statement(rows.filter(known_file())).withColumn("unit", extract_unit("value_raw"))
    out = typed.groupBy("statement", "unit").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.coalesce(is_plain_decimal("value_raw"), F.lit(False))).alias("n_parsed"),
    )
    return out.withColumn("scaled", F.coalesce(F.col("unit").isin(*UNIT_SCALE), F.lit(False)))


def code_format_audit(rows: DataFrame) -> DataFrame:
    """Per file: how its raw codes are written (null, spaced, padded, short, long, other)."""
    c = F.col("code")
    form = (
        F.when(c.isNull(), "null")
        .when(c.rlike(r"(?U)^\s|\s$"), "spaced")
        .when(c.rlike(r"^[0-9]{5}$"), "padded")
        .when(c.rlike(r"^[0-9]{1,4}$"), "short")
        .when(c.rlike(r"^[0-9]{6,}$"), "long")
        .otherwise("other")
    )
    f = rows.select("file_name", form.alias("form"))
    return f.groupBy("file_name").agg(
        *[F.count_if(F.col("form") == k).alias(f"n_{k}") for k in ("null", "spaced", "padded", "short", "long", "other")]
    )


def duplicate_rows_per_file(rows: DataFrame) -> DataFrame:
    """Per file: rows, distinct rows (all columns but ``line_no``), repeated rows and distinct lines."""
    normalized = rows.withColumn("code", normalize_code("code"))
    groups = normalized.groupBy("file_name", *FACT_DATA_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_group = groups.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    )
    lines = normalized.select("file_name", "line_no").distinct().groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    return per_group.join(lines, "file_name").select(
        "file_name",
        F.col("n_rows").cast("long"),
        F.col("n_distinct").cast("long"),
        (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_repeated"),
        F.col("n_lines").cast("long"),
    )


def store_row_counts(rows: DataFrame) -> DataFrame:
    """Rows, files and codes per file-name prefix, known or not."""
    typed = with_statement(rows).withColumn("code", normalize_code("code"))
    out = typed.groupBy("statement").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("file_name").alias("n_files"),
        F.countDistinct("code").alias("n_codes"),
    )
    return out.select(
        "statement", F.col("statement").isin(*STATEMENTS).alias("known"), "n_rows", "n_files", "n_codes"
    )


def metric_catalog(rows: DataFrame) -> DataFrame:
    """Per statement type and metric: codes, files and rows reporting it, and its first arrival."""
    typed = typed_rows(rows)
    return typed.groupBy("statement", "metric_group", "metric_name").agg(
        F.countDistinct("code").alias("n_codes"),
        F.countDistinct("file_name").alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("landed_at").alias("first_landed"),
    )


def order_index_conflicts(rows: DataFrame) -> DataFrame:
    """Metrics whose per-file order differs between the files holding them."""
    order = with_statement(metric_order(rows))
    out = order.groupBy("statement", "metric_group", "metric_name").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.min("order_index").alias("min_index"),
        F.max("order_index").alias("max_index"),
    )
    return out.filter(F.col("min_index") != F.col("max_index"))


def distinct_codes(rows: DataFrame, listings: DataFrame) -> DataFrame:
    """Distinct normalized codes per fact file and in the security list, with row counts."""
    facts = rows.select(F.col("file_name").alias("source"), normalize_code("code").alias("code"))
    listed = listings.select(F.lit("listings").alias("source"), normalize_code("code").alias("code"))
    both = facts.unionByName(listed).filter(F.col("code").isNotNull())
    return both.groupBy("source", "code").agg(F.count(F.lit(1)).alias("n_rows"))


def currency_mix(rows: DataFrame) -> DataFrame:
    """Codes reported in several currencies, or partly without one."""
    typed = typed_rows(rows, drop_null_codes=True)
    per_currency = typed.groupBy("code", "currency").agg(F.count(F.lit(1)).alias("n"))
    out = per_currency.groupBy("code").agg(
        F.sort_array(F.collect_list("currency")).alias("currencies"),
        F.coalesce(F.sum(F.when(F.col("currency").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.sum("n").cast("long").alias("n_rows"),
    )
    n_cur = F.size("currencies")
    return out.filter((n_cur >= 2) | ((n_cur >= 1) & (F.col("n_null") > 0)))


# A fact file's name ends in the time its collection run wrote it: `_yyyyMMdd_HHmmss.csv`.
FILE_STAMP_PATTERN = r"_([0-9]{8}_[0-9]{6})\.csv$"
FILE_STAMP_FORMAT = "yyyyMMdd_HHmmss"


def late_files(rows: DataFrame, days: int = 7) -> DataFrame:
    """Fact files that landed more than ``days`` after the run time stamped in their name.

    A late file holds an older run's facts arriving after newer runs, so a
    newest-by-arrival pick may prefer its values; this lists such files, any
    prefix included. One aggregation per file (partial before the shuffle);
    files whose name carries no readable stamp are left out.
    """
    per_file = rows.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"), F.count(F.lit(1)).alias("n_rows")
    )
    stamp = F.regexp_extract(F.col("file_name"), FILE_STAMP_PATTERN, 1)
    stamped = F.try_to_timestamp(F.when(stamp != "", stamp), F.lit(FILE_STAMP_FORMAT))
    lag_us = F.unix_micros(F.col("landed_at").cast("timestamp")) - F.unix_micros(F.col("_stamped"))
    out = per_file.withColumn("_stamped", stamped).withColumn("lag_days", lag_us / F.lit(86_400_000_000.0))
    return out.filter(F.col("lag_days") > days).select(
        "file_name",
        statement_of("file_name").alias("statement"),
        F.col("_stamped").cast(rows.schema["landed_at"].dataType).alias("stamped_at"),
        "landed_at",
        "lag_days",
        F.col("n_rows").cast("long"),
    )


def currency_switches(rows: DataFrame) -> DataFrame:
    """Fact files in which a security's statement is reported in other currencies than in its previous file.

    Values of one security are comparable across runs only in one currency.
    Each (code, statement, file) is reduced to its sorted set of non-null
    currencies (one aggregation, partial before the shuffle); files are then
    ordered per code and statement by arrival and name, a window over one row
    per file, and a file is listed when its set differs from the previous
    file's. Files whose rows carry no currency are left out of the sequence.
    """
    typed = typed_rows(rows, drop_null_codes=True)
    per_file = typed.groupBy("code", "statement", "file_name").agg(
        F.min("landed_at").alias("landed_at"), F.array_sort(F.collect_set("currency")).alias("currencies")
    ).filter(F.size("currencies") > 0)
    w = Window.partitionBy("code", "statement").orderBy("landed_at", "file_name")
    seq = per_file.withColumn("previous_currencies", F.lag("currencies").over(w))
    changed = seq.filter(F.col("previous_currencies").isNotNull() & (F.col("currencies") != F.col("previous_currencies")))
    return changed.select("code", "statement", "file_name", "landed_at", "currencies", "previous_currencies")
