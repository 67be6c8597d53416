"""The security list: normalization, duplicates, collection batches and the exchange listing.

The working list is ordered by ``list_pos``. Stored pages of the exchange's
listing are parsed (once per page, in ``mapInArrow``) into rows whose cells are
picked by header text, since the column order differs between snapshots.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import normalize_code, trim_ws
from ledgerframe.operators.facts import typed_rows
from ledgerframe.operators.numbering import number_rows
from ledgerframe.session import scratch_path, ship_package

# Header texts of the exchange listing table: code, short name, lot size, category.
LIST_TABLE_CLASS = "table-stocklist"
HEADER_CODE = "股份代號"
HEADER_NAME = "股份簡稱"
HEADER_LOT = "每手買賣單位"
HEADER_CATEGORY = "類別"


def normalize_listing(listings: DataFrame) -> DataFrame:
    """Every list row with its code in five-digit form; order, names and repeats kept."""
    return listings.select("list_pos", normalize_code("code").alias("code"), "name")


def listing_duplicates(listings: DataFrame) -> DataFrame:
    """Normalized codes held by two or more list rows, with their positions, names and raw codes."""
    n = listings.select("list_pos", "name", F.col("code").alias("raw_code"), normalize_code("code").alias("code"))
    n = n.filter(F.col("code").isNotNull())
    out = n.groupBy("code").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list("list_pos")).alias("positions"),
        F.sort_array(F.collect_set("name")).alias("names"),
        F.sort_array(F.collect_set("raw_code")).alias("raw_codes"),
    )
    return out.filter(F.col("_n") >= 2).select("code", "positions", "names", "raw_codes")


def checkpoint_position(listings: DataFrame, checkpoint: str) -> int:
    """``list_pos`` of the first list row whose normalized code equals the checkpoint.

    Raises ``ValueError`` for a code that is not listed: an unknown checkpoint
    is an error, not an empty batch.
    """
    c = F.lit(checkpoint)
    row = (
        listings.filter(normalize_code("code") == normalize_code(c))
        .agg(F.min("list_pos").alias("p"))
        .first()
    )
    if row is None or row["p"] is None:
        raise ValueError(f"checkpoint code {checkpoint!r} is not in the security list")
    return int(row["p"])


def next_batch(listings: DataFrame, checkpoint: str, n: int = 200) -> DataFrame:
    """The ``n`` list rows after the checkpoint's first row, in list order (repeats and nulls included)."""
    start = checkpoint_position(listings, checkpoint)
    after = listings.filter(F.col("list_pos") > start).orderBy("list_pos").limit(n)
    w = Window.orderBy("list_pos")
    return after.select(
        F.row_number().over(w).cast("int").alias("rank"), "list_pos", normalize_code("code").alias("code"), "name"
    )


def _ranked(listings: DataFrame) -> DataFrame:
    """List rows numbered 1.. in list order (as ``r``), with normalized codes."""
    coded = listings.select("list_pos", normalize_code("code").alias("code"))
    return number_rows(coded, "list_pos", name="r")


def batch_schedule(listings: DataFrame, checkpoint: str, n: int = 200) -> DataFrame:
    """Every batch from a checkpoint to the end of the list, repeating the next-batch rule.

    A batch is the ``n`` rows after the checkpoint's first occurrence; its last
    code becomes the next checkpoint. The walk from one start rank to the next
    is a function on ranks, so the whole walk is found by pointer doubling:
    ``log2`` of the list length joins instead of one job per batch. Each round
    is checkpointed to keep the plan from doubling with it.
    """
    checkpoint_position(listings, checkpoint)
    ranked = _ranked(listings).checkpoint()
    total = ranked.count()
    first = ranked.filter(F.col("code").isNotNull()).groupBy("code").agg(F.min("r").alias("fr"))
    start_rank = ranked.filter(F.col("code") == normalize_code(F.lit(checkpoint))).agg(F.min("r").alias("s"))
    # Each start rank s leads to the first rank of the code at its batch's last row,
    # or to -1 when that batch is empty or its last code is null (the walk ends).
    last = ranked.select(F.col("r").alias("last"), F.col("code").alias("last_code"))
    starts = ranked.select(F.col("r").alias("s")).union(ranked.sparkSession.range(0, 1).select(F.col("id").alias("s")))
    steps = (
        starts.withColumn("last", F.least(F.col("s") + n, F.lit(total)))
        .join(last, "last", "left")
        .join(first, F.col("last_code") == F.col("code"), "left")
        .select(
            "s",
            F.when((F.col("s") >= total) | F.col("last_code").isNull(), F.lit(-1)).otherwise(F.col("fr")).cast("long").alias("t"),
        )
    )
    jump = steps.checkpoint()
    path = start_rank.select(F.lit(0).cast("long").alias("k"), F.col("s").cast("long")).checkpoint()
    rounds = max(1, math.ceil(math.log2(total + 2)))
    for i in range(rounds + 1):
        span = 2 ** i
        ahead = path.join(jump.withColumnRenamed("t", "_t"), "s").select(
            (F.col("k") + span).alias("k"), F.col("_t").alias("s")
        )
        path = path.unionByName(ahead).checkpoint()
        j2 = jump.alias("a").join(jump.alias("b"), F.col("a.t") == F.col("b.s"), "left").select(
            F.col("a.s").alias("s"), F.when(F.col("a.t") == -1, F.lit(-1)).otherwise(F.col("b.t")).alias("t")
        )
        jump = j2.checkpoint()
    # Step k starts from rank s. The walk ends before the first step whose start
    # is -1 (after an empty batch or a null last code), at or past the end of the
    # list, or already visited.
    seen_first = path.groupBy("s").agg(F.min("k").alias("k0"))
    marked = path.join(seen_first, "s").withColumn(
        "_end", (F.col("s") == -1) | (F.col("s") >= total) | (F.col("k") > F.col("k0"))
    )
    stop = marked.filter("_end").agg(F.min("k").alias("stop"))
    walk = marked.crossJoin(F.broadcast(stop)).filter((F.col("stop").isNull()) | (F.col("k") < F.col("stop")))
    rows = ranked.select("r", "list_pos", "code")
    members = walk.select("k", "s").withColumn(
        "r", F.explode(F.sequence(F.col("s") + 1, F.least(F.col("s") + n, F.lit(total))))
    )
    out = members.join(rows, "r")
    return out.select(
        (F.col("k") + 1).cast("int").alias("batch_no"),
        (F.col("r") - F.col("s")).cast("int").alias("rank"),
        "list_pos",
        "code",
    )


# Exchange listing pages ---------------------------------------------------------------

def _list_batches(batches):
    from ledgerframe.sources.html import parse_class_table

    texts = pa.list_(pa.string())
    for batch in batches:
        page, position, header, cells = [], [], [], []
        for nth, html in enumerate(batch.column("html").to_pylist()):
            header_rows, rows = parse_class_table(html, LIST_TABLE_CLASS) or (0, [])
            for pos, row in enumerate(rows[max(header_rows, 1):], start=1):
                page.append(nth)
                position.append(pos)
                header.append(rows[0])
                cells.append(row)
        at = pa.array(page, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id").take(at), batch.column("fetched_at").take(at),
             pa.array(position, pa.int32()), pa.array(header, texts), pa.array(cells, texts)],
            ["page_id", "fetched_at", "row_pos", "header", "cells"],
        )


def _parsed_pages(listing_pages: DataFrame) -> DataFrame:
    """The table rows of every page, written below the checkpoint folder so that each page is parsed once."""
    spark = listing_pages.sparkSession
    ship_package(spark)
    schema = listing_pages.select("page_id", "fetched_at").schema
    for name, kind in (("row_pos", T.IntegerType()), ("header", T.ArrayType(T.StringType())), ("cells", T.ArrayType(T.StringType()))):
        schema = schema.add(name, kind)
    target = scratch_path(spark, "listing-rows")
    listing_pages.select("page_id", "fetched_at", "html").mapInArrow(_list_batches, schema).write.parquet(target)
    return spark.read.parquet(target)


def _pick(header_text: str):
    return F.get(F.col("cells"), F.array_position(F.col("header"), header_text).cast("int") - 1)


def security_list_from_pages(listing_pages: DataFrame) -> DataFrame:
    """Code, short name, lot size and category of every row of every stored listing page.

    ``list_pos`` numbers rows by page ``fetched_at``, then ``page_id``, then row position.
    """
    picked = _parsed_pages(listing_pages).select(
        "page_id",
        "fetched_at",
        "row_pos",
        _pick(HEADER_CODE).alias("code"),
        _pick(HEADER_NAME).alias("name"),
        F.regexp_replace(_pick(HEADER_LOT), ",", "").try_cast("int").alias("lot_size"),
        _pick(HEADER_CATEGORY).alias("category"),
    )
    numbered = number_rows(picked, "fetched_at", ties=("page_id", "row_pos"), name="list_pos")
    return numbered.select("list_pos", "page_id", "code", "name", "lot_size", "category", "fetched_at")


def _snapshot_members(exchange: DataFrame) -> DataFrame:
    """Per snapshot date: distinct non-null codes with the name of their first row."""
    e = exchange.withColumn("snapshot_date", F.to_date("fetched_at")).filter(F.col("code").isNotNull())
    return e.groupBy("snapshot_date", "code").agg(F.min(F.struct("list_pos", "name")).alias("_f")).select(
        "snapshot_date", "code", F.col("_f.name").alias("name")
    )


def listing_changes(listing_pages: DataFrame) -> DataFrame:
    """Codes added, removed or renamed between consecutive listing snapshots.

    All pages fetched on one date are a snapshot, also when none of them lists anything.
    """
    m = _snapshot_members(security_list_from_pages(listing_pages))
    dates = listing_pages.select(F.to_date("fetched_at").alias("snapshot_date")).dropna().distinct()
    w = Window.orderBy("snapshot_date")
    pairs = dates.withColumn("prev_date", F.lag("snapshot_date").over(w)).filter(F.col("prev_date").isNotNull())
    cur = m.join(pairs, "snapshot_date").select("snapshot_date", "code", F.col("name").alias("new_name"), F.lit(True).alias("_in_new"))
    prev = m.join(pairs.withColumnRenamed("snapshot_date", "_next"), m["snapshot_date"] == F.col("prev_date")).select(
        F.col("_next").alias("snapshot_date"), "code", F.col("name").alias("old_name"), F.lit(True).alias("_in_old")
    )
    both = cur.join(prev, ["snapshot_date", "code"], "full")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_name").eqNullSafe(F.col("new_name")), F.lit("renamed"))
    )
    out = both.withColumn("change", change).filter(F.col("change").isNotNull())
    return out.select("snapshot_date", "code", "change", "old_name", "new_name")


def latest_snapshot(listing_pages: DataFrame) -> DataFrame:
    """Rows of the listing pages fetched on the latest calendar date; older pages are not parsed."""
    last = listing_pages.agg(F.max(F.to_date("fetched_at")).alias("_d"))
    return security_list_from_pages(listing_pages.join(F.broadcast(last), F.to_date("fetched_at") == F.col("_d")).drop("_d"))


def listing_reconcile(listings: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Working-list codes missing from the latest exchange snapshot, or named differently there."""
    snap = latest_snapshot(listing_pages).select(
        normalize_code("code").alias("code"), "list_pos", trim_ws("name").alias("name")
    ).filter(F.col("code").isNotNull())
    exchange = snap.groupBy("code").agg(F.min(F.struct("list_pos", "name")).alias("_f")).select(
        "code", F.col("_f.name").alias("exchange_name")
    )
    mine = listings.select(normalize_code("code").alias("code"), "list_pos", trim_ws("name").alias("name")).filter(
        F.col("code").isNotNull()
    )
    first = mine.groupBy("code").agg(F.min(F.struct("list_pos", "name")).alias("_f")).select(
        "code", F.col("_f.name").alias("list_name")
    )
    present = first.join(exchange.select("code", F.lit(True).alias("_in")), "code", "left")
    out = present.join(exchange, "code", "left")
    status = F.when(F.col("_in").isNull(), F.lit("not_listed")).when(
        ~F.col("list_name").eqNullSafe(F.col("exchange_name")), F.lit("renamed")
    )
    return out.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "code", "status", "list_name", "exchange_name"
    )


def derive_short_list(listing_pages: DataFrame, listings: DataFrame, categories: tuple[str, ...] = ("股本",)) -> DataFrame:
    """The working list for collection runs, derived from the latest exchange snapshot.

    Keeps the securities of the chosen categories (equity shares by default:
    funds and trusts have fund pages, not statements), one row per normalized
    code in exchange order, renumbered from 1. ``in_working_list`` tells whether
    the current working list already holds the code.
    """
    snap = latest_snapshot(listing_pages).filter(F.col("category").isin(*categories))
    snap = snap.select(normalize_code("code").alias("code"), "list_pos", trim_ws("name").alias("name"), "category").filter(
        F.col("code").isNotNull()
    )
    firsts = snap.groupBy("code").agg(F.min(F.struct("list_pos", "name", "category")).alias("_f")).select(
        "code", F.col("_f.list_pos").alias("_pos"), F.col("_f.name").alias("name"), F.col("_f.category").alias("category")
    )
    listed = listings.select(normalize_code("code").alias("code")).filter(F.col("code").isNotNull()).distinct().withColumn(
        "in_working_list", F.lit(True)
    )
    out = number_rows(firsts.join(listed, "code", "left"), "_pos", name="list_pos")
    return out.select(
        "list_pos", "code", "name", "category",
        F.coalesce(F.col("in_working_list"), F.lit(False)).alias("in_working_list"),
    )


def names_over_time(rows: DataFrame, listing_pages: DataFrame) -> DataFrame:
    """Each fact with the name its security had on the exchange listing when the fact landed.

    A fact belongs to the last snapshot dated on or before its landing, so later
    snapshots never rename it. Facts before the first snapshot, and those of
    codes their snapshot does not list, are left out. The snapshot is looked up
    once per landing date, of which there are few, not per fact.
    """
    listed = security_list_from_pages(listing_pages).select(
        F.to_date("fetched_at").alias("snapshot_date"), normalize_code("code").alias("code"), "list_pos", "name"
    )
    names = listed.filter("code is not null").groupBy("snapshot_date", "code").agg(F.min(F.struct("list_pos", "name")).alias("_first"))
    names = names.select("snapshot_date", "code", "_first.name")
    facts = typed_rows(rows, drop_null_codes=True).withColumn("_day", F.to_date("landed_at"))
    days = facts.select("_day", F.lit(None).cast("date").alias("snapshot_date")).distinct().unionByName(
        listed.select(F.col("snapshot_date").alias("_day"), "snapshot_date").distinct()
    )
    # One row per date; of a date's two rows the snapshot counts for both.
    days = days.groupBy("_day").agg(F.max("snapshot_date").alias("_own"))
    days = days.select("_day", F.last("_own", ignorenulls=True).over(Window.orderBy("_day")).alias("snapshot_date"))
    named = facts.join(days, "_day").join(names, ["snapshot_date", "code"]).dropDuplicates(["file_name", "line_no"])
    return named.select(
        "file_name", "line_no", "landed_at", "snapshot_date", "code", "name", "period_raw", "metric_group", "metric_name", "value_raw", "currency"
    )
