"""Loading newer fact CSV files into a store, with a report of what they bring."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerframe.functions import normalize_code, parse_period_end, statement_of, values_differ, with_value
from ledgerframe.operators.facts import typed_rows
from ledgerframe.schema import STATEMENT_ROWS, STATEMENTS
from ledgerframe.sources.csv_text import scan_statement_csv
from ledgerframe.sources.versions import complete_versions, write_version

FACT = ["code", "statement", "period_end", "metric_group", "metric_name"]
_COLUMNS = STATEMENT_ROWS.fieldNames()
_ROWS = f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in STATEMENT_ROWS)}, file_id long, reason string, accepted boolean, statement string"
_FILES = "file_id long, file_name string"


def _read(spark: SparkSession, loads: list[str], what: str, schema: str) -> DataFrame:
    parts = [spark.read.schema(schema).parquet(f"{load}/{what}") for load in loads]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], schema)


def read_loaded(spark: SparkSession, store: str) -> DataFrame:
    """All fact rows that complete loads added to the store."""
    return _read(spark, complete_versions(spark, store), "rows", _ROWS).filter("accepted").select(*_COLUMNS)


def read_rejected(spark: SparkSession, store: str) -> DataFrame:
    """The rows that complete loads set aside, each with its ``reason``."""
    return _read(spark, complete_versions(spark, store), "rows", _ROWS).filter("not accepted").select(*_COLUMNS, "reason")


def load_new_files(files: DataFrame, rows: DataFrame, store: str) -> DataFrame:
    """Add fact CSV files to the store and report, per file, what was new, changed or known.

    ``files`` has ``file_id``, ``file_name``, ``landed_at`` and ``content``; ``rows``
    are the fact rows known besides the store's. A load is a folder of its own
    with the accepted rows by statement type, the rejected ones with their
    reason, and the names of the files. It counts once it is complete, so a load
    that stopped is done again as a whole, and files loaded before are left out.

    Files are compared in the order they landed: a fact's known value is that of
    the last file before that holds it, else the newest among the known rows.
    """
    spark = files.sparkSession
    earlier = complete_versions(spark, store)
    new = files.join(_read(spark, earlier, "files", _FILES), ["file_id", "file_name"], "left_anti")
    known = rows.select(*_COLUMNS).unionAll(_read(spark, earlier, "rows", _ROWS).filter("accepted").select(*_COLUMNS))

    def write(to: str) -> None:
        scanned = scan_statement_csv(new).withColumnsRenamed({"batch_id": "file_name", "seq": "line_no"})
        landed = scanned.withColumn("code", normalize_code("code")).join(new.select("file_id", "landed_at"), "file_id")
        reason = F.when(F.col("code").isNull(), F.lit("no code")).when(parse_period_end("period_raw").isNull(), F.lit("no period"))
        out = landed.select(*_COLUMNS, "file_id", reason.alias("reason"), reason.isNull().alias("accepted"), "statement")
        out.write.partitionBy("accepted", "statement").parquet(f"{to}/rows")
        new.select("file_id", "file_name").write.parquet(f"{to}/files")

    load = write_version(spark, store, write)
    return _report(new, _read(spark, [load], "rows", _ROWS), known)


def _report(files: DataFrame, loaded: DataFrame, known: DataFrame) -> DataFrame:
    """What the rows of each file say against the files before it and the known rows."""
    counts = loaded.groupBy("file_id").agg(F.count("*").alias("n_rows"), F.count("reason").alias("n_rejected"))
    dated = loaded.filter("accepted").withColumn("period_end", parse_period_end("period_raw"))
    # A fact repeated in a file counts once, with its last value.
    facts = dated.groupBy(*FACT, "landed_at", "file_id").agg(F.max_by("value_raw", "line_no").alias("value_raw"))
    before = typed_rows(known, drop_null_codes=True).join(dated.select("code").distinct(), "code", "left_semi")
    before = before.withColumn("period_end", parse_period_end("period_raw")).groupBy(*FACT).agg(
        F.max(F.struct("landed_at", "file_name", "line_no", "value_raw")).alias("_newest")
    )
    before = before.select(*FACT, F.lit(None).cast("timestamp_ntz").alias("landed_at"), F.lit(None).cast("long").alias("file_id"), "_newest.value_raw")
    # Known rows come first in the order of a fact's values, as nulls do.
    in_time = Window.partitionBy(*FACT).orderBy("landed_at", "file_id")
    valued = with_value(facts.unionByName(before), unit=None).select(
        "file_id", "value", F.lag(F.lit(True)).over(in_time).alias("_held"), F.lag("value").over(in_time).alias("_last")
    )
    changed = values_differ("value", "_last")
    compared = valued.filter("file_id is not null").groupBy("file_id").agg(
        F.count_if(F.col("_held").isNull()).alias("n_new"),
        F.count_if(F.col("_held").isNotNull() & changed).alias("n_changed"),
        F.count_if(F.col("_held").isNotNull() & ~changed).alias("n_same"),
    )
    known_types = files.select("file_id", "file_name", statement_of("file_name").alias("statement")).filter(F.col("statement").isin(*STATEMENTS))
    out = known_types.join(counts, "file_id", "left").join(compared, "file_id", "left")
    return out.fillna(0, ["n_rows", "n_rejected", "n_new", "n_changed", "n_same"])
