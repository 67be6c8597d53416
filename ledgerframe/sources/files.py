"""Fact CSV folders, CSV and text sinks, and the Parquet fact store.

Fact files are read with a fixed all-text schema per statement type (no type
inference, so ``00700`` stays ``00700``), selected by name prefix, and checked
against their header. Line order is recovered on the scan itself: within one
file, rows are ranked by the split they came from and their position in it.
"""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.operators.facts import known_file, with_statement
from ledgerframe.schema import CSV_COLUMNS, CSV_HEADERS, INDICATORS, STATEMENTS

SCAN_COLUMNS = [
    "statement", "batch_id", "seq", "period_raw", "fy_end_raw", "value_raw",
    "metric_group", "metric_name", "code", "currency",
]


def statement_files_from_rows(rows: DataFrame) -> DataFrame:
    """Stored fact rows of known type as scanned facts: ``batch_id`` is the file, ``seq`` the line.

    Indicator files have no fiscal year-end column, so their ``fy_end_raw`` is null.
    """
    typed = with_statement(rows.filter(known_file()))
    return typed.select(
        "statement",
        F.col("file_name").alias("batch_id"),
        F.col("line_no").alias("seq"),
        "period_raw",
        F.when(F.col("statement") != INDICATORS, F.col("fy_end_raw")).alias("fy_end_raw"),
        "value_raw", "metric_group", "metric_name", "code", "currency",
    )


def _csv_schema(statement: str) -> T.StructType:
    return T.StructType([T.StructField(h, T.StringType()) for h in CSV_HEADERS[statement]])


def read_statement_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Fact CSV files of a folder, one scan per statement type; files of other prefixes are ignored.

    A file whose header does not match its type's columns fails the read.
    ``seq`` is the 1-based line of the row within its file.
    """
    parts = []
    for statement in STATEMENTS:
        df = (
            spark.read.option("header", True)
            .option("enforceSchema", False)
            .option("escape", '"')
            .option("pathGlobFilter", f"{statement}_*")
            .option("nullValue", "")
            .schema(_csv_schema(statement))
            .csv(folder)
        )
        renamed = df.select(
            *[F.col(h).alias(CSV_COLUMNS[h]) for h in CSV_HEADERS[statement]],
            F.col("_metadata.file_name").alias("batch_id"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_id"),
        )
        if "fy_end_raw" not in renamed.columns:
            renamed = renamed.withColumn("fy_end_raw", F.lit(None).cast("string"))
        parts.append(renamed.withColumn("statement", F.lit(statement)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    numbered = number_scanned_rows(out, "batch_id", "_block", "_id", "seq", within=("batch_id",))
    return numbered.select(*SCAN_COLUMNS)


def number_scanned_rows(df: DataFrame, file_col: str, block_col: str, id_col: str, name: str, within: tuple[str, ...] = ()) -> DataFrame:
    """Number scanned rows 1.. in file order, across files in name order, starting anew for each value of ``within``.

    One task reads a file split and emits its rows in file order, with
    consecutive ``monotonically_increasing_id`` values (``id_col``). A table of
    one row per split (``file_col``, ``block_col``: its row count and first id)
    gives each split's offset, the running count of the splits before it; a
    row's number is its split's offset plus its distance from the split's first
    id. No window spans the rows, so a large file is numbered by all the tasks
    reading its splits.
    """
    keys = list(dict.fromkeys([*within, file_col, block_col]))
    splits = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_sn"), F.min(id_col).alias("_sfirst"))
    before = Window.partitionBy(*within).orderBy(file_col, block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*keys, "_sfirst", F.coalesce(F.sum("_sn").over(before), F.lit(0)).alias("_soff"))
    number = F.col("_soff") + (F.col(id_col) - F.col("_sfirst")) + 1
    return df.join(offsets, keys).withColumn(name, number.cast("long")).drop("_sfirst", "_soff")


def read_security_list(spark: SparkSession, path: str) -> DataFrame:
    """A security-list CSV (``股份代號``, ``股份簡稱``, ...) with codes kept as text and file order as ``list_pos``."""
    df = spark.read.option("header", True).option("escape", '"').option("inferSchema", False).csv(path)
    df = df.select(
        F.col("股份代號").alias("code"), F.col("股份簡稱").alias("name"),
        F.col("_metadata.file_name").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_id"),
    )
    numbered = number_scanned_rows(df, "_f", "_b", "_id", "list_pos")
    return numbered.select("list_pos", "code", "name")


# A null is an empty field and an empty text a quoted one; spaces and line breaks are kept.
EXACT_CSV = {
    "header": "true", "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str, headers: list[tuple[str, str]] | None = None, by: tuple[str, ...] = ()) -> None:
    """Write a table as CSV with a header row and no index column, never over an existing path.

    ``by`` names columns that become folders. Rows keep their order from file to file.
    """
    out = df.select(*by, *[F.col(c).alias(h) for c, h in headers]) if headers else df
    out.write.options(**EXACT_CSV).option("maxRecordsPerFile", 1_000_000).partitionBy(*by).csv(path)


def read_csv(spark: SparkSession, path: str, headers: list[tuple[str, str]], types: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """What ``write_csv`` wrote, value for value, with each row's position as ``line_no``.

    Positions start anew in each folder of ``by``. Columns are text unless ``types`` says otherwise.
    """
    schema = ", ".join([*[f"`{h}` {types.get(c, 'string')}" for c, h in headers], *[f"`{c}` string" for c in by]])
    # An unquoted empty field reads as the null value, here a character that no field holds alone.
    scan = spark.read.options(**EXACT_CSV).option("multiLine", True).option("nullValue", "\0").option("enforceSchema", False)
    rows = scan.schema(schema).csv(path).select(
        *by, *[F.col(h).alias(c) for c, h in headers],
        F.col("_metadata.file_name").alias("_f"), F.col("_metadata.file_block_start").alias("_b"), F.monotonically_increasing_id().alias("_id"),
    )
    return number_scanned_rows(rows, "_f", "_b", "_id", "line_no", within=by).select(*by, "line_no", *[c for c, _ in headers])


def append_lines(lines: DataFrame, path: str, column: str = "line", batch: str = "") -> None:
    """Append text lines, one per row and in the order of the rows, to a text dataset.

    Each call adds a folder named for its time and ``batch``, from which ``read_lines`` has the order.
    """
    # Quoted twice, as Spark decodes folder names once when it reads them.
    run = f"{time.time_ns():020d}-{quote(quote(batch, safe=''), safe='')}"
    lines.select(F.col(column).cast("string").alias("value")).write.text(f"{path}/run={run}")


def read_lines(spark: SparkSession, path: str, batch: str | None = None) -> DataFrame:
    """(line_id, line) of a text file or dataset in the order of its appends; with ``batch`` only its lines."""
    text = spark.read.text(path)
    run = F.col("run").cast("string") if "run" in text.columns else F.lit("")
    if batch is not None:
        text = text.filter(F.substring(run, 22, 1 << 20) == quote(batch, safe=""))
    scanned = text.select(
        F.col("value").alias("line"),
        F.concat_ws("/", run, F.col("_metadata.file_name")).alias("_f"),
        F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_id"),
    )
    return number_scanned_rows(scanned, "_f", "_b", "_id", "line_id").select("line_id", "line")


def append_store(facts: DataFrame, path: str, by: tuple[str, ...] = ("statement",)) -> None:
    """Append facts to the Parquet store partitioned by statement type (and ``by``'s further columns).

    The store is created on first write; earlier rows are never overwritten.
    """
    facts.write.mode("append").partitionBy(*by).parquet(path)
