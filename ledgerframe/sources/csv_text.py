"""Rows of CSV files that are stored whole, one file per table row.

A text is cut into records and fields by regular expressions with possessive
loops, which neither backtrack nor recurse, so everything stays on the JVM and
each file is read once by the task that holds it. Columns are found by header
name, whatever their order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions import known_statement, statement_of, trim_ws
from ledgerframe.schema import CSV_COLUMNS, INDICATORS, LIST_HEADERS

# A record ends at a line feed, with or without a carriage return before it, outside quotes.
# A quote that is never closed runs to the end of the text.
_RECORD = r'(?:[^"\r\n]++|\r(?!\n|\z)|"[^"]*+(?:"|\z))++'
# A field with the comma before it, so that no match is empty.
_FIELD = r',((?:[^",]++|"[^"]*+(?:"|\z))*+)'
_BYTE_ORDER_MARK = "\ufeff"


def _fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), F.lit(1))


def _text(field: Column) -> Column:
    """A field without its outer quotes and with doubled quotes made single; empty text is null."""
    quoted = F.regexp_replace(F.regexp_replace(field, r'^"|"\z', ""), '""', '"')
    return F.nullif(F.when(field.startswith('"'), quoted).otherwise(field), F.lit(""))


def csv_rows(
    files: DataFrame,
    columns: Mapping[str, tuple[list[str], Column | None]],
    number: str,
    content: str = "content",
    label: str = "file_name",
) -> DataFrame:
    """One row per line below the header of each file, with the line's 1-based position as ``number``.

    ``columns`` maps each wanted column to the headers that may name it and to
    a condition under which a file has it (None: always); elsewhere it is null.
    A file that lacks a column it must have fails the read, also when it holds
    no other line. Lines of white space alone are no rows. Fields keep their
    text exactly; empty ones are null. The other columns of ``files`` stay.
    """
    kept = [c for c in files.columns if c != content]
    body = F.when(F.col(content).startswith(_BYTE_ORDER_MARK), F.substring(content, 2, 2**31 - 1)).otherwise(F.col(content))
    records = F.filter(F.regexp_extract_all(body, F.lit(_RECORD), F.lit(0)), lambda r: trim_ws(r) != "")
    read = files.select(*kept, F.coalesce(records, F.array().cast("array<string>")).alias("_records"))
    read = read.withColumn("_header", F.transform(_fields(F.coalesce(F.get("_records", F.lit(0)), F.lit(""))), _text))
    places, lacks = {}, []
    for name, (headers, present) in columns.items():
        found = F.greatest(*[F.array_position("_header", h) for h in headers], F.lit(0))
        places[f"_at_{name}"] = found if present is None else F.when(present, found)
        lacks.append(F.when(places[f"_at_{name}"] == 0, F.lit(" or ".join(headers))))
    missing = F.concat_ws(", ", *lacks)
    fault = F.raise_error(F.concat(F.lit("CSV file "), F.coalesce(F.col(label), F.lit("?")), F.lit(" has no column "), missing))
    # The test is a filter, as columns that no one reads are not computed.
    placed = read.filter(F.when(missing == "", F.lit(True)).otherwise(fault.cast("boolean"))).withColumns(places)
    lines = placed.select(*kept, *places, F.posexplode("_records").alias("_line", "_record")).filter("_line > 0")
    cells = lines.select(*kept, *places, F.col("_line").cast("long").alias(number), _fields(F.col("_record")).alias("_cells"))
    return cells.select(*kept, number, *[_text(F.get("_cells", F.col(f"_at_{c}").cast("int") - 1)).alias(c) for c in columns])


def whole_files(spark: SparkSession, path: str, landed: str | None = None) -> DataFrame:
    """The text files of a folder as rows of ``file_id``, ``file_name`` and ``content``, for files that fit in a task.

    ``landed`` names a further column with the time each file was last written.
    """
    about = F.col("_metadata")
    columns = [F.xxhash64(about["file_path"]).alias("file_id"), about["file_name"].alias("file_name"), F.col("value").alias("content")]
    if landed:
        columns.append(about["file_modification_time"].cast("timestamp_ntz").alias(landed))
    return spark.read.text(path, wholetext=True).select(*columns)


def scan_statement_csv(files: DataFrame) -> DataFrame:
    """Fact rows of stored fact files (``file_id``, ``file_name``, ``content``) of the four statement types.

    ``batch_id`` is the file's name and ``seq`` the row's place in it. Indicator
    files have no fiscal year ends. Files of other types are not read.
    """
    known = files.withColumn("statement", statement_of("file_name")).filter(known_statement("statement"))
    headers = {name: [h for h, n in CSV_COLUMNS.items() if n == name] for name in dict.fromkeys(CSV_COLUMNS.values())}
    dated = F.col("statement") != INDICATORS
    rows = csv_rows(
        known.select("file_id", "statement", F.col("file_name").alias("batch_id"), "content"),
        {name: (found, dated if name == "fy_end_raw" else None) for name, found in headers.items()},
        "seq",
        label="batch_id",
    )
    return rows.select(
        "file_id", "statement", "batch_id", "seq", "period_raw", "fy_end_raw", "value_raw",
        "metric_group", "metric_name", "code", "currency",
    )


def scan_securities(files: DataFrame) -> DataFrame:
    """Rows of every saved security list (``file_id``, ``file_name``, ``content``), in list order, as written."""
    columns = {name: ([header], None) for name, header in LIST_HEADERS}
    rows = csv_rows(files.select("file_id", "file_name", "content"), columns, "list_pos")
    return rows.select("file_id", "list_pos", "code", "name")
