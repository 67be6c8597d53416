"""Fact files into the store as they arrive, never adding a row twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerframe.functions import normalize_code
from ledgerframe.operators.facts import known_file, with_statement
from ledgerframe.schema import STATEMENT_ROWS
from ledgerframe.streaming.common import file_stream, run_to_end
from ledgerframe.streaming.ledger import deliver_new, ledger_of, load_name, write_load

STORE_COLUMNS = [
    "statement", "file_name", "line_no", "landed_at", "period_raw", "fy_end_raw", "value_raw",
    "metric_group", "metric_name", "code", "currency",
]


def _store_batch(store: str, checkpoint: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        load = load_name(batch.sparkSession, checkpoint, epoch_id)
        rows = with_statement(batch.filter(known_file())).withColumn("code", normalize_code("code")).select(*STORE_COLUMNS)
        deliver_new(rows, F.col("file_name"), "line_no", ledger_of(store), load, lambda new: write_load(new, store, load))

    return write


def ingest_fact_files(
    spark: SparkSession,
    source: str,
    store: str,
    checkpoint: str,
    max_files_per_trigger: int = 16,
) -> None:
    """Load the fact rows landing in ``source`` into the store at ``store``, partitioned by statement type and load.

    Deliveries are Parquet files with the stored fact-row columns. Rows of
    unknown statement type are left out and codes normalized. A row whose
    (file, line) was delivered before is skipped, so a file delivered twice,
    a replayed micro-batch and a rerun with nothing new add nothing.
    """
    stream = file_stream(spark, source, STATEMENT_ROWS, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_store_batch(store, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """The fact store as written by the ingest, with its partition columns read as text."""
    schema = T.StructType([T.StructField("statement", T.StringType()), *STATEMENT_ROWS.fields])
    return spark.read.schema(schema).parquet(store).select(*STORE_COLUMNS)
