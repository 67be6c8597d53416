"""Facts from stored pages as captures arrive; each capture's facts are written once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.pages import PAGE_FACT_COLUMNS, pages_to_facts
from ledgerframe.schema import CAPTURES
from ledgerframe.streaming.common import file_stream, run_to_end
from ledgerframe.streaming.ledger import deliver_new, ledger_of, load_name, write_load


PAGES_IN_BLOCK = 4096  # capture ids that the ledger notes together


def _facts_batch(store: str, checkpoint: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        load = load_name(batch.sparkSession, checkpoint, epoch_id)
        block = F.floor(F.col("capture_id") / PAGES_IN_BLOCK).cast("string")
        deliver_new(batch, block, "capture_id", ledger_of(store), load, lambda new: write_load(pages_to_facts(new), store, load))

    return write


def extract_page_stream(
    spark: SparkSession, source: str, store: str, checkpoint: str, max_files_per_trigger: int = 4
) -> None:
    """Turn captures landing in ``source`` into facts appended to ``store`` by statement type.

    Captures delivered before are skipped, so replays and
    redeliveries add nothing; late captures are processed like any other.
    """
    stream = file_stream(spark, source, CAPTURES, max_files_per_trigger)
    query = (
        stream.writeStream.foreachBatch(_facts_batch(store, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)


def read_page_facts(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*PAGE_FACT_COLUMNS)
