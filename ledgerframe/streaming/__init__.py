"""Incremental loads with Structured Streaming.

Sources are folders where deliveries (Parquet files of a stored table) land.
Every query keeps its progress in a checkpoint folder and runs with
``availableNow`` so a scheduled run processes what arrived and stops. Sinks
written from ``foreachBatch`` are made idempotent, because a micro-batch is
replayed after a failure between its write and its commit:

* appends skip keys already in the target (fact rows by ``file_name, line_no``,
  page facts by ``capture_id``);
* upserted aggregates are written to the micro-batch's own ``epoch`` partition
  with overwrite, and readers take each key's row of the highest epoch.
"""
