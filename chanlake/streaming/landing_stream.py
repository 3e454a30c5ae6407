"""Incremental load of landing files as they arrive, with Structured Streaming.

The stream carries landing rows (path, modified_at, length, content), for
example from ``chanlake.sources.landing.stream_landing_files``. Each
micro-batch is validated and merged into the raw table with the same
insert-if-absent rule as the batch loads; within a batch the earliest arrival
(modified_at, then path) wins a new id, then the lowest position. The file
source's checkpoint records which files were processed, so a stopped stream
resumes without losing or repeating files. Deduplication is against the table
inside ``foreachBatch``, not a watermark: an old id can come back at any time.

A micro-batch that is retried after a failure finds its rows already stored
and inserts nothing, so the table is written exactly once per id.

The file source processes each file name once: a landing file rewritten in
place under the same name is not read again. Such files are picked up by the
batch loads (``plans.jobs.load_landing_day`` or ``backfill_landing``), which
apply the same rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from chanlake.operators import ingest
from chanlake.session import materialize_once, scratch_scope
from chanlake.sources.tables import ParquetTable

ARRIVAL_ORDER = ("modified_at", "file_path", "pos")


def merge_batch(batch: DataFrame, batch_id: int, table: ParquetTable, quarantine: ParquetTable) -> None:
    """Validate one micro-batch of landing rows and merge it into the raw table."""
    with scratch_scope(batch.sparkSession):
        parsed = materialize_once(ingest.parse_landing(batch), "parsed-batch")
        ingest.quarantine_files(parsed, quarantine, f"stream-batch-{batch_id}")
        # The loader logs the rows it inserted, counted while writing.
        ingest.load_messages(ingest.landing_elements(parsed), table, order=ARRIVAL_ORDER)


def stream_load_landing(stream: DataFrame, table: ParquetTable, checkpoint: str,
                        quarantine: ParquetTable | None = None, available_now: bool = True,
                        processing_time: str | None = None) -> StreamingQuery:
    """Start the incremental load; returns the running query.

    With ``available_now`` (on-demand runs) it processes what has arrived and
    stops once caught up; otherwise it runs with ``processing_time`` triggers.
    Rejected files go to ``quarantine`` (default: ``<table>_quarantine``).
    """
    spark = stream.sparkSession
    table.ensure(spark)
    quarantine = (quarantine or ingest.quarantine_table(table)).ensure(spark)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: merge_batch(df, batch_id, table, quarantine))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
