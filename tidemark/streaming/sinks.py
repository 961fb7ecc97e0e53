"""Exactly-once table sink for streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tidemark.sources.tables import commit_segment_once


def append_stream(df: DataFrame, table_loc: str, checkpoint: str, tag: str,
                  trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Append every micro-batch of ``df`` to the table at ``table_loc``.

    Each batch is committed as one segment named after ``tag`` and the batch
    id, so a batch re-run after a failure writes nothing twice; the checkpoint
    resumes after the last committed batch.  ``trigger`` defaults to draining
    what is available and stopping (``{"availableNow": True}``); pass
    ``{"processingTime": "1 minute"}`` to run continuously.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        # Run the batch once (stateful steps commit their state), then write
        # it unless it is empty.
        rows = batch.persist()
        try:
            if rows.count() > 0:
                commit_segment_once(rows, table_loc, f"{tag}-batch-{batch_id:012d}")
        finally:
            rows.unpersist()

    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()
