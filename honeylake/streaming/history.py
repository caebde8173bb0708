"""Carry published event tables on as streams.

The stored table itself is what the stream remembers: each micro-batch is compared with the
stored records of its dates, so a repeat is recognised however old the record is, and no
state grows. A micro-batch is written as parts of its own and then published in one step. If
it is run again after a stop, it leaves out its own parts, finds the same new
records and replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from honeylake import schemas
from honeylake.operators.dedup import dedup_events
from honeylake.operators.exclusion import drop_excluded
from honeylake.plans.curate import FIREWALL_PAYLOAD, HTTP_PAYLOAD, Deployment, finish_events
from honeylake.plans.published import Published, publish, write_events
from honeylake.plans.refresh import KEYS, new_records
from honeylake.streaming.jobs import batch_scores, run_query

LOGS = {"firewall": (schemas.FIREWALL_COLUMNS, FIREWALL_PAYLOAD), "http": (schemas.HTTP_COLUMNS, HTTP_PAYLOAD)}


def append_new_events(d: Deployment, batch: DataFrame, log: str, out_root: str, run: str) -> None:
    """Curate a batch of raw events and publish those that are not stored yet."""
    columns, payload = LOGS[log]
    old = Published(d.spark, out_root)
    arrived = dedup_events(drop_excluded(batch, d.excluded, "clientIP"), KEYS[log], payload).persist()
    try:
        fresh = new_records(arrived, old.table(log, leave_out=run), KEYS[log])
        rows = finish_events(d.enrich(fresh, scores=batch_scores(d, arrived, "clientIP")), columns)
        written = write_events(rows, out_root, log, run)
    finally:
        arrived.unpersist()
    if written:
        parts = set(old.marks[log].parts) | set(written)
        publish(d.spark, out_root, run, old.marks[log].run_dir, {}, {log: list(parts)})


def stream_onto_history(d: Deployment, stream: DataFrame, log: str, out_root: str, checkpoint: str,
                        name: str = "stream", trigger_once: bool = True) -> StreamingQuery:
    """Append the new records of an arriving log to its published table.

    ``name`` tells the parts of this stream from those of others that wrote to the
    table; keep it as long as the checkpoint.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        append_new_events(d, batch, log, out_root, f"{name}-{batch_id}")

    return run_query(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), trigger_once)
