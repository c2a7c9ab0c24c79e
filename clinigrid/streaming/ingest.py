"""Continuous ingest: arriving resources read as a stream and inserted into the store.

Every micro-batch runs the batch ingest (validation, first write wins per
key, receipts, append of the winners).  The store itself is the state: a
key held by an earlier micro-batch always wins, stored ids never expire,
and there is no watermark, so late rows are ingested like any other.

Restart and redelivery safety:

* the stream's checkpoint records which input was consumed;
* each micro-batch stages its receipts (and its quarantined rejects) in a
  new folder and commits it in the batch log before appending to the store;
* a replayed micro-batch reuses its committed receipts and appends only
  the inserts whose key the store does not hold yet, so a crash between
  the commit and the end of the append neither loses nor repeats a row;
* rows delivered twice are identical copies and collapse into one
  submission, so they can never be inserted twice.

One writer per store is assumed, as with any insert-if-absent on files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from clinigrid import schemas
from clinigrid.operators import ingest
from clinigrid.plans.store_ingest import apply_receipts, stage_receipts
from clinigrid.streaming import batch_log


def ingest_micro_batch(batch: DataFrame, batch_id: int, store: str, log_root: str,
                       key: tuple[str, ...] = schemas.KEY_ID) -> None:
    """Ingest one micro-batch of raw arrivals into ``store``, once, whatever the retries."""
    spark = batch.sparkSession
    attempt = batch_log.committed_attempt(spark, log_root, batch_id)
    if attempt is None:
        attempt, folder = batch_log.new_attempt(log_root, batch_id)
        staged = stage_receipts(spark, ingest.arrival_submissions(batch), store, folder, key)
        batch_log.commit(spark, log_root, batch_id, attempt)
        apply_receipts(spark, staged, store, key, guard=False)
    else:
        staged = spark.read.parquet(f"{batch_log.attempt_folder(log_root, attempt)}/receipts")
        apply_receipts(spark, staged, store, key, guard=True)


def start_ingest_stream(arrivals: DataFrame, store: str, work: str,
                        key: tuple[str, ...] = schemas.KEY_ID,
                        available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Start ingesting the streaming DataFrame ``arrivals`` into ``store``.

    ``arrivals`` has the arrival columns ``(seq, resource_type, tenant_id,
    payload, ...)``.  ``work`` holds the checkpoint, the batch log, the
    staged receipts and the quarantine of every micro-batch; reuse it to
    resume after a stop.  With ``available_now`` the query processes what
    has arrived and stops; otherwise it runs until stopped.
    """
    log_root = f"{work.rstrip('/')}/batches"

    def run(batch: DataFrame, batch_id: int) -> None:
        ingest_micro_batch(batch, batch_id, store, log_root, key)

    writer = arrivals.writeStream.foreachBatch(run).option("checkpointLocation", f"{work.rstrip('/')}/checkpoint")
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_arrival_stream(spark, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Arrivals landing as Parquet files in ``landing``, read as a stream, oldest files first.

    Without ``files_per_batch`` a micro-batch takes all files that have landed.
    """
    stream = spark.readStream.schema(schemas.ARRIVALS_DDL)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def receipts(spark, work: str) -> DataFrame:
    """One receipt ``(seq, resource_type, tenant_id, id, status)`` per arrival of every committed micro-batch.

    Receipts are committed with their micro-batch, so a restart neither loses
    nor repeats one, and they equal those of a batch ingest of the same arrivals.
    """
    weighted = batch_log.read_committed(
        spark, f"{work.rstrip('/')}/batches",
        "seq bigint, resource_type string, tenant_id string, id string, status string, n bigint", "receipts",
    )
    return ingest.expand_receipts(weighted)


def quarantined(spark, work: str) -> DataFrame:
    """Rejected arrivals of every committed micro-batch, with their reason."""
    return batch_log.read_committed(
        spark, f"{work.rstrip('/')}/batches",
        "seq bigint, resource_type string, tenant_id string, reason string, payload string, n bigint",
        "quarantine",
    )
