"""Validate and store raw readings continuously, quarantining bad rows and ignoring redeliveries.

Each micro-batch is landed like a batch load: readings are compared with those stored for the same
days, so any delay is accepted, and a redelivered copy or a replayed batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from blockwise.sinks.landing import ingest_readings


def stream_reading_ingest(readings: DataFrame, path: str, quarantine_path: str, checkpoint: str) -> None:
    """Write good readings partitioned by day and bad ones with a reason, until input is consumed."""
    (
        readings.writeStream.foreachBatch(lambda batch, _: ingest_readings(batch, path, quarantine_path))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    )
