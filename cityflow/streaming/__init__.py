"""Structured Streaming versions of the jobs.

Every ``start_*`` function starts a query that reads new files (or topic records) as they
arrive and appends to an output folder, with its progress and state in
``checkpoint_dir``. Restarting with the same checkpoint resumes where the query stopped:
finished files are not read again and stored state is reused.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def with_trigger(writer: DataStreamWriter, available_now: bool = True,
                 processing_time: str | None = None) -> DataStreamWriter:
    """``available_now`` processes what has arrived and stops (for scheduled runs);
    otherwise a micro-batch starts every ``processing_time`` (default: as soon as the
    previous one ends)."""
    if available_now:
        return writer.trigger(availableNow=True)
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    return writer
