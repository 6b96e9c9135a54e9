"""Start, wait for and stop streaming queries.

A job waits for its query and surfaces the query's error instead of exiting early or spinning
after a clean stop.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = "available_now"
ONCE = "once"


def apply_trigger(writer: DataStreamWriter, trigger: str | float | int | None) -> DataStreamWriter:
    """``available_now`` drains what exists in rate-limited batches and stops; ``once`` runs one
    batch; a number is a processing-time interval in seconds; ``None`` runs batches back to back.
    """
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    if trigger == ONCE:
        return writer.trigger(once=True)
    return writer.trigger(processingTime=f"{float(trigger)} seconds")


class StreamFailed(RuntimeError):
    """A streaming query ended with an error; the cause is Spark's exception."""


def _wait(query: StreamingQuery, timeout_seconds: float | None) -> bool:
    try:
        if timeout_seconds is None:
            query.awaitTermination()
            return True
        return bool(query.awaitTermination(timeout_seconds))
    except StreamingQueryException as error:
        raise StreamFailed(f"stream {query.name or query.id} failed") from error


def await_end(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Block until the query ends (or the timeout passes) and raise its error if it failed."""
    _wait(query, timeout_seconds)
    if query.exception() is not None:
        raise StreamFailed(f"stream {query.name or query.id} failed: {query.exception()}")
    return query


def wait_loop(
    query: StreamingQuery,
    poll_seconds: float = 10.0,
    on_poll: Callable[[StreamingQuery], None] | None = None,
) -> StreamingQuery:
    """Wait in slices, reporting between them; return when the query ends, raise if it failed."""
    while True:
        finished = _wait(query, poll_seconds)
        if query.exception() is not None:
            raise StreamFailed(f"stream {query.name or query.id} failed: {query.exception()}")
        if finished or not query.isActive:
            return query
        if on_poll is not None:
            on_poll(query)


def stop_all(spark: SparkSession) -> list[str]:
    """Stop every active query of the session; return the ids stopped."""
    stopped = []
    for query in spark.streams.active:
        query.stop()
        stopped.append(str(query.id))
    return stopped


def progress_summary(query: StreamingQuery) -> dict[str, Any]:
    """Totals over the query's recent progress reports: batches, input rows, late rows, state."""
    reports = query.recentProgress or []
    state_rows = 0
    dropped = 0
    for report in reports:
        for op in report.get("stateOperators", []) if isinstance(report, dict) else []:
            state_rows = max(state_rows, op.get("numRowsTotal", 0))
            dropped += op.get("numRowsDroppedByWatermark", 0)
    return {
        "batches": len(reports),
        "input_rows": sum(
            (r.get("numInputRows", 0) if isinstance(r, dict) else 0) for r in reports
        ),
        "peak_state_rows": state_rows,
        "rows_dropped_by_watermark": dropped,
    }
