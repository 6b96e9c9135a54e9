"""rivulet: stream and table jobs on Spark's DataFrame, SQL and Structured Streaming APIs.

The library turns message logs, order feeds, invoice files and keyed-table mutation logs into
typed, deduplicated, windowed and joined results. Every operator takes and returns a
``DataFrame`` and works on batch and streaming input alike where Spark allows it; the
``plans`` package composes operators into end-to-end jobs that read a folder of tables.
"""

__all__ = ["session", "schemas", "tables"]
