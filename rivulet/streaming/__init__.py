"""Running Structured Streaming queries: triggers, waiting, progress and sinks."""
