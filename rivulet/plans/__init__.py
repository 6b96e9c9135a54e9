"""End-to-end jobs. Each takes a session and the folder holding the input tables
(``<folder>/<name>.parquet``) plus its parameters, runs on Spark, and returns the result as a
DataFrame. Streaming jobs run their stream to the end of the available input
(``availableNow``), keep checkpoints and output under ``spark.checkpoint.dir``, and return
their output read back."""
