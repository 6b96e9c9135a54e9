"""Intermediate tables in the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rivulet.session import job_folder


def saved(frame: DataFrame, name: str, by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` as Parquet to the shared folder, parted by the columns ``by``, and read it back.

    This cuts the lineage: a lost executor costs a read, not a recomputation, and the planner
    knows the table's real size when it chooses a join.
    """
    folder = job_folder(frame.sparkSession, name)
    frame.write.partitionBy(*by).parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)
