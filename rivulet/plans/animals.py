"""Jobs over the keyed animal table ``(id, name, size)``: rebuilt from its mutation log
(``animal_mutations``) or, as wide rows, from cell puts and deletes (``animal_cells``).
Writes with a null id were rejected by the store and are ignored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rivulet import schemas
from rivulet.operators import keyed
from rivulet.session import job_folder
from rivulet.sources.keyed import export_parquet
from rivulet.streaming import sinks
from rivulet.streaming.runner import await_end
from rivulet.streaming.tables import merge_changes, read_keyed
from rivulet.tables import read_table, stream_table

MUTATIONS = "animal_mutations"
CELLS = "animal_cells"
COLUMNS = ["id", "name", "size"]


def whole_row_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The table if every upsert replaced its whole row (deletes ignored)."""
    return keyed.whole_row_upsert(read_table(spark, tables, MUTATIONS))


def partial_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """The table if each upsert set only the columns it names (deletes ignored)."""
    return keyed.partial_upsert(read_table(spark, tables, MUTATIONS)).select(*COLUMNS)


def merge_mutations(spark: SparkSession, mutations: DataFrame, folder: str) -> DataFrame:
    """Merge a stream of mutations into the keyed table kept under ``folder``, one micro-batch
    at a time, and return the table as it stands when the stream has drained.

    A streaming aggregation keeps each id's merge buffer as state; each batch emits the ids it
    changed, and those rows replace their keys in the table (a deleted id is removed). Rerunning
    with the same ``folder`` resumes from its checkpoint.
    """
    table = f"{folder}/table"
    buffers = keyed.state_buffer(mutations)

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = keyed.finish_rows(batch)
        merge_changes(rows, table, ["id"], batch_id, keep=keyed.is_live(), columns=COLUMNS)

    checkpoint = f"{folder}/checkpoint"
    await_end(sinks.foreach_batch_sink(buffers, merge, checkpoint, output_mode="update"))
    return read_keyed(spark, table, ["id"]).select(*COLUMNS)


def table_state(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The table after the full mutation log, merged one micro-batch at a time."""
    mutations = stream_table(spark, tables, MUTATIONS, schemas.ANIMAL_MUTATION)
    return merge_mutations(spark, mutations, folder or job_folder(spark, "animal_table_state"))


def row_history(spark: SparkSession, tables: str) -> DataFrame:
    """Every past and present version of each row, with the writes that began and ended it."""
    return keyed.row_history(read_table(spark, tables, MUTATIONS))


COW_THEN_BULL = """
    SELECT * FROM VALUES (1, 11, 'Cow', 'Big'), (2, 11, 'Bull', 'Big') AS writes (write_no, id, name, size)
"""


def literal_upsert(spark: SparkSession, tables: str, rows: str = COW_THEN_BULL) -> DataFrame:
    """The current table after rows given as SQL literals are written to it, in order of ``write_no``."""
    current = keyed.table_state(read_table(spark, tables, MUTATIONS)).select(*COLUMNS)
    return keyed.replace_rows(current, spark.sql(rows), "id", "write_no")


def keyed_export(spark: SparkSession, tables: str, path: str | None = None) -> DataFrame:
    """Export the current table to Parquet at ``path``, replacing any earlier export there;
    read it back."""
    path = path or f"{job_folder(spark, 'animal_export')}/animals"
    export_parquet(keyed.table_state(read_table(spark, tables, MUTATIONS)), path)
    return spark.read.parquet(path)


def cell_pivot(spark: SparkSession, tables: str) -> DataFrame:
    """Wide rows rebuilt from cell puts and deletes."""
    return keyed.cell_pivot(read_table(spark, tables, CELLS))
