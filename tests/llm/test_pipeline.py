"""The stages of the corpus pipeline on a small table, each on what the last kept."""

from corpus_pipeline import STAGES, run
from rivulet.llm.storage import saved
from rivulet.tables import read_table


def test_stages_keep_the_columns_and_drop_rows(spark, small_tables):
    docs = read_table(spark, small_tables, "documents")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, small_tables), "stage")
        counts.append(docs.count())
        assert docs.columns[: len(columns)] == columns
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert {(r.doc_id, r.taken) for r in docs.collect()} == {(r.doc_id, r.taken) for r in run(spark, small_tables).collect()}


def test_rows_without_an_id_of_their_own(spark, small_tables):
    """Made-up rows: null and repeated ids among good documents, which all stages keep."""
    docs = read_table(spark, small_tables, "documents")
    known = saved(STAGES[3][1](spark, saved(docs, "all"), small_tables).filter("text is not null"), "known")
    good = [r for r in run(spark, small_tables).drop("taken").orderBy("doc_id").limit(30).collect()]
    rows = [(None, *r[1:]) for r in good[:10]] + [(7, *r[1:]) for r in good[10:20]] + list(map(tuple, good[20:]))
    table = saved(spark.createDataFrame(rows + rows[5:15] + [(8, None, None, None, None)], known.schema).repartition(3), "odd")
    for name, stage in STAGES:
        kept = [tuple(r)[:5] for r in stage(spark, table, small_tables).collect() if r.text]
        copies = name not in ("exact copies", "near copies")
        assert sorted(kept, key=str) == sorted(rows + (rows[5:15] if copies else []), key=str), name
        assert stage(spark, saved(table.limit(0), "none"), small_tables).count() == 0
