"""Row versions: the same whatever the block size, and the standing ones are the table's rows."""

from rivulet.operators.keyed import row_history, table_state
from rivulet.tables import read_table


def test_blocks_do_not_show_in_the_history(spark, small_tables):
    log = read_table(spark, small_tables, "animal_mutations")
    whole = row_history(log, block_bits=40).collect()
    assert sorted(map(repr, row_history(log, block_bits=3).collect())) == sorted(map(repr, whole))
    standing = {(r.id, r.name, r.size) for r in whole if r.to_seq is None}
    assert standing == {tuple(r) for r in table_state(log).collect()}
