"""Keyed-table merges: whole-row and partial upserts, explicit nulls, deletes, cell puts."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from rivulet.operators import keyed

SCHEMA = "id int, seq bigint, op string, name string, size string, written array<string>"
CELL_SCHEMA = "row_key string, family string, value string, op string, ts_ms bigint, seq bigint"

WRITES = [
    (3, 1, "upsert", "Deer", "Big", ["name", "size"]),
    (3, 2, "upsert", "Doe", None, ["name"]),
    (5, 3, "upsert", "Snake", None, ["name"]),
    (3, 4, "upsert", None, None, ["name", "size"]),
    (11, 5, "upsert", "Cow", "Big", ["name", "size"]),
    (11, 6, "upsert", "Bull", "Big", ["name", "size"]),
]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_partial_upserts_keep_unwritten_columns(spark):
    log = spark.createDataFrame(WRITES[:3], SCHEMA)
    assert rows(keyed.partial_upsert(log).select("id", "name", "size")) == [
        (3, "Doe", "Big"),
        (5, "Snake", None),
    ]


def test_explicit_null_clears_a_cell(spark):
    log = spark.createDataFrame(WRITES, SCHEMA)
    assert rows(keyed.table_state(log)) == [(3, None, None), (5, "Snake", None), (11, "Bull", "Big")]


def test_whole_row_upsert_takes_last_write(spark):
    log = spark.createDataFrame(WRITES[:3] + [WRITES[1]], SCHEMA)
    assert rows(keyed.whole_row_upsert(log)) == [(3, "Doe", None), (5, "Snake", None)]


def test_delete_removes_row_and_earlier_writes(spark):
    more = WRITES + [
        (5, 7, "delete", None, None, []),
        (11, 8, "delete", None, None, []),
        (11, 9, "upsert", None, "Small", ["size"]),
        (None, 10, "upsert", "Ghost", "Tiny", ["name", "size"]),
        (3, 11, "upsert", None, None, []),
    ]
    log = spark.createDataFrame(more, SCHEMA)
    assert rows(keyed.table_state(log)) == [(3, None, None), (11, None, "Small")]


def test_repeated_writes_change_nothing(spark):
    log = spark.createDataFrame(WRITES + WRITES, SCHEMA)
    assert rows(keyed.table_state(log)) == [(3, None, None), (5, "Snake", None), (11, "Bull", "Big")]


def test_cells_latest_put_wins_and_row_delete_masks(spark):
    cells = spark.createDataFrame(
        [
            ("3", "name", "Deer", "put", 1, 1),
            ("3", "size", "Big", "put", 2, 2),
            ("5", "name", "Snake", "put", 3, 3),
            ("3", "name", "Doe", "put", 4, 4),
            ("5", None, None, "delete", 5, 5),
        ],
        CELL_SCHEMA,
    )
    assert rows(keyed.cell_pivot(cells)) == [("3", "Doe", "Big")]


def test_cells_ties_and_family_deletes(spark):
    cells = spark.createDataFrame(
        [
            ("7", "name", "Owl", "put", 10, 1),
            ("7", "name", "", "put", 10, 2),
            ("7", "size", "Big", "put", 10, 3),
            ("7", "size", None, "delete", 10, 4),
            ("8", "name", "Cat", "put", 20, 5),
            ("8", None, None, "delete", 20, 6),
            ("8", "size", "Tiny", "put", 20, 7),
        ],
        CELL_SCHEMA,
    )
    assert rows(keyed.cell_pivot(cells)) == [("7", "", None), ("8", None, "Tiny")]


def model(writes):
    """Dictionary model of the keyed table: apply writes in ``seq`` order."""
    table: dict[int, dict[str, str | None]] = {}
    for id_, _seq, op, name, size, written in sorted(writes, key=lambda w: w[1]):
        if id_ is None:
            continue
        if op == "delete":
            table.pop(id_, None)
            continue
        row = table.setdefault(id_, {"name": None, "size": None})
        if "name" in written:
            row["name"] = name
        if "size" in written:
            row["size"] = size
    return sorted((k, v["name"], v["size"]) for k, v in table.items())


write = st.tuples(
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from(["upsert", "upsert", "delete"]),
    st.sampled_from(["A", "b ", None]),
    st.sampled_from(["S", "", None]),
    st.sampled_from([["name", "size"], ["name"], ["size"], []]),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(write, min_size=1, max_size=12))
def test_table_state_matches_dictionary_model(spark, writes):
    log = [
        (w[0], seq, w[1], w[2], w[3], w[4] if w[1] == "upsert" else [])
        for seq, w in enumerate(writes)
    ]
    got = rows(keyed.table_state(spark.createDataFrame(log, SCHEMA)))
    assert got == model(log)
