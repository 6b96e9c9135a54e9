"""Property tests of laws the jobs promise."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from rivulet.operators import logs


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30)), min_size=1, max_size=40),
    st.dictionaries(st.integers(0, 2), st.integers(0, 35), min_size=3, max_size=3),
)
def test_offset_range_and_stream_from_offset_cover_each_record_once(spark, records, bounds):
    df = spark.createDataFrame(sorted(set(records)), "partition int, offset long")
    below = {tuple(r) for r in logs.before_offsets(df, bounds).collect()}
    above = {tuple(r) for r in logs.from_offsets(df, bounds).collect()}
    assert below.isdisjoint(above)
    assert below | above == set(records)
    raised = {p: b + 1 for p, b in bounds.items()}
    assert below <= {tuple(r) for r in logs.before_offsets(df, raised).collect()}
