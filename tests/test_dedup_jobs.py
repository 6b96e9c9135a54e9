"""Dedup jobs keep one row per group; which record represents a group is open, so the groups
are compared with DuckDB and each representative must belong to its group."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from rivulet.plans import tips
from tests.compare import rows_of
from tests.conftest import data_root, duck_over

RECORDS = """
WITH records AS (
    SELECT DISTINCT "partition", "offset", "timestamp",
        CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
             THEN decode(value)::JSON ->> 'user_id' END AS user_id
    FROM tip_log
)
"""

MEMBERS = {
    "user_time": RECORDS + 'SELECT user_id, "timestamp", "partition", "offset" FROM records',
    "tumbling": RECORDS + """
        SELECT user_id, to_timestamp((epoch_us("timestamp") // 120000000) * 120) AS window_start,
            "partition", "offset" FROM records""",
    "sliding": RECORDS + """
        SELECT user_id, to_timestamp((epoch_us("timestamp") // 30000000 - i) * 30) AS window_start,
            "partition", "offset" FROM records, (SELECT range AS i FROM range(2))""",
}
JOBS = {
    "user_time": (tips.dedup_user_time, ["user_id", "timestamp"]),
    "tumbling": (tips.dedup_tumbling, ["user_id", "window_start"]),
    "sliding": (tips.dedup_sliding, ["user_id", "window_start"]),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("kind", sorted(JOBS))
def test_one_member_per_group(spark, folder, kind):
    tables = os.path.join(data_root(), folder)
    con = duck_over(tables)
    job, group = JOBS[kind]
    got = job(spark, tables).select(*group, "partition", "offset").collect()
    members = con.execute(MEMBERS[kind]).fetchall()
    width = len(group)
    assert Counter(tuple(r[:width]) for r in rows_of(got)).most_common(1)[0][1] == 1
    assert set(tuple(r[:width]) for r in rows_of(got)) == set(tuple(r[:width]) for r in rows_of(members))
    assert set(rows_of(got)) <= set(rows_of(members))
