"""Physical plans: filters reach the Parquet scan, no Python evaluation, partial aggregation."""

from __future__ import annotations

import datetime as dt

import pytest

from rivulet.plans import animals, orders, rate, tips, users


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_key_lookups_push_filters(spark, tables):
    text = plan(users.lookup_between(spark, tables))
    assert "PushedFilters: [IsNotNull(user_id), GreaterThanOrEqual(user_id,5000000000), LessThanOrEqual(user_id,6000000000)]" in text
    assert "EqualTo(gender,female)" in plan(users.lookup_gender(spark, tables))
    assert "In(user_id" in plan(users.lookup_in(spark, tables, [3884632855, 3562535987]))


def test_offset_and_retention_filters_reach_the_scan(spark, tables):
    assert "LessThan(offset,10)" in plan(tips.offset_range(spark, tables))
    text = plan(tips.retention(spark, tables, as_of=dt.datetime(2024, 3, 15, tzinfo=dt.timezone.utc)))
    assert "GreaterThanOrEqual(timestamp," in text
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,timestamp:timestamp>" in text


@pytest.mark.parametrize(
    "job",
    [
        tips.batch_read,
        tips.late,
        tips.distinct_users_per_window,
        tips.age_report,
        animals.cell_pivot,
        animals.partial_upsert,
        rate.even_jubilee_events,
    ],
)
def test_no_python_evaluation(spark, tables, job):
    text = plan(job(spark, tables))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_keyed_merges_aggregate_partially(spark, tables):
    assert "partial_max_by" in plan(animals.whole_row_upsert(spark, tables))
    assert "partial_max_by" in plan(animals.cell_pivot(spark, tables))


def test_static_join_has_no_forced_broadcast(spark, tables):
    items = orders.read_table(spark, tables, orders.ITEMS_TABLE)
    joined = orders.feed_stream(spark, tables).join(items, "order_id")
    assert "broadcast" not in joined._jdf.queryExecution().logical().toString().lower()
