"""Tables stored as many files, strict JSON, quoted CSV fields and empty topics."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rivulet import schemas
from rivulet.functions.records import is_json_object
from rivulet.operators.logs import from_offsets
from rivulet.plans import animals, orders, tips
from rivulet.tables import read_table
from tests.compare import spark_rows


@pytest.mark.parametrize(
    "job,names",
    [
        (tips.parse_records, ["tip_log"]),
        (orders.feed_dedup, ["order_feed"]),
        (animals.table_state, ["animal_mutations"]),
    ],
)
def test_streams_read_tables_of_many_files(spark, small_tables, job, names):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in names:
        read_table(spark, small_tables, name).repartition(4).write.parquet(f"{folder}/{name}.parquet")
    want = spark_rows(job(spark, small_tables))
    assert want and spark_rows(job(spark, folder)) == want


def test_only_single_json_objects_count(spark):
    # made up for the test: some of these are deliberately broken
    good = ['{"a":"b"}', ' {"a":{"b":[1]}} ', "{}"]
    bad = ['{"a":"b"} junk', '{"a":1}{"a":2}', '{"a":1},{"a":2}', "{'a':'b'}", "[1]", "1", "null", "", '{"a"', None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string")
    found = [r[0] for r in rows.select(F.coalesce(is_json_object(F.col("t")), F.lit(False))).collect()]
    assert found == [True] * len(good) + [False] * len(bad)


def test_offsets_of_an_empty_topic(spark):
    assert from_offsets(spark.createDataFrame([], schemas.LOG_RECORD), {}).count() == 0
