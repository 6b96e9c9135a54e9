"""Jobs over a topic without records return no rows, with their usual columns."""

import pytest

from rivulet.plans import tips
from rivulet.tables import read_table, table_path


@pytest.fixture(scope="module")
def empty_topic(spark, small_tables, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    read_table(spark, small_tables, "tip_log").limit(0).write.parquet(table_path(folder, "tip_log"))
    return folder


@pytest.mark.parametrize(
    "job, columns",
    [
        (tips.score_bands, "partition offset user_id text compliment_count score score_category"),
        (tips.user_sessions, "user_id first_tip last_tip tips"),
        (tips.trending_businesses, "day rank business_id tips"),
        (tips.stream_latest, "partition offset timestamp key value"),
    ],
)
def test_empty_topic(spark, empty_topic, job, columns):
    found = job(spark, empty_topic)
    assert found.columns == columns.split()
    assert found.count() == 0
