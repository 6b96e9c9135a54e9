"""Sessions at their borders: a gap of exactly the limit joins, a longer one parts."""

from datetime import datetime, timedelta

from rivulet.operators.windows import sessions


def test_gap_of_exactly_the_limit_stays_in_the_session(spark):
    start = datetime(2024, 3, 1, 12)
    limit, tick = timedelta(minutes=30), timedelta(microseconds=1)
    times = {"joined": [start, start + limit], "parted": [start, start + limit + tick], "same": [start, start]}
    rows = [(user, time) for user, own in times.items() for time in own]
    found = sessions(spark.createDataFrame(rows, "user string, time timestamp"), "time", "user", 30)
    assert sorted((r.user, r["count"]) for r in found.collect()) == [
        ("joined", 2),
        ("parted", 1),
        ("parted", 1),
        ("same", 2),
    ]
