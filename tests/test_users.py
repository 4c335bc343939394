"""Users over time: a user with most of the sessions is split and still followed in order."""

import datetime
import random

from sessionflow.operators.ordered import with_previous
from sessionflow.operators.users import active_days, fast_moves, retention


def test_previous_rows_across_parts(spark):
    random.seed(1)
    rows = [("hot", i) for i in range(3000)] + [(random.choice("abc"), i) for i in range(300)] + [(None, 1), (None, 2)]
    random.shuffle(rows)
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # keeps all parts apart
    try:
        got = with_previous(spark.createDataFrame(rows, "user string, n int"), ["user"], ["n"]).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
    want, last = {}, {}
    for user, n in sorted(rows, key=lambda x: x[1]):
        want[user, n], last[user] = last.get(user), n
    assert {(r.user, r.n): r.previous and r.previous.n for r in got} == want


def test_moves_of_one_heavy_user(spark):
    start = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    far = {700, 1500}
    rows = [("hot", start + datetime.timedelta(hours=i), f"{i:05d}", 50.0 if i in far else 0.0, 0.0) for i in range(2000)]
    rows += rows[:50] + [("hot", start, "x", float("nan"), 0.0), (None, start, "y", 90.0, 0.0), ("hot", None, "z", 90.0, 0.0)]
    table = spark.createDataFrame(rows, "user_id string, event_time timestamp, session_id string, latitude double, longitude double")
    got = fast_moves(table, max_kmh=1000, min_km=100).collect()
    assert sorted((r.previous_session_id, r.session_id) for r in got) == [(f"{i - 1:05d}", f"{i:05d}") for f in sorted(far) for i in (f, f + 1)]
    assert all(abs(r.distance_km - 5559.75) < 0.01 for r in got)


def test_retention_laws(spark):
    day = lambda n: datetime.datetime(1969, 12, 30, 23, 59, tzinfo=datetime.timezone.utc) + datetime.timedelta(days=n)
    rows = [("a", day(0)), ("a", day(0)), ("a", day(70)), ("b", day(0)), ("b", day(1)), ("c", day(5)), (None, day(0)), ("d", None)]
    got = retention(active_days(spark.createDataFrame(rows, "user_id string, event_time timestamp"))).collect()
    first, later = datetime.date(1969, 12, 30), datetime.date(1970, 1, 4)
    assert {tuple(r) for r in got} == {(first, 0, 2, 1.0), (first, 1, 1, 0.5), (first, 70, 1, 0.5), (later, 0, 1, 1.0)}
