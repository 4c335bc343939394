"""Ranges of days answered from daily rollups, against the messages themselves."""

import bisect
import datetime

import pytest

from sessionflow.operators.rollups import ROLLUP_SCHEMA, summarize_spans
from sessionflow.sources.tables import read_appended
from sessionflow.streaming import jobs as J

from oracle import parse

UTC = datetime.timezone.utc


def _timed(messages):
    for r in messages:
        o = parse(r.value)
        try:
            time = datetime.datetime.strptime(o["timestamp"], "%Y-%m-%d %H:%M:%S+0000").replace(tzinfo=UTC)
        except (KeyError, TypeError, ValueError):
            continue
        yield time.date(), o.get("user_id"), (r.msg_time.astimezone(UTC) - time).total_seconds()


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_spans_within_their_bounds(spark, data_root, scratch, which):
    """The topic arrives in two parts, with a restart and an empty run between."""
    topic = spark.read.parquet(f"{data_root}/{which}/enriched_messages.parquet")
    landing, table = f"{scratch}/in", f"{scratch}/days"
    for part in (0, 1, None):
        if part is not None:
            topic.where(f"msg_offset % 2 = {part}").write.mode("append").parquet(landing)
        J.await_stream(J.start_rollup(spark, landing, table, f"{scratch}/ck"))
    rows = list(_timed(topic.collect()))
    days = {day for day, _, _ in rows}
    got = summarize_spans(read_appended(spark, table, schema=ROLLUP_SCHEMA), (1, 7)).collect()
    assert {(r.end_date, r.days) for r in got} == {(day, n) for day in days for n in (1, 7)} and len(got) == 2 * len(days)
    for r in got:
        own = [x for x in rows if 0 <= (r.end_date - x[0]).days < r.days]
        users, delays = len({u for _, u, _ in own if isinstance(u, str)}), sorted(d for _, _, d in own)
        assert r.sessions == len(own) and abs(r.users - users) <= (2 if users < 40 else 0.05 * users)
        for found, share in ((r.delay_p50, 0.5), (r.delay_p99, 0.99)):
            low, high = bisect.bisect_left(delays, found), bisect.bisect_right(delays, found)
            assert low < high and low - share * len(own) <= max(1, 0.01 * len(own)) and share * len(own) - high <= max(1, 0.01 * len(own))
