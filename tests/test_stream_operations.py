"""Streams in operation: lookups that change, failed writes, and senders that flood the topic."""

import collections
import datetime
import json

import pytest

from oracle import parse
from sessionflow.operators.senders import heavy_senders
from sessionflow.plans import streams as st
from sessionflow.sources.geo import GEO_SCHEMA
from sessionflow.sources.lookup_versions import LookupVersions
from sessionflow.sources.tables import read_appended
from sessionflow.sources.topics import read_topic
from sessionflow.streaming import jobs as J

TOPIC = "msg_offset bigint, msg_partition int, msg_time timestamp, value string"
UTC = datetime.timezone.utc


def _send(spark, path, rows):
    """Made-up messages from one place, sent at the given days of March."""
    value = lambda extra: json.dumps({"session_id": "s", "latitude": 1.0, "longitude": 2.0, "timestamp": 0, **extra})
    spark.createDataFrame([(i, 0, datetime.datetime(2026, 3, day, tzinfo=UTC), value(extra)) for i, day, extra in rows], TOPIC).coalesce(1).write.mode("append").parquet(path)


def test_lookup_changes_under_a_running_stream(spark, scratch):
    lookup = LookupVersions(spark, f"{scratch}/lookup")
    place = lambda country: spark.createDataFrame([(1, "XX", country, 1.0, 2.0)], GEO_SCHEMA)

    def results():
        fields = [json.loads(r.value) for r in read_topic(spark, f"{scratch}/out/topic").orderBy("msg_offset").collect()]
        return [(o["country"], o["lookup_version"]) for o in fields]

    _send(spark, f"{scratch}/in", [(0, 1, {})])
    stream = J.start_enrich(spark, f"{scratch}/in", lookup, f"{scratch}/out", f"{scratch}/ck", available_now=False)
    try:
        stream.processAllAvailable()
        assert results() == [("Unknown", None)]
        assert lookup.publish(place("Old"), "2026-03-05 00:00:00Z") == 1
        _send(spark, f"{scratch}/in", [(1, 4, {}), (2, 5, {"lookup_version": "sent", "x": 1})])
        stream.processAllAvailable()
        assert lookup.publish(place("New"), "2026-03-10 00:00:00Z") == 2
        _send(spark, f"{scratch}/in", [(3, 9, {}), (4, 10, {})])
        stream.processAllAvailable()
    finally:
        stream.stop()
    expected = [("Unknown", None), ("Unknown", None), ("Old", 1), ("Old", 1), ("New", 2)]
    assert results() == expected
    # A stream that reads everything again gets the same answers.
    J.await_stream(J.start_enrich(spark, f"{scratch}/in", lookup, f"{scratch}/again", f"{scratch}/ck2"))
    again = [json.loads(r.value) for r in read_topic(spark, f"{scratch}/again/topic").orderBy("msg_offset").collect()]
    assert [(o["country"], o["lookup_version"]) for o in again] == expected
    with pytest.raises(ValueError, match="would change results"):
        lookup.publish(place("Late"), "2026-03-10 00:00:00Z")


def test_failed_writes_are_ridden_out_and_recorded(spark, scratch):
    _send(spark, f"{scratch}/in", [(0, 1, {}), (1, 1, {})])
    left = [4]

    def body(batch, batch_id):
        if left[0]:
            left[0] -= 1
            raise OSError("no space")
        return batch.count()

    def run():
        stream = read_topic(spark, f"{scratch}/in", stream=True).writeStream.foreachBatch(J.RetriedBatch(body, f"{scratch}/attempts"))
        J.await_stream(stream.option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())

    with pytest.raises(Exception, match="no space"):
        run()
    run()
    run()
    rows = read_appended(spark, f"{scratch}/attempts", ["attempt", "outcome", "error", "rows_in", "rows_out"]).orderBy("attempt").collect()
    assert [tuple(r) for r in rows] == [(n, "failed", "no space", 2, 0) for n in (1, 2, 3, 4)] + [(5, "committed", None, 2, 2)]


def _senders(messages):
    counts = collections.Counter()
    for r in messages:
        user = (parse(r.value) or {}).get("user_id")
        if isinstance(user, (str, int)) and not isinstance(user, bool):
            counts[str(user)] += 1
    return counts


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("share", [0.01, 0.002])
def test_heavy_senders_within_their_bounds(spark, data_root, which, share):
    folder = f"{data_root}/{which}"
    counts = _senders(spark.read.parquet(f"{folder}/session_messages.parquet").collect())
    total = sum(counts.values())
    got = st.heavy_senders_stream(spark, folder, share).collect()
    assert len({r.user_id for r in got}) == len(got) and {r.total for r in got} <= {total}
    assert {u for u, n in counts.items() if n >= share * total} <= {r.user_id for r in got}
    assert all(counts[r.user_id] >= 0.95 * share * total and 0 <= r.messages - counts[r.user_id] <= 0.0005 * total for r in got)


def test_heavy_senders_continue_after_a_restart(spark, scratch):
    """Many users who send once, and few who send much; ids as text, as numbers, or of other kinds."""
    users = lambda start: [{"user_id": f"u{i}"} for i in range(start, start + 9000)]
    for n, batch in enumerate((users(0) + [{"user_id": 7}] * 500, users(9000) + [{"user_id": "7"}] * 300 + [{"user_id": 1.0}, {"user_id": None}, {}] * 900)):
        _send(spark, f"{scratch}/in", [(i, 1, extra) for i, extra in enumerate(batch)])
        for _ in range(2):  # the second run finds nothing new
            J.await_stream(J.start_aggregate(heavy_senders(read_topic(spark, f"{scratch}/in", stream=True), 0.02), f"{scratch}/out", f"{scratch}/ck"))
        row = J.latest_per_key(spark.read.parquet(f"{scratch}/out"), []).first()
        assert row.total == (9500, 18800)[n]
        assert [s.user_id for s in row.senders] == ["7"] and 0 <= row.senders[0].messages - (500, 800)[n] <= 0.0005 * row.total


def test_no_messages_have_no_heavy_senders(spark):
    row = heavy_senders(spark.createDataFrame([], TOPIC)).first()
    assert (row.total, row.senders) == (0, [])
