"""A publish that broke off can be repeated: each message stands in the topic once, offsets without gaps."""

import pytest
from pyspark.sql import functions as F

from reelflow.plans import messages, publishing
from reelflow.session import new_run_dir
from reelflow.sources.requests import classify_requests
from reelflow.sources.tables import read_source
from reelflow.sources.topic import RepeatableTopic

from .helpers import rows_of


class Broken(Exception):
    """Raised by the tests in the middle of a publish."""


def break_at(monkeypatch, step):
    def stop(self, *args):
        if step == "_finish":
            raise Broken
        write(self, args[0].where("topic_partition <> 1"))
        raise Broken
    write = RepeatableTopic._write
    monkeypatch.setattr(RepeatableTopic, step, stop)


@pytest.mark.parametrize("step", ["_write", "_finish"])
def test_repeated_publish_stores_each_request_once(spark, sf_odd, monkeypatch, step):
    root, requests = new_run_dir(spark, "publish"), read_source(spark, sf_odd, "event_requests")
    topic, rejects = RepeatableTopic(f"{root}/topic"), f"{root}/rejects"
    first = requests.where("request_id % 2 = 0 AND batch_no IS NULL")
    second = requests.where("request_id % 2 = 1 AND batch_no IS NULL")
    before = rows_of(publishing.publish_numbered(spark, first, topic, rejects, 1))
    with monkeypatch.context() as patch:
        break_at(patch, step)
        with pytest.raises(Broken):
            publishing.publish_numbered(spark, second, topic, rejects, 2)
    with pytest.raises(RuntimeError, match="publish 2 broke off"):
        publishing.publish_numbered(spark, first, topic, rejects, 3)
    receipts = publishing.publish_numbered(spark, second, topic, rejects, 2)
    again = rows_of(publishing.publish_numbered(spark, second, topic, rejects, 2))
    assert rows_of(receipts) == again
    assert rows_of(publishing.publish_numbered(spark, first, topic, rejects, 1)) == before

    accepted = messages.enrich_requests(spark, sf_odd).select("request_id", "event_id", "user_id").join(
        requests.where("batch_no IS NULL").select("request_id"), "request_id")
    assert sorted(r[:3] for r in before + again) == sorted(map(tuple, accepted.collect()))
    offsets = {}
    for *_, partition, offset in before + again:
        offsets.setdefault(partition, []).append(offset)
    assert all(sorted(found) == list(range(len(found))) for found in offsets.values())
    stored = topic.read(spark)
    assert stored.count() == len(before + again) == stored.select("topic_partition", "msg_offset").distinct().count()
    refused = classify_requests(requests.where("batch_no IS NULL")).where("NOT accepted").select("request_id")
    assert rows_of(spark.read.parquet(rejects).select("request_id")) == rows_of(refused) != []

    times = {r[0]: r[1] for r in requests.select("request_id", F.unix_micros("received_at")).collect()}
    for rows in (before, again):
        by_user = {}
        for request, _, user, partition, offset in rows:
            by_user.setdefault(user, []).append((partition, offset, times[request], request))
        for found in by_user.values():
            assert len({f[0] for f in found}) == 1
            assert [f[2:] for f in sorted(found)] == sorted(f[2:] for f in found)
