"""The JSON relay of an Avro topic: same messages, same places, whatever the batches and stops."""

import json

from reelflow import schemas as S
from reelflow.plans import messages, streams
from reelflow.session import new_run_dir
from reelflow.sources import messages as M
from reelflow.sources.tables import read_source
from reelflow.streaming import relay
from reelflow.streaming.sources import table_stream

from .helpers import rows_of


def test_relayed_messages_read_as_the_avro_ones(spark, sf_odd):
    root = new_run_dir(spark, "t-relay")
    found = streams.relay_avro_as_json(spark, sf_odd, root)
    decoded = messages.decode_avro_messages(spark, sf_odd)
    place = ["topic_partition", "msg_offset"]
    texts = {tuple(r)[:2]: r.asDict() for r in decoded.select(*place, *S.EVENT_COLUMNS).collect()}
    for row in found.collect():
        assert json.loads(row.msg_value) == {c: texts[row.topic_partition, row.msg_offset][c] for c in S.EVENT_COLUMNS}
    again = M.good(M.classify_json_messages(relay.relayed(spark, root))).select(*place, *S.EVENT_COLUMNS)
    assert rows_of(again) == rows_of(decoded.select(*place, *S.EVENT_COLUMNS))
    source = read_source(spark, sf_odd, "topic_messages")
    assert rows_of(found.select(*place, "msg_key")) == rows_of(
        source.join(decoded, place, "left_semi").select(*place, "msg_key"))
    bad = relay.rejected(spark, root)
    assert bad.where("reason IS NULL").count() == 0 and bad.count() + found.count() == source.count()


def test_a_relay_stopped_between_its_writes_goes_on(spark, sf_small, monkeypatch):
    folder = new_run_dir(spark, "t-relay-files")
    read_source(spark, sf_small, "topic_messages").repartitionByRange(3, "arrived_at").write.parquet(folder)
    root, write, batches = new_run_dir(spark, "t-relay"), relay.write_partitioned, []

    def broken(df, path, columns):
        if path.endswith("rejected"):
            batches.append(path)
            if len(batches) == 2:
                raise OSError("made-up failure")
        write(df, path, columns)

    def run():
        query = relay.start_relay(table_stream(spark, folder, S.AVRO_MESSAGE, max_files_per_trigger=1), root)
        try:
            query.awaitTermination()
        except Exception as e:
            return str(e)

    monkeypatch.setattr(relay, "write_partitioned", broken)
    assert "made-up failure" in run()
    monkeypatch.setattr(relay, "write_partitioned", write)
    assert run() is None
    columns = ["topic_partition", "msg_offset", "msg_key", "msg_value"]
    assert rows_of(relay.relayed(spark, root).select(*columns)) == rows_of(streams.relay_avro_as_json(spark, sf_small))
