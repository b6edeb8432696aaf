"""A stream of day totals writes the days that changed and nothing else."""

import datetime as dt

from reelflow.streaming.rollups import STATE_STORE_KEY, day_figures, start_day_totals

EVENT = "user_id string, event_type string, progress_seconds int, date date"


def test_only_changed_days_are_written_and_a_restart_goes_on(spark, tmp_path):
    source, table, checkpoint = (str(tmp_path / name) for name in ("events", "totals", "checkpoint"))
    store = spark.conf.get(STATE_STORE_KEY)

    def deliver(*rows):
        """Made-up events: (type, progress, day of April)."""
        events = [("u", kind, progress, dt.date(2024, 4, day)) for kind, progress, day in rows]
        spark.createDataFrame(events, EVENT).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(EVENT).parquet(source)
        start_day_totals(stream, table, checkpoint).awaitTermination()  # each call starts again from the checkpoint
        return {p.parent.name[-2:]: p.name for p in (tmp_path / "totals").glob("date=*/*.parquet")}

    first = deliver(("VIEW_STARTED", None, 1), ("VIEW_FINISHED", 50, 1), ("VIEW_STARTED", 9, 2), ("LIKED", None, 3))
    second = deliver(("VIEW_FINISHED", 70, 2), ("VIEW_STARTED", 0, 4))
    late = deliver(("VIEW_STARTED", None, 1))
    assert set(first) == {"01", "02", "03"} and set(late) == {"01", "02", "03", "04"}
    assert {day for day in first if second[day] != first[day]} == {"02"}
    assert {day for day in second if late[day] != second[day]} == {"01"}
    found = {r.date.day: tuple(r)[1:] for r in day_figures(spark, table).collect()}
    assert found == {1: (3, 50.0, .5), 2: (2, 70.0, 1.0), 3: (1, 0.0, 0.0), 4: (1, 0.0, 0.0)}
    assert spark.conf.get(STATE_STORE_KEY) == store
    assert list((tmp_path / "checkpoint" / "state").rglob("*.zip"))  # the form in which RocksDB keeps its snapshots
