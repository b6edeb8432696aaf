"""Streams give the batch answer, whatever the micro-batch split, and survive a restart."""

import datetime as dt

from pyspark.sql import functions as F

from reelflow import schemas as S
from reelflow.operators import daily, rollups
from reelflow.plans import streams
from reelflow.session import new_run_dir
from reelflow.sources import messages as M
from reelflow.sources.event_table import EventTable
from reelflow.sources.metrics_store import MetricsTable
from reelflow.sources.states import StateStore
from reelflow.sources.tables import read_source
from reelflow.streaming import rollups as SR
from reelflow.streaming.ingest import IngestTables, classify, ingest_batch, start_ingest
from reelflow.streaming.refresh import start_refresh
from reelflow.streaming.sources import table_stream

from .helpers import rows_of


def split_files(spark, df, order_col, files):
    """Lay a table out as several files (made-up arrival batches for the test)."""
    folder = new_run_dir(spark, "t-files")
    df.repartitionByRange(files, order_col).write.parquet(folder)
    return folder


def test_avro_ingest_equals_batch_decode_in_any_batches(spark, sf_small):
    msgs = read_source(spark, sf_small, "topic_messages")
    folder = split_files(spark, msgs, "arrived_at", 3)
    tables = IngestTables(new_run_dir(spark, "t-ingest"))
    start_ingest(table_stream(spark, folder, S.AVRO_MESSAGE, max_files_per_trigger=1), "avro", tables) \
        .awaitTermination()
    batch = M.stored_events(classify(msgs, "avro"))
    assert rows_of(tables.stored_events(spark)) == rows_of(batch)
    merged = rollups.merge_watch_time(tables.states.read(spark, "watch_time_states"))
    assert rows_of(merged) == rows_of(rollups.merge_watch_time(rollups.watch_time_state(batch)))
    rejected = M.rejected(classify(msgs, "avro")).count()
    from reelflow.streaming.ingest import quarantine
    assert quarantine(spark, tables).count() == rejected


def test_replayed_micro_batch_changes_nothing(spark, sf_small):
    msgs = read_source(spark, sf_small, "json_messages")
    tables = IngestTables(new_run_dir(spark, "t-replay"))
    ingest_batch(msgs, 0, "json", tables)
    once = (rows_of(tables.stored_events(spark)), rows_of(tables.states.read(spark, "type_count_states")))
    ingest_batch(msgs, 0, "json", tables)
    twice = (rows_of(tables.stored_events(spark)), rows_of(tables.states.read(spark, "type_count_states")))
    assert once == twice


def test_restart_from_checkpoint_after_a_crash(spark, sf_small):
    msgs = read_source(spark, sf_small, "topic_messages")
    folder = split_files(spark, msgs, "arrived_at", 3)
    tables = IngestTables(new_run_dir(spark, "t-crash"))

    def crash(step, batch_id):
        if step == "events" and batch_id == 1:
            raise RuntimeError("crash between writes")

    stream = table_stream(spark, folder, S.AVRO_MESSAGE, max_files_per_trigger=1)
    q = start_ingest(stream, "avro", tables, on_write=crash)
    try:
        q.awaitTermination()
    except Exception:
        pass
    stream = table_stream(spark, folder, S.AVRO_MESSAGE, max_files_per_trigger=1)
    start_ingest(stream, "avro", tables).awaitTermination()
    clean = IngestTables(new_run_dir(spark, "t-clean"))
    start_ingest(table_stream(spark, folder, S.AVRO_MESSAGE, max_files_per_trigger=1), "avro", clean) \
        .awaitTermination()
    assert rows_of(tables.landed_positions(spark)) == rows_of(clean.landed_positions(spark))
    for name in ("movie_view_states", "type_count_states", "watch_time_states"):
        assert rows_of(tables.states.read(spark, name)) == rows_of(clean.states.read(spark, name))


def test_late_event_adds_to_its_own_day(spark, sf_small):
    events = read_source(spark, sf_small, "view_events")
    late = events.where(F.col("timestamp") < F.lit(dt.datetime(2024, 4, 3, tzinfo=dt.timezone.utc)))
    folder = new_run_dir(spark, "t-late")
    events.exceptAll(late).write.parquet(f"{folder}/a")
    root = new_run_dir(spark, "t-late-out")
    store = StateStore(f"{root}/states")
    stream = table_stream(spark, folder + "/*", S.STORED_EVENT, max_files_per_trigger=1)
    SR.start_rollups(stream, store, f"{root}/ck").awaitTermination()
    late.write.parquet(f"{folder}/b")
    stream = table_stream(spark, folder + "/*", S.STORED_EVENT, max_files_per_trigger=1)
    SR.start_rollups(stream, store, f"{root}/ck").awaitTermination()
    assert rows_of(SR.merged_movie_views(spark, store)) == rows_of(
        rollups.movie_view_state(events).withColumnRenamed("views_count", "views_count"))
    assert rows_of(SR.exact_dau(spark, store)) == rows_of(daily.daily_active_users(events))


def test_stream_refresh_matches_batch_refresh(spark, sf_small):
    from reelflow.plans import tables as T
    events = read_source(spark, sf_small, "view_events")
    folder = split_files(spark, events, "timestamp", 3)
    root = new_run_dir(spark, "t-srefresh")
    metrics = MetricsTable(f"{root}/metrics")
    table = EventTable(f"{root}/events", by_batch=True)
    stream = table_stream(spark, folder, S.STORED_EVENT, max_files_per_trigger=1)
    start_refresh(spark, stream, table, StateStore(f"{root}/states"), metrics, f"{root}/ck").awaitTermination()
    batch = MetricsTable(f"{root}/batch")
    days = T.event_days(events)
    T.refresh(spark, events, batch, sorted({d - dt.timedelta(days=n) for d in days for n in (0, 1, 7)})).collect()
    got = {(r[0], r[1]): r[2] for r in metrics.read(spark).collect()}
    want = {(r[0], r[1]): r[2] for r in batch.read(spark).collect()}
    assert got == want


def test_report_from_states_equals_report_from_events(spark, sf_odd):
    from reelflow.operators import report
    events = read_source(spark, sf_odd, "view_events")
    store = StateStore(new_run_dir(spark, "t-staterep"))
    halves = events.randomSplit([0.3, 0.7], seed=11)
    store.write_events_batch(halves[0], 0)
    store.write_events_batch(halves[1], 1)
    want = rows_of(report.report_text(report.daily_report(events)))
    assert rows_of(report.report_text(store.report(spark))) == want
    days = [dt.date(2024, 4, 10), dt.date(2024, 4, 11), dt.date(2030, 1, 1)]
    scoped = report.daily_report(events, report.days_frame(spark, days))
    assert rows_of(report.report_text(store.report(spark, days))) == rows_of(report.report_text(scoped))


def test_stream_jobs_on_the_odd_tables(spark, sf_odd):
    assert rows_of(streams.stream_daily_active_users(spark, sf_odd)) == rows_of(
        daily.daily_active_users(read_source(spark, sf_odd, "view_events")))
    counts = rows_of(streams.late_event_daily_counts(spark, sf_odd))
    batch = M.stored_events(classify(read_source(spark, sf_odd, "topic_messages"), "avro"))
    assert counts == rows_of(batch.groupBy("date").agg(F.count(F.lit(1)).alias("events")))


def test_folded_state_snapshot_reads_like_all_batches(spark, sf_odd):
    from reelflow.operators import report
    events = read_source(spark, sf_odd, "view_events")
    parts = events.randomSplit([0.25, 0.25, 0.25, 0.25], seed=4)
    root = new_run_dir(spark, "t-fold")
    store = StateStore(f"{root}/live")
    for i in range(3):
        store.write_events_batch(parts[i], i)
    layered = store.fold(spark, f"{root}/snap-1", upto_batch=1)
    layered.write_events_batch(parts[3], 3)
    want = rows_of(report.report_text(report.daily_report(events)))
    assert rows_of(report.report_text(layered.report(spark))) == want
    # Folding again over the layered store gives the same figures.
    again = layered.fold(spark, f"{root}/snap-3", upto_batch=3)
    assert rows_of(report.report_text(again.report(spark))) == want
    assert again.read(spark, "movie_view_states").select("batch_id").distinct().count() == 1


def test_json_ingest_restart_after_a_crash_equals_one_run(spark, sf_small):
    msgs = read_source(spark, sf_small, "json_messages")
    folder = split_files(spark, msgs, "arrived_at", 3)
    crashed = IngestTables(new_run_dir(spark, "t-json-crash"))

    def crash(step, batch_id):
        if step == "quarantine" and batch_id == 2:
            raise RuntimeError("crash after the quarantine write")

    q = start_ingest(table_stream(spark, folder, S.JSON_MESSAGE, max_files_per_trigger=1), "json", crashed,
                     on_write=crash)
    try:
        q.awaitTermination()
    except Exception:
        pass
    start_ingest(table_stream(spark, folder, S.JSON_MESSAGE, max_files_per_trigger=1), "json", crashed) \
        .awaitTermination()
    batch = M.stored_events(classify(msgs, "json"))
    assert rows_of(crashed.stored_events(spark)) == rows_of(batch)
    merged = rollups.merge_type_counts(crashed.states.read(spark, "type_count_states"))
    assert rows_of(merged) == rows_of(rollups.merge_type_counts(rollups.type_count_state(batch)))
