"""Events are found by id through few row groups, and the index grows batch by batch."""

import hashlib

from pyspark.sql import functions as F

from reelflow.plans import lookups, metrics
from reelflow.session import new_run_dir
from reelflow.sources.event_ids import EventIdIndex
from reelflow.sources.event_table import EventTable
from reelflow.sources.tables import read_source

from .helpers import rows_of


def rows_scanned(df):
    """Runs ``df`` and returns its rows and how many rows its table scan handed on."""
    found = df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return found, leaves.apply(0).metrics().apply("numOutputRows").value()


def test_lookup_skips_files_without_the_id(spark):
    table = EventTable(new_run_dir(spark, "events"))
    events = spark.range(24 * 500).select(
        F.sha2(F.col("id").cast("string"), 256).alias("event_id"), F.lit("u").alias("user_id"), F.lit("m").alias("movie_id"),
        F.lit("LIKED").alias("event_type"), (F.lit("2024-04-01 12:00:00").cast("timestamp") + F.make_dt_interval(F.col("id") % 24)).alias("timestamp"),
        F.lit("TV").alias("device_type"), F.lit("s").alias("session_id"), F.lit(1).alias("progress_seconds"))
    table.write(events, cluster=False)
    wanted = hashlib.sha256(b"777").hexdigest()
    stored = table.read(spark)
    assert len(stored.inputFiles()) >= 24
    found, scanned = rows_scanned(stored.where(F.col("event_id") == wanted))
    assert len(found) == 1 and scanned <= 3 * stored.count() / len(stored.inputFiles())
    assert rows_scanned(stored.where(F.col("event_id") == "no such event")) == ([], 0)


def test_index_grows_in_any_order(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    index = EventIdIndex(new_run_dir(spark, "event-ids"))
    part = F.pmod(F.hash("timestamp", "user_id"), F.lit(3))
    for batch in (2, 0, 1, 0):  # batch 0 is delivered again
        index.add(events.where(part == batch), batch)
    whole = lookups.event_id_index(spark, sf_odd)
    assert rows_of(index.read(spark)) == rows_of(whole)
    assert whole.agg(F.sum("copies")).first()[0] == events.count()


def test_found_rows_are_those_of_a_full_search(spark, sf_odd):
    ids = [r[0] for r in read_source(spark, sf_odd, "view_events").groupBy("event_id").count().orderBy(F.desc("count")).limit(2).collect()]
    for event_id in [i for i in ids if i is not None] + ["no such event"]:
        assert rows_of(lookups.find_landed_event(spark, sf_odd, event_id)) == rows_of(metrics.lookup_event(spark, sf_odd, event_id))
