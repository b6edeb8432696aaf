"""Retention by the per-user window equals a set intersection of cohorts."""

from pyspark.sql import functions as F

from reelflow.operators import cohorts
from reelflow.sources.tables import read_source

from .helpers import rows_of


def intersect_counts(events, offsets):
    cohort = cohorts.cohort_members(events)
    parts = []
    for n in offsets:
        later = cohort.select(F.date_sub("date", n).alias("date"), "user_id")
        both = cohort.intersect(later)
        parts.append(both.groupBy("date").agg(F.count(F.lit(1)).alias("retained"))
                     .withColumn("offset_days", F.lit(n)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_window_retention_equals_intersection(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    offsets = [1, 2, 7, 13, 28]
    got = cohorts.retention_table(events, offsets).where(F.col("retained") > 0) \
        .select("date", "offset_days", "retained")
    want = intersect_counts(events, offsets).select("date", F.col("offset_days").cast("int"),
                                                    F.col("retained").cast("long"))
    assert rows_of(got) == rows_of(want)


def test_every_cohort_day_has_every_offset(spark, sf_odd):
    events = read_source(spark, sf_odd, "view_events")
    table = cohorts.retention_table(events, [1, 7, 28])
    days = cohorts.cohort_size(events).count()
    assert table.count() == days * 3
    assert table.where((F.col("rate") < 0) | (F.col("rate") > 1)).count() == 0
