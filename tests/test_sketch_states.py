"""Sketch states of several batches: candidates for top lists, and users of any range of days."""

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from reelflow.operators import daily
from reelflow.operators.spans import LEVELS, covering_spans
from reelflow.sources.sketch_states import MovieSketches, UserSpans

from .helpers import rows_of

DAY = dt.date(2024, 4, 1)


def views(spark, rows):
    """Made-up starts: (day, user, movie)."""
    return rows.select(F.date_add(F.lit(DAY), F.col("day").cast("int")).alias("date"), F.lit("VIEW_STARTED").alias("event_type"),
                       F.col("user").cast("string").alias("user_id"), F.col("movie").cast("string").alias("movie_id"))


def test_top_movies_are_exact_whether_or_not_sketches_can_tell(spark, tmp_path):
    # Day 0: ten movies stand out from 20,000 rare ones.  Day 1: 20,000 movies are nearly equal.  Day 2 has three movies.
    n = F.col("id")
    clear = spark.range(60_000).select(F.lit(0).alias("day"), n.alias("user"), F.when(n % 3 == 0, F.floor(F.sqrt(n % 100))).otherwise(n % 20_000 + 100).alias("movie"))
    flat = spark.range(60_000).select(F.lit(1).alias("day"), n.alias("user"), (n * 7 % 19_997).alias("movie"))
    few = spark.range(30).select(F.lit(2).alias("day"), n.alias("user"), F.floor(F.sqrt(n / 4)).alias("movie"))
    events = views(spark, clear.unionByName(flat).unionByName(few))
    sketches = MovieSketches(str(tmp_path / "movies"), tracked=2000)
    for batch in (0, 1, 1):  # the second batch is delivered twice
        sketches.add(events.where(F.col("user_id") % 2 == batch), batch)
    found = sketches.top_movies(events, 8).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(tuple(r) for r in daily.top_movies(events, 8).collect())
    assert {(r.date - DAY).days: r.from_sketch for r in found} == {0: True, 1: False, 2: True}


def test_spans_cover_each_period_once_and_are_few(spark):
    rng = random.Random(5)
    periods = [(DAY + dt.timedelta(a), DAY + dt.timedelta(a + rng.choice([0, 1, 6, 29, 364, rng.randrange(3000)])))
               for a in (rng.randrange(-20_000, 9000) for _ in range(150))]
    periods.append((dt.date(1969, 12, 20), dt.date(1970, 1, 9)))
    spans = {}
    for r in covering_spans(spark.createDataFrame(periods, "first_date date, last_date date")).collect():
        spans.setdefault((r.first_date, r.last_date), []).append((r.level, r.span))
    epoch = dt.date(1970, 1, 1)
    for first, last in periods:
        found = spans[first, last]
        days = sorted(d for level, span in found for d in range(span << level, span + 1 << level))
        assert days == list(range((first - epoch).days, (last - epoch).days + 1))
        assert len(found) <= 2 * math.log2(len(days)) + 2 and max(level for level, _ in found) < LEVELS


def test_users_of_periods_within_the_stated_error(spark, tmp_path):
    # 1,500 users a day, of whom 1,000 are new: 40 days have 40,500 users.
    rows = spark.range(40 * 1500).select(F.floor(F.col("id") / 1500).alias("day"), (F.col("id") % 1500).alias("n"))
    events = views(spark, rows.select("day", (F.col("day") * 1000 + F.col("n")).alias("user"), F.lit("m").alias("movie")))
    spans = UserSpans(str(tmp_path / "spans"))
    for batch in (0, 1, 1):
        spans.add(events.where(F.col("user_id") % 2 == batch), batch)
    asked = [(a, b) for a in (0, 3, 17) for b in (17, 20, 39)] + [(50, 60)]
    periods = spark.createDataFrame([(DAY + dt.timedelta(a), DAY + dt.timedelta(b)) for a, b in asked], "first_date date, last_date date")
    found = {((r[0] - DAY).days, (r[1] - DAY).days): r[2] for r in spans.count(spark, periods).collect()}
    assert found.pop((50, 60)) == 0 and len(found) == len(asked) - 1
    for (a, b), users in found.items():
        true = (b - a) * 1000 + 1500
        assert users == true if true <= 16_384 else abs(users - true) < .035 * true
    assert rows_of(spans.count(spark, periods.limit(0))) == []
