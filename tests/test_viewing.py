"""Open views, unfinished movies and movies with common viewers, on small tables made up for the tests."""

import datetime as dt

import pytest

from reelflow import schemas as S
from reelflow.operators import viewing

UTC = dt.timezone.utc


def events(spark, rows):
    """(user, session, movie, type, day of May, hour, minute[, progress]) as stored events."""
    made = [(f"e{i}", u, m, kind, dt.datetime(2024, 5, d, h, mi, tzinfo=UTC), "TV", s, p[0] if p else None)
            for i, (u, s, m, kind, d, h, mi, *p) in enumerate(rows)]
    return spark.createDataFrame(made, S.STORED_EVENT)


def test_views_over_midnight_and_touching_ends(spark):
    rows = [("a", "1", "m", "VIEW_STARTED", 1, 23, 0), ("a", "1", "m", "LIKED", 4, 1, 0),  # open for four days
            ("b", "1", "m", "VIEW_STARTED", 2, 10, 0), ("b", "1", "m", "VIEW_FINISHED", 2, 11, 0),
            ("c", "1", "m", "VIEW_STARTED", 2, 11, 0),  # starts as b's ends: both are open then
            ("d", "1", "m", "LIKED", 2, 11, 0)]  # never started
    found = viewing.concurrent_views(events(spark, rows + rows[:3])).selectExpr(
        "day(date)", "peak_views", "date_format(peak_at, 'd H:mm')").collect()
    assert sorted(map(tuple, found)) == [(1, 1, "1 23:00"), (2, 3, "2 11:00"), (3, 1, "3 0:00"), (4, 1, "4 0:00")]
    assert viewing.concurrent_views(events(spark, [])).count() == 0


def test_resume_position(spark):
    rows = [("a", "1", "done", "VIEW_STARTED", 1, 1, 0), ("a", "2", "done", "VIEW_FINISHED", 1, 2, 0, 90),
            ("a", "1", "again", "VIEW_FINISHED", 1, 2, 0, 90), ("a", "2", "again", "VIEW_STARTED", 1, 3, 0),
            ("a", "1", "tie", "VIEW_PAUSED", 1, 3, 0, 7), ("a", "1", "tie", "VIEW_RESUMED", 1, 3, 0, 9),
            ("a", "1", "tie", "VIEW_RESUMED", 1, 4, 0), ("a", "1", "liked", "LIKED", 1, 3, 0, 7),
            ("", "1", "below", "VIEW_PAUSED", 1, 3, 0, -5)]
    found = viewing.continue_watching(events(spark, rows)).selectExpr(
        "movie_id", "hour(last_watched_at)", "position_seconds").collect()
    assert sorted(map(tuple, found)) == [("again", 3, None), ("below", 3, -5), ("tie", 4, 9)]


@pytest.mark.parametrize("per_part", [2, 1000])
def test_heavy_user_is_split_without_loss(spark, monkeypatch, per_part):
    monkeypatch.setattr(viewing, "MOVIES_PER_PART", per_part)
    rows = [("heavy", "1", f"m{i}", "VIEW_STARTED", 1, 1, 0) for i in range(9)] + [
        ("x", "1", m, "VIEW_STARTED", 1, 1, 0) for m in ("m8", "m0", "m0")] + [("y", "1", "alone", "VIEW_STARTED", 1, 1, 0)]
    found = viewing.movies_watched_together(events(spark, rows), k=3).where("movie_id = 'm8'").orderBy("rank")
    assert [tuple(r)[1:] for r in found.collect()] == [(1, "m0", 2), (2, "m1", 1), (3, "m2", 1)]
    assert viewing.movies_watched_together(events(spark, rows), k=99).count() == 9 * 8
