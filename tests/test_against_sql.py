"""Every job with a DuckDB statement beside it agrees with that statement on
the small tables and on the odd tables (nulls, repeats, odd spellings)."""

import pytest

from reelflow.plans import lookups, messages, metrics, periods, publishing, rollups, streams, tables, viewing

from .helpers import duck, rows_of

CASES = [
    (metrics.daily_active_users, metrics.DAILY_ACTIVE_USERS_SQL),
    (metrics.avg_watch_time, metrics.AVG_WATCH_TIME_SQL),
    (metrics.event_type_counts, metrics.EVENT_TYPE_COUNTS_SQL),
    (metrics.view_conversion, metrics.VIEW_CONVERSION_SQL),
    (metrics.movie_views, metrics.MOVIE_VIEWS_SQL),
    (metrics.top_movies, metrics.TOP_MOVIES_SQL),
    (metrics.processed_count, metrics.PROCESSED_COUNT_SQL),
    (metrics.daily_report, metrics.DAILY_REPORT_SQL),
    (metrics.lookup_event, metrics.LOOKUP_EVENT_SQL),
    (metrics.lookup_landed_events, metrics.LOOKUP_LANDED_EVENTS_SQL),
    (metrics.cohort_members, metrics.COHORT_MEMBERS_SQL),
    (metrics.cohort_size, metrics.COHORT_SIZE_SQL),
    (metrics.retained_users, metrics.RETAINED_USERS_SQL),
    (metrics.retention, metrics.RETENTION_SQL),
    (metrics.retention_curve, metrics.RETENTION_CURVE_SQL),
    (metrics.user_journeys, metrics.USER_JOURNEYS_SQL),
    (rollups.watch_time_states_from_events, rollups.WATCH_TIME_STATES_FROM_EVENTS_SQL),
    (rollups.movie_view_states_from_events, rollups.MOVIE_VIEW_STATES_FROM_EVENTS_SQL),
    (rollups.type_count_states_from_events, rollups.TYPE_COUNT_STATES_FROM_EVENTS_SQL),
    (rollups.avg_watch_time_from_states, rollups.AVG_WATCH_TIME_FROM_STATES_SQL),
    (rollups.movie_views_from_states, rollups.MOVIE_VIEWS_FROM_STATES_SQL),
    (rollups.event_type_counts_from_states, rollups.EVENT_TYPE_COUNTS_FROM_STATES_SQL),
    (rollups.view_conversion_from_states, rollups.VIEW_CONVERSION_FROM_STATES_SQL),
    (rollups.top_movies_from_states, rollups.TOP_MOVIES_FROM_STATES_SQL),
    (rollups.state_metrics_report, rollups.STATE_METRICS_REPORT_SQL),
    (rollups.rollup_reconciliation, rollups.ROLLUP_RECONCILIATION_SQL),
    (rollups.backfill_rollup_states, rollups.BACKFILL_ROLLUP_STATES_SQL),
    (rollups.compact_rollup_states, rollups.COMPACT_ROLLUP_STATES_SQL),
    (messages.decode_json_messages, messages.DECODE_JSON_MESSAGES_SQL),
    (messages.normalize_wire_events, messages.NORMALIZE_WIRE_EVENTS_SQL),
    (messages.validate_requests, messages.VALIDATE_REQUESTS_SQL),
    (tables.write_event_table, tables.WRITE_EVENT_TABLE_SQL),
    (tables.metrics_table_report, tables.METRICS_TABLE_REPORT_SQL),
    (metrics.daily_active_users_approx, metrics.DAILY_ACTIVE_USERS_APPROX_SQL),
    (metrics.cohort_size_approx, metrics.COHORT_SIZE_APPROX_SQL),
    (messages.enrich_requests, messages.ENRICH_REQUESTS_SQL),
    (streams.ingest_json_stream, streams.INGEST_JSON_STREAM_SQL),
    (publishing.load_event_history, publishing.LOAD_EVENT_HISTORY_SQL),
    (publishing.publish_event_requests, publishing.PUBLISH_EVENT_REQUESTS_SQL),
    (streams.stream_rollup_states, rollups.MOVIE_VIEW_STATES_FROM_EVENTS_SQL),
    (streams.stream_daily_active_users, metrics.DAILY_ACTIVE_USERS_SQL),
    (lookups.event_id_index, lookups.EVENT_ID_INDEX_SQL),
    (lookups.find_landed_event, lookups.FIND_LANDED_EVENT_SQL),
    (periods.period_report, periods.PERIOD_REPORT_SQL),
    (rollups.retention_from_sketches, rollups.RETENTION_FROM_SKETCHES_SQL),
    (periods.rolling_active_users, periods.ROLLING_ACTIVE_USERS_SQL),
    (rollups.top_movies_from_sketches, rollups.TOP_MOVIES_FROM_SKETCHES_SQL),
    (streams.stream_day_figures, streams.STREAM_DAY_FIGURES_SQL),
    (viewing.concurrent_views, viewing.CONCURRENT_VIEWS_SQL),
    (viewing.continue_watching, viewing.CONTINUE_WATCHING_SQL),
    (viewing.movies_watched_together, viewing.MOVIES_WATCHED_TOGETHER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    assert rows_of(job(spark, path)) == duck(path, sql)


def test_report_top_list_length_is_a_parameter(spark, sf_small):
    sql = metrics.DAILY_REPORT_SQL.replace("WHERE pos <= 10", "WHERE pos <= 3")
    assert "pos <= 3" in sql
    assert rows_of(metrics.daily_report(spark, sf_small, k=3)) == duck(sf_small, sql)
