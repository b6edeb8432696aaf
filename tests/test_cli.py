"""The command-line runner finds every job and runs one."""

import datetime as dt

from reelflow.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    for name in ("daily_report", "ingest_avro_stream", "refresh_daily_metrics", "decode_avro_messages",
                 "compact_rollup_states", "publish_event_requests"):
        assert name in jobs


def test_runs_a_job_for_chosen_days(spark, sf_small, tmp_path, capsys):
    out = tmp_path / "report"
    assert main(["daily_report", sf_small, "--days", "2024-04-02,2024-04-03", "--output", str(out)]) == 0
    rows = spark.read.parquet(str(out)).collect()
    assert sorted(r["date"] for r in rows) == [dt.date(2024, 4, 2), dt.date(2024, 4, 3)]
