import pytest

from conftest import assert_same, data_dir
from textsift.plans import alerts, jobs

CASES = [
    (alerts.run_alert_records, alerts.ALERT_RECORDS_SQL),
    (alerts.run_append_alerts, alerts.APPEND_ALERTS_SQL),
    (alerts.run_alerts_per_job, alerts.ALERTS_PER_JOB_SQL),
    (alerts.run_dedupe_alerts, alerts.DEDUPE_ALERTS_SQL),
    (alerts.run_merge_alerts_upsert, alerts.MERGE_ALERTS_UPSERT_SQL),
    (alerts.run_feedback_backlog, alerts.FEEDBACK_BACKLOG_SQL),
    (jobs.run_dispatch_job_requests, jobs.DISPATCH_JOB_REQUESTS_SQL),
    (jobs.run_register_output_path, jobs.REGISTER_OUTPUT_PATH_SQL),
    (jobs.run_list_train_jobs, jobs.LIST_TRAIN_JOBS_SQL),
    (jobs.run_restart_chains, jobs.RESTART_CHAINS_SQL),
    (jobs.run_job_line_volumes, jobs.JOB_LINE_VOLUMES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_alert_and_job_reports_match_sql(spark, run, sql, folder):
    d = data_dir(folder)
    assert_same(run(spark, d), sql, d)


def test_merge_twice_changes_nothing(spark):
    import datetime as dt

    d = data_dir("odd")
    from textsift.sources.tables import read_table

    t = dt.datetime(2026, 5, 2)
    base = read_table(spark, d, "job_alerts")
    new = alerts.alert_records(read_table(spark, d, "log_lines"), t)
    once = alerts.merge_alerts(base, new, t).cache()
    twice = alerts.merge_alerts(once, new, t)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_restart_chains_long_chain(spark):
    rows = [(i, None if i == 0 else i - 1) for i in range(40)] + [(100, 999)]
    df = spark.createDataFrame(rows, "job_id BIGINT, restart_of BIGINT")
    got = {r.job_id: (r.root_job_id, r.depth) for r in jobs.restart_chains(df).collect()}
    assert got[39] == (0, 39)
    assert got[0] == (0, 0)
    assert got[100] == (100, 0)


def test_review_outcomes_count_each_alert_once(spark):
    from textsift.plans.alerts import alert_review_outcomes

    # made-up alerts: one confirmed and replayed, one false alarm, one disputed, one open
    rows = [(1, "a", 1), (1, "a", 1), (1, "a", 0), (1, "b", 2), (1, "c", 1), (1, "c", 2), (1, "d", None), (2, "e", 0)]
    got = alert_review_outcomes(spark.createDataFrame(rows, "job_id BIGINT, job_log_line STRING, feedback_status INT"))
    assert [tuple(r) for r in got.collect()] == [(1, 3, 1, 1, 1, 1 / 3, 1 / 3, 1 / 3)]
