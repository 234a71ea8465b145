"""Sources of alerts, missing lexicon words and scoring of all jobs."""

import datetime as dt

import pytest

from conftest import assert_same, data_dir
from textsift.plans import alerts


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_alert_sources_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same(alerts.run_trace_alerts_to_log_lines(spark, d), alerts.TRACE_ALERTS_TO_LOG_LINES_SQL, d)


def test_an_alert_finds_the_lines_of_its_job_only(spark):
    # made-up lines: trailing spaces, a re-sent copy, another job, a null
    at = lambda hour: dt.datetime(2026, 3, 1, hour)
    lines = [(1, 7, "a", at(5), "disk full"), (2, 7, "b", at(4), "disk full  "), (2, 7, "b", at(4), "disk full  "), (3, 8, "c", at(1), "disk full"), (4, 7, None, at(2), None), (5, 8, None, at(3), "ERROR x")]
    log_lines = spark.createDataFrame(lines, "line_id BIGINT, job_id BIGINT, host STRING, received_at TIMESTAMP, value STRING")
    raised = spark.createDataFrame([(7, "[disk, full]"), (7, "[disk, full]"), (7, "[]"), (7, "[gone]")], "job_id BIGINT, job_log_line STRING")
    found = alerts.trace_alerts_to_log_lines(raised, log_lines).collect()
    assert sorted(map(tuple, found)) == [
        (7, "[]", 1, 1, 0, at(2), 4), (7, "[disk, full]", 2, 2, 2, at(4), 2), (7, "[gone]", 1, 0, 0, None, None), (8, "[ERROR, x]", 1, 1, 0, at(3), 5),
    ]
