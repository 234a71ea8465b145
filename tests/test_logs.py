import pytest

from conftest import assert_same, data_dir
from textsift.plans import logs

CASES = [
    (logs.run_tokenize_lines, logs.TOKENIZE_LINES_SQL),
    (logs.run_join_tokens, logs.JOIN_TOKENS_SQL),
    (logs.run_to_full_width, logs.TO_FULL_WIDTH_SQL),
    (logs.run_remove_stop_words, logs.REMOVE_STOP_WORDS_SQL),
    (logs.run_parse_unlabelled_lines, logs.PARSE_UNLABELLED_LINES_SQL),
    (logs.run_token_frequencies, logs.TOKEN_FREQUENCIES_SQL),
    (logs.run_top_tokens_per_job, logs.TOP_TOKENS_PER_JOB_SQL),
    (logs.run_stop_word_share_per_job, logs.STOP_WORD_SHARE_PER_JOB_SQL),
    (logs.run_flagged_lines_by_hour, logs.FLAGGED_LINES_BY_HOUR_SQL),
    (logs.run_late_lines_per_job, logs.LATE_LINES_PER_JOB_SQL),
    (logs.run_resent_line_counts, logs.RESENT_LINE_COUNTS_SQL),
    (logs.run_host_flag_rates, logs.HOST_FLAG_RATES_SQL),
    (logs.run_sample_lines_per_job, logs.SAMPLE_LINES_PER_JOB_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_log_reports_match_sql(spark, run, sql, folder):
    d = data_dir(folder)
    assert_same(run(spark, d), sql, d)


def test_line_patterns_mask_pieces_with_digits(spark):
    import datetime

    from textsift.plans.logs import log_line_patterns

    t = datetime.datetime(2026, 3, 1)
    # made-up log lines
    rows = [(1, 7, t, "ERROR [worker-7]  task-12 lost"), (2, 8, t, "ERROR [worker-1] task-3 lost\nat x"), (3, 7, t, " "), (4, 7, t, None)]
    got = log_line_patterns(spark.createDataFrame(rows, "line_id BIGINT, job_id BIGINT, received_at TIMESTAMP, value STRING"))
    assert {(r.pattern, r.lines, r.jobs, r.first_line_id) for r in got.collect()} == {
        ("ERROR <*> <*> lost", 2, 2, 1), ("", 1, 1, 3)
    }
