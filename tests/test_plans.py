"""Plan shapes that keep the jobs scalable: where shuffles happen and what reaches the scan."""

import contextlib
import io
import re

from conftest import data_dir
from textsift.plans import alerts, features, logs
from textsift.sources.tables import read_table


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def shuffles(text: str) -> list[str]:
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)


def test_token_frequencies_shuffles_lines_once_then_partial_token_counts(spark):
    p = plan(logs.run_token_frequencies(spark, data_dir("sf0.01")))
    keys = shuffles(p)
    assert len(keys) == 2
    assert keys[0].startswith("token") and keys[1].startswith("line_id")
    assert "partial_sum" in p


def test_token_frequencies_keep_no_counts_per_line(spark):
    p = plan(logs.run_token_frequencies(spark, data_dir("sf0.01")))
    assert not re.search(r"keys=\[line_id#\d+L?, token", p)


def test_top_tokens_keep_k_per_task_before_the_job_shuffle(spark):
    p = plan(logs.run_top_tokens_per_job(spark, data_dir("sf0.01")))
    assert re.search(r"WindowGroupLimit .* Partial", p)
    assert re.search(r"WindowGroupLimit .* Final", p)


def test_embedding_sums_in_the_dedup_partitions(spark):
    p = plan(features.run_embed_messages(spark, data_dir("sf0.01")))
    assert len(shuffles(p)) == 1
    assert "BroadcastHashJoin" in p


def test_sample_filter_runs_before_the_shuffle(spark):
    p = plan(logs.run_sample_lines_per_job(spark, data_dir("sf0.01")))
    assert p.index("Exchange") < p.index("Filter")  # printed top-down: the filter sits below


def test_job_filter_reaches_the_scan(spark, tmp_path):
    lines = read_table(spark, data_dir("sf0.01"), "log_lines").where("job_id = 42")
    p = plan(lines.select("line_id", "value"))
    assert "PushedFilters: [IsNotNull(job_id), EqualTo(job_id,42)]" in p


def test_alert_collapse_aggregates_map_side(spark):
    p = plan(alerts.dedupe_alerts(read_table(spark, data_dir("sf0.01"), "job_alerts")))
    assert re.search(r"partial_min", p)
    assert len(shuffles(p)) == 1
