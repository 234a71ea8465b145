"""Streaming jobs run over a folder of tables: each reads its table as a file
stream, drains what is there now and returns the final output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textsift.plans.scoring import service_alert_table
from textsift.plans.training import ensure_published_model
from textsift.session import fresh_folder
from textsift.sources.tables import CN_TEXTS_SCHEMA, LOG_LINES_SCHEMA, read_table, stream_table
from textsift.streaming import jobs


def _folders(spark: SparkSession, name: str) -> tuple[str, str]:
    base = fresh_folder(spark, f"streams/{name}")
    return f"{base}/out", f"{base}/checkpoint"


def _log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "log_lines", LOG_LINES_SCHEMA)


def run_stream_dedup_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line once, as it arrives; reads its tables from ``data_dir``."""
    out, cp = _folders(spark, "dedup")
    jobs.drain(jobs.start_dedup_log_lines(_log_stream(spark, data_dir), out, cp))
    return spark.read.parquet(out)


def run_stream_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running token counts; reads its tables from ``data_dir``."""
    out, cp = _folders(spark, "token_counts")
    jobs.drain(jobs.start_token_counts(_log_stream(spark, data_dir), out, cp))
    return jobs.read_token_counts(spark, out)


def run_stream_flagged_counts_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged counts per job and ten-minute window, late lines included; reads its tables from ``data_dir``."""
    out, cp = _folders(spark, "flagged_counts")
    jobs.drain(jobs.start_flagged_counts_by_window(_log_stream(spark, data_dir), out, cp))
    return jobs.read_flagged_counts(spark, out)


def run_stream_windowed_counts_with_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same counts with a one-hour watermark, state bounded; reads its tables from ``data_dir``."""
    out, cp = _folders(spark, "windowed_counts")
    jobs.drain(jobs.start_windowed_counts_with_watermark(_log_stream(spark, data_dir), out, cp))
    return spark.read.parquet(out)


def run_stream_score_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts from scoring lines as they arrive; reads its tables from ``data_dir``."""
    model = ensure_published_model(spark, data_dir)
    out, cp = _folders(spark, "alerts")
    jobs.drain(jobs.start_score_log_lines(_log_stream(spark, data_dir), model, out, cp, service_alert_table(spark)))
    return spark.read.parquet(out).select("line_id", "job_id", "job_log_line", "feedback_status")


def run_stream_segment_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segmented lines as they arrive; reads its tables from ``data_dir``."""
    out, cp = _folders(spark, "segmented")
    source = stream_table(spark, data_dir, "cn_texts", CN_TEXTS_SCHEMA)
    lexicon = read_table(spark, data_dir, "lexicon")
    stop_words = read_table(spark, data_dir, "stop_words")
    jobs.drain(jobs.start_segment_corpus(source, lexicon, stop_words, out, cp))
    return spark.read.parquet(out).select("line_id", "text")
