"""Structured Streaming jobs over arriving log lines and text lines.

Every job keeps its progress and state in a checkpoint folder, so a stopped
job restarts where it left off: file sinks and per-batch folders written by
``foreachBatch`` are idempotent per batch id, which makes output
exactly-once across restarts. Re-sent log lines are dropped by a stateful
de-duplication on ``line_id``.

Each ``start_*`` function takes a streaming DataFrame and returns the
running ``StreamingQuery``; ``drain`` runs any of them until the input that
is available now has been processed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from textsift.functions import alert_line, join_tokens, stand_in_flag, tokenize
from textsift.operators.classifier import load_model, predict
from textsift.plans.alerts import ALERT_COLUMNS
from textsift.sinks.tables import VersionedTable, append_part

FLAGGED_LABEL = "spam"


def _writer(df: DataFrame, checkpoint: str, mode: str, available_now: bool):
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    return w.trigger(availableNow=True) if available_now else w


def _batch_folders(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink writing each micro-batch to its own folder, replaced on replay."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest value of every key in a folder of per-batch updates."""
    updates = spark.read.parquet(path)
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return updates.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# --- de-duplication ----------------------------------------------------------------


def dedup_lines(source: DataFrame) -> DataFrame:
    """Pass the first copy of every ``line_id``; the seen ids are kept in the state store.

    Re-sent copies can arrive at any time later, so the seen set is not
    bounded by a watermark; a RocksDB state store keeps it on disk.
    """
    return source.dropDuplicates(["line_id"])


def start_dedup_log_lines(source: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return _writer(dedup_lines(source), checkpoint, "append", available_now).format("parquet").start(out_path)


# --- running token counts -------------------------------------------------------------


def token_counts(source: DataFrame) -> DataFrame:
    lines = dedup_lines(source)
    tokens = lines.select(F.explode(tokenize("value")).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def start_token_counts(source: DataFrame, out_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running counts; each batch writes only the tokens whose count changed."""
    w = _writer(token_counts(source), checkpoint, "update", available_now)
    return w.foreachBatch(_batch_folders(out_path)).start()


def read_token_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(spark, out_path, ["token"], ["occurrences"])


# --- windowed flagged counts ----------------------------------------------------------


def flagged_counts(lines: DataFrame, window: str = "10 minutes") -> DataFrame:
    dated = lines.where(F.col("emitted_at").isNotNull())
    return dated.groupBy(F.window("emitted_at", window).alias("w"), "job_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(stand_in_flag("value"), 1)).alias("flagged"),
    ).select("job_id", F.col("w.start").alias("window_start"), "lines", "flagged")


def start_flagged_counts_by_window(
    source: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Counts per job and ten-minute window that keep every late line (no watermark)."""
    w = _writer(flagged_counts(dedup_lines(source)), checkpoint, "update", available_now)
    return w.foreachBatch(_batch_folders(out_path)).start()


def read_flagged_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return latest_per_key(spark, out_path, ["job_id", "window_start"], ["lines", "flagged"])


def start_windowed_counts_with_watermark(
    source: DataFrame,
    out_path: str,
    checkpoint: str,
    lateness: str = "1 hour",
    available_now: bool = True,
) -> StreamingQuery:
    """Windowed counts whose state is bounded: lines later than the watermark are dropped.

    Re-sent copies are dropped within the same watermark, and a window is
    written once, when the watermark passes its end.
    """
    lines = source.withWatermark("emitted_at", lateness).dropDuplicatesWithinWatermark(["line_id"])
    counts = lines.groupBy(F.window("emitted_at", "10 minutes").alias("w"), "job_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(stand_in_flag("value"), 1)).alias("flagged"),
    ).select("job_id", F.col("w.start").alias("window_start"), "lines", "flagged")
    return _writer(counts, checkpoint, "append", available_now).format("parquet").start(out_path)


# --- scoring and segmentation ----------------------------------------------------------


def scored_alerts(source: DataFrame, model_path: str, flagged_label: str = FLAGGED_LABEL) -> DataFrame:
    lines = dedup_lines(source).select(
        "line_id", "job_id", tokenize(F.coalesce(F.col("value"), F.lit(""))).alias("tokens")
    )
    scored = predict(load_model(model_path), lines.withColumn("message", F.col("tokens")))
    return scored.where(F.col("predictedLabel") == flagged_label).select(
        "line_id",
        "job_id",
        alert_line("tokens").alias("job_log_line"),
        F.current_timestamp().alias("time_stamp"),
        F.lit(0).cast("int").alias("feedback_status"),
    )


def start_score_log_lines(
    source: DataFrame,
    model_path: str,
    run_folder: str,
    checkpoint: str,
    alert_table: VersionedTable | None = None,
    flagged_label: str = FLAGGED_LABEL,
    available_now: bool = True,
) -> StreamingQuery:
    """Score each new line once and append its alert to the alert table, exactly once.

    Every micro-batch first goes to its own folder under ``run_folder``, with
    the lines' ids, and from there to the table as a part named after the run
    and the batch. A replayed batch replaces its folder and adds no part.
    """
    run = hashlib.sha1(run_folder.encode()).hexdigest()[:16]

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{run_folder}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(folder)
        if alert_table is not None:
            rows = batch.sparkSession.read.schema(batch.schema).parquet(folder).select(*ALERT_COLUMNS)
            append_part(rows, alert_table, f"stream-{run}-{batch_id}")

    alerts = scored_alerts(source, model_path, flagged_label)
    return _writer(alerts, checkpoint, "append", available_now).foreachBatch(write).start()


def start_segment_corpus(
    source: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    out_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Segment arriving lines and write each once.

    Every micro-batch is segmented like a batch corpus and written to its own
    folder under ``out_path``, replaced if the batch is replayed. The layout
    does not depend on the word lists, so they may grow between restarts.
    """
    from textsift.plans.segmentation import segmented_corpus

    def write(batch: DataFrame, batch_id: int) -> None:
        words = segmented_corpus(batch, lexicon, stop_words)
        words.select("line_id", join_tokens("words", " ").alias("text")).write.mode("overwrite").parquet(
            f"{out_path}/batch_id={batch_id}"
        )

    return _writer(source, checkpoint, "append", available_now).foreachBatch(write).start()


def drain(query: StreamingQuery) -> None:
    """Wait for a query started with ``available_now`` to finish, re-raising its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
