"""Carrying out queued job requests: training, scoring or rejecting each one, once.

Finished requests are kept in a ledger. A run that was stopped is started
again with the same ledger and run time: requests in the ledger are not
repeated, and what a stopped step had already written is not written twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import is_well_formed, join_tokens
from textsift.operators.classifier import ClassifierConfig, load_model, save_model
from textsift.plans.alerts import ALERT_COLUMNS, FIXED_RUN_TIME, render_alerts, run_time_literal
from textsift.plans.corpus import metrics_table
from textsift.plans.jobs import dispatch_job_requests
from textsift.plans.scoring import FLAGGED_LABEL, flagged_lines, service_alert_table
from textsift.plans.training import ensure_published_model, train_and_evaluate
from textsift.session import fresh_folder, path_exists
from textsift.sinks.tables import append_rows, has_rows, read_rows, write_csv
from textsift.sources.tables import distinct_lines, read_table

LEDGER_SCHEMA = "job_id BIGINT, action STRING, reason STRING, lines BIGINT, accuracy DOUBLE, flagged BIGINT"


def _finished(spark: SparkSession, ledger: str) -> DataFrame:
    if not path_exists(spark, ledger):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def _train(requests: DataFrame, labelled_lines: DataFrame, model_path: str, ledger: str, metrics_target, versions_root, run_time, config) -> None:
    """Fit once for all training requests, as data, settings and seed are the same, and record each of them."""
    spark = requests.sparkSession
    model, n, hits = train_and_evaluate(labelled_lines, config)
    save_model(model, model_path)
    accuracy = F.lit(hits / n if n else None).cast("double")
    if versions_root is not None:
        at = (run_time - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
        for r in requests.select("job_id").toLocalIterator():
            model.write().overwrite().save(f"{versions_root.rstrip('/')}/model_{at}_{r.job_id}")
    if metrics_target is not None:
        rows = requests.select(F.col("job_id").alias("model_id"), accuracy.alias("accuracy"), F.lit("0").alias("status"))
        if has_rows(spark, metrics_target):
            rows = rows.join(read_rows(spark, metrics_target).select("model_id"), "model_id", "left_anti")
        append_rows(rows, metrics_target)
    lines = labelled_lines.where(is_well_formed("value")).count()
    done = requests.select("job_id", "action", "reason", F.lit(lines).alias("lines"), accuracy.alias("accuracy"))
    append_rows(done.withColumn("flagged", F.lit(None).cast("bigint")), ledger)


def _export(spark, written: DataFrame, requests: DataFrame, export_root: str, registry) -> None:
    """One CSV file of flagged messages per scored job, registered once."""
    for r in requests.select("job_id").toLocalIterator():
        path = f"{export_root.rstrip('/')}/test{r.job_id}.csv"
        if not path_exists(spark, path):
            own = written.where(F.col("job_id") == r.job_id)
            write_csv(own.select(join_tokens("tokens", ", ").alias("message")), path, single_file=True)
        row = spark.createDataFrame([(r.job_id, path)], "job_id BIGINT, output_path STRING")
        if registry is not None and has_rows(spark, registry):
            row = row.join(read_rows(spark, registry), ["job_id", "output_path"], "left_anti")
        if registry is not None:
            append_rows(row, registry)


def _score(requests: DataFrame, log_lines: DataFrame, model_path: str, ledger: str, run_folder: str, alert_table, run_time, flagged_label, export_root, registry) -> None:
    """Score the lines of all scoring requests in one pass and append their alerts."""
    spark = requests.sparkSession
    mine = log_lines.join(requests.select("job_id"), "job_id", "left_semi")
    flagged_lines(mine, model_path, flagged_label).write.mode("errorifexists").parquet(run_folder)
    written = spark.read.parquet(run_folder)
    if alert_table is not None:
        rows = render_alerts(written, run_time).select("job_id", "job_log_line")
        if has_rows(spark, alert_table):  # a run that stopped after this append left its rows there
            before = read_rows(spark, alert_table).where(F.col("time_stamp") == run_time_literal(run_time))
            rows = rows.exceptAll(before.select("job_id", "job_log_line"))
        rows = rows.withColumn("time_stamp", run_time_literal(run_time)).withColumn("feedback_status", F.lit(0))
        append_rows(rows, alert_table, ALERT_COLUMNS)
    if export_root is not None:
        _export(spark, written, requests, export_root, registry)
    lines = distinct_lines(mine).groupBy("job_id").agg(F.count("*").alias("lines"))
    flagged = written.groupBy("job_id").agg(F.count("*").alias("flagged"))
    done = requests.join(lines, "job_id", "left").join(flagged, "job_id", "left").na.fill(0, ["lines", "flagged"])
    append_rows(done.select("job_id", "action", "reason", "lines", F.lit(None).cast("double").alias("accuracy"), "flagged"), ledger)


def run_requests(
    job_runs: DataFrame,
    labelled_lines: DataFrame,
    log_lines: DataFrame,
    model_path: str,
    run_time: dt.datetime,
    ledger: str,
    alert_table=None,
    metrics_target=None,
    config: ClassifierConfig = ClassifierConfig(),
    flagged_label: str = FLAGGED_LABEL,
    versions_root: str | None = None,
    export_root: str | None = None,
    registry=None,
) -> DataFrame:
    """Carry out every request whose status is 'queued' and report what each did.

    Training requests go first; scoring requests use the model published by
    then. Returns ``job_id, action, reason, lines, accuracy, flagged`` per
    queued request. ``alert_table``, ``metrics_target`` and ``registry`` may be
    Parquet folders, catalog or database tables. On request models are also
    saved per request under ``versions_root``, and flagged messages exported
    as one CSV file per job under ``export_root``.
    """
    spark = job_runs.sparkSession
    queued = dispatch_job_requests(job_runs.where("status = 'queued'")).drop("mode")
    pending = queued.join(_finished(spark, ledger).select("job_id"), "job_id", "left_anti")
    todo = {r.action for r in pending.select("action").distinct().collect()}
    of = lambda action: pending.where(F.col("action") == action)
    if "train" in todo:
        _train(of("train"), labelled_lines, model_path, ledger, metrics_target, versions_root, run_time, config)
    if "run" in todo:
        folder = fresh_folder(spark, "scoring_runs")
        _score(of("run"), log_lines, model_path, ledger, folder, alert_table, run_time, flagged_label, export_root, registry)
    if "rejected" in todo:
        nothing = [F.lit(None).cast(t).alias(c) for c, t in (("lines", "bigint"), ("accuracy", "double"), ("flagged", "bigint"))]
        append_rows(of("rejected").select("*", *nothing), ledger)
    return _finished(spark, ledger).join(queued.select("job_id"), "job_id", "left_semi")


def run_run_queued_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each queued request did, with alerts, metrics and exports written; reads its tables from ``data_dir``."""
    job_runs = read_table(spark, data_dir, "job_runs")
    model = fresh_folder(spark, "models")
    if dispatch_job_requests(job_runs.where("status = 'queued'")).where("action = 'train'").isEmpty():
        save_model(load_model(ensure_published_model(spark, data_dir)), model)
    return run_requests(
        job_runs,
        read_table(spark, data_dir, "labelled_lines"),
        read_table(spark, data_dir, "log_lines"),
        model,
        FIXED_RUN_TIME,
        fresh_folder(spark, "ledgers"),
        service_alert_table(spark),
        metrics_table(spark),
    )
