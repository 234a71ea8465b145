"""Training, evaluating and publishing the message classifier, and its feature steps.

The training corpus is the well-formed labelled lines; malformed ones are
quarantined. The held-out side is chosen by a hash of the raw line
(bucket 90..99 of 100), so a retrain sees the same split and repeated lines
never straddle it.
"""

from __future__ import annotations

import hashlib

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import held_out
from textsift.operators.classifier import (
    SMALL_PROFILE,
    ClassifierConfig,
    accuracy_of,
    fit_classifier,
    fit_label_index,
    fit_network,
    fit_skip_gram,
    load_model,
    predict,
    is_published,
    save_model,
    width_stage,
)
from textsift.operators.parsing import labelled_corpus, malformed_lines
from textsift.operators.vectors import embed
from textsift.plans.corpus import metrics_table, test_side
from textsift.session import fresh_folder, workspace_folder
from textsift.sinks.tables import append_rows
from textsift.sources.tables import read_table

METRIC_SCHEMA = "model_id BIGINT, accuracy DOUBLE, status STRING"

# Model id the registered jobs record their metric rows under.
DEFAULT_MODEL_ID = 1


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_lines")


def metric_row(spark: SparkSession, model_id: int, accuracy: float | None) -> DataFrame:
    """One row of the model-metric table."""
    return spark.createDataFrame([(int(model_id), accuracy, "0")], METRIC_SCHEMA)


def train_and_evaluate(labelled_lines: DataFrame, config: ClassifierConfig, seed: int = 1234, half_width: bool = False):
    """Fit on the training side; return ``(model, held_out_rows, correct)``.

    With ``half_width`` the model's first stage turns full-width characters of
    every message into half-width ones, in training and in scoring.
    """
    first = PipelineModel(stages=[width_stage()] if half_width else [])
    corpus = first.transform(labelled_corpus(labelled_lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_classifier(corpus, config, train_filter=~held_out("value", seed))
        n, hits = accuracy_of(predict(model, test_side(corpus, seed)))
    finally:
        corpus.unpersist()
    return PipelineModel(stages=first.stages + model.stages), n, hits


def train_and_publish_model(
    labelled_lines: DataFrame,
    model_id: int,
    model_path: str,
    metrics_target=None,
    quarantine_path: str | None = None,
    config: ClassifierConfig = ClassifierConfig(),
    half_width: bool = False,
) -> DataFrame:
    """Train, publish to ``model_path`` (replacing an earlier model) and record accuracy.

    Returns the metric row ``model_id, accuracy, status``; malformed lines
    are written to ``quarantine_path`` when given. With ``half_width`` full-
    and half-width spellings of a line are the same to the model.
    """
    spark = labelled_lines.sparkSession
    if quarantine_path:
        malformed_lines(labelled_lines).write.mode("errorifexists").parquet(quarantine_path)
    model, n, hits = train_and_evaluate(labelled_lines, config, half_width=half_width)
    save_model(model, model_path)
    row = metric_row(spark, model_id, hits / n if n else None)
    if metrics_target is not None:
        append_rows(row, metrics_target)
    return row


def published_model_path(spark: SparkSession, data_dir: str, config: ClassifierConfig = ClassifierConfig()) -> str:
    """Where the registered jobs publish the model fitted on ``data_dir``'s corpus with ``config``."""
    tag = hashlib.sha1(f"{data_dir.rstrip('/')}|{config!r}".encode("utf-8")).hexdigest()[:12]
    return workspace_folder(spark, f"models/published-{tag}")


def ensure_published_model(spark: SparkSession, data_dir: str) -> str:
    """The published model for ``data_dir``, training and publishing it when absent."""
    path = published_model_path(spark, data_dir)
    if not is_published(spark, path):
        run_train_and_publish_model(spark, data_dir)
    return path


def run_train_and_publish_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, publish and evaluate the classifier; one metric row (model_id, accuracy, status).

    Reads its tables from ``data_dir``.
    """
    return train_and_publish_model(
        _labelled(spark, data_dir),
        DEFAULT_MODEL_ID,
        published_model_path(spark, data_dir),
        metrics_table(spark),
        fresh_folder(spark, "quarantine"),
    )


def publish_versioned_model(
    labelled_lines: DataFrame,
    model_root: str,
    model_id: int,
    trained_at_ms: int,
    metrics_target=None,
    config: ClassifierConfig = ClassifierConfig(),
    quarantine_path: str | None = None,
    half_width: bool = False,
) -> DataFrame:
    """Train as usual and save under ``<root>/model_<time ms>_<id>``; other paths are untouched.

    Malformed lines are written to ``quarantine_path`` when given.
    """
    spark = labelled_lines.sparkSession
    if quarantine_path:
        malformed_lines(labelled_lines).write.mode("errorifexists").parquet(quarantine_path)
    path = f"{model_root.rstrip('/')}/model_{int(trained_at_ms)}_{int(model_id)}"
    model, n, hits = train_and_evaluate(labelled_lines, config, half_width=half_width)
    model.write().save(path)
    accuracy = hits / n if n else None
    if metrics_target is not None:
        append_rows(metric_row(spark, model_id, accuracy), metrics_target)
    return spark.createDataFrame(
        [(int(model_id), path, accuracy, "0")], "model_id BIGINT, model_path STRING, accuracy DOUBLE, status STRING"
    )


# Training time the registered job names its versioned model with.
FIXED_TRAINED_AT_MS = 1777680000000


def run_publish_versioned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save under `model_<ms>_<id>` so older models stay loadable; reads its tables from ``data_dir``."""
    return publish_versioned_model(
        _labelled(spark, data_dir), fresh_folder(spark, "models"), DEFAULT_MODEL_ID, FIXED_TRAINED_AT_MS,
        metrics_table(spark), quarantine_path=fresh_folder(spark, "quarantine"),
    )


def evaluate_saved_model(labelled_lines: DataFrame, model_path: str, model_id: int, metrics_target=None) -> DataFrame:
    """``model_id, held_out, correct, accuracy, status`` for a published model.

    A label the model never saw can never be predicted, so it counts as wrong.
    """
    spark = labelled_lines.sparkSession
    test = test_side(labelled_corpus(labelled_lines))
    n, hits = accuracy_of(predict(load_model(model_path), test))
    accuracy = hits / n if n else None
    if metrics_target is not None:
        append_rows(metric_row(spark, model_id, accuracy), metrics_target)
    return spark.createDataFrame(
        [(int(model_id), n, hits, accuracy, "0")],
        "model_id BIGINT, held_out BIGINT, correct BIGINT, accuracy DOUBLE, status STRING",
    )


def run_evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines, correct predictions and accuracy of a published model.

    Reads its tables from ``data_dir``.
    """
    path = ensure_published_model(spark, data_dir)
    return evaluate_saved_model(_labelled(spark, data_dir), path, DEFAULT_MODEL_ID, metrics_table(spark))


def confusion_counts(labelled_lines: DataFrame, config: ClassifierConfig = ClassifierConfig()) -> DataFrame:
    """``label, predicted_label, lines`` on the held-out side for a freshly trained classifier."""
    corpus = labelled_corpus(labelled_lines)
    model = fit_classifier(corpus, config, train_filter=~held_out("value"))
    scored = predict(model, test_side(corpus))
    return scored.groupBy("label", F.col("predictedLabel").alias("predicted_label")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def run_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out lines by true and predicted label; reads its tables from ``data_dir``."""
    return confusion_counts(_labelled(spark, data_dir), SMALL_PROFILE)


def model_roundtrip_differences(
    labelled_lines: DataFrame, log_lines: DataFrame, model_path: str, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Lines whose predicted label differs between the fitted and the reloaded model.

    The model is saved to ``model_path`` (which must be new) and read back
    through a new session before scoring every distinct log line with both.
    """
    from textsift.operators.parsing import scoring_messages

    model, _, _ = train_and_evaluate(labelled_lines, config)
    model.write().save(model_path)
    reloaded = PipelineModel.read().session(labelled_lines.sparkSession.newSession()).load(model_path)
    lines = scoring_messages(log_lines).select("line_id", "message")
    fitted = predict(model, lines).select("line_id", F.col("predictedLabel").alias("fitted_label"))
    again = predict(reloaded, lines).select("line_id", F.col("predictedLabel").alias("reloaded_label"))
    both = fitted.join(again, "line_id")
    return both.where(~F.col("fitted_label").eqNullSafe(F.col("reloaded_label")))


def run_model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose prediction changes after save and reload (should be none).

    Reads its tables from ``data_dir``.
    """
    return model_roundtrip_differences(
        _labelled(spark, data_dir), read_table(spark, data_dir, "log_lines"), fresh_folder(spark, "models")
    )


# --- feature steps on their own ------------------------------------------------------


def word_vectors_of(labelled_lines: DataFrame, config: ClassifierConfig = ClassifierConfig()) -> DataFrame:
    """``word, vector``: Word2Vec fitted on the training messages, one row per vocabulary word."""
    corpus = labelled_corpus(labelled_lines)
    model = fit_skip_gram(corpus.where(~held_out("value")), config)
    return model.getVectors().select("word", vector_to_array("vector").alias("vector"))


def run_fit_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned 200-dimensional vector of every vocabulary word; reads its tables from ``data_dir``."""
    # several partitions add up their changes in any order, which alters the last digits
    config = ClassifierConfig(word2vec_iterations=1, word2vec_partitions=1)
    return word_vectors_of(_labelled(spark, data_dir), config)


def train_mlp_on_word_vectors(
    labelled_lines: DataFrame, word_vectors: DataFrame, config: ClassifierConfig = ClassifierConfig()
) -> DataFrame:
    """Fit the perceptron on mean word vectors of the training side; score the held-out side.

    Returns ``line_id, label, prediction`` per held-out line.
    """
    corpus = labelled_corpus(labelled_lines).persist(StorageLevel.MEMORY_AND_DISK)
    labels = fit_label_index(corpus)
    features = embed(corpus.select("line_id", "message"), "message", word_vectors)
    rows = corpus.join(features, "line_id").select(
        "line_id", "value", "label", "message", array_to_vector("features").alias("features")
    )
    rows = labels.transform(rows).persist(StorageLevel.MEMORY_AND_DISK)
    first = rows.select("features").first()
    dim = len(first.features) if first else 0
    try:
        mlp = fit_network(rows.where(~held_out("value")), dim, len(labels.labels), config)
    finally:
        rows.unpersist()
        corpus.unpersist()
    return mlp.transform(rows.where(held_out("value"))).select("line_id", "label", "prediction")


def run_train_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of a perceptron fitted on given word vectors; reads its tables from ``data_dir``."""
    return train_mlp_on_word_vectors(_labelled(spark, data_dir), read_table(spark, data_dir, "word_vectors"))
