"""Readers for the service's tables and text files.

Tables are Parquet; readers return lazy DataFrames so that Catalyst can push
filters and column selections into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from textsift.functions import is_well_formed, label_of, message_of, tokenize
from textsift.session import is_folder, table_path

LOG_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("job_id", T.LongType()),
        T.StructField("host", T.StringType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

CN_TEXTS_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream: every new Parquet file is new input.

    A table stored as one file is picked out of its folder by name, so new
    files dropped next to it are not mistaken for its rows.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def distinct_lines(log_lines: DataFrame) -> DataFrame:
    """One row per ``line_id``: re-sent copies of a line are identical, so any copy will do.

    This is one hash shuffle on ``line_id``, with map-side de-duplication;
    ids are spread evenly, so no task receives a hot key.
    """
    return log_lines.dropDuplicates(["line_id"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of text files: ``value STRING``."""
    return spark.read.text(path)


def parse_labelled(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``well_formed``, ``label`` and ``message`` (token array) to labelled lines.

    The format is ``label TAB message``; quotes are ordinary characters and
    fields after the second are ignored. ``label`` and ``message`` are null
    on malformed lines.
    """
    ok = is_well_formed(value_col)
    return (
        lines.withColumn("well_formed", ok)
        .withColumn("label", F.when(ok, label_of(value_col)))
        .withColumn("message", F.when(ok, tokenize(message_of(value_col))))
    )


def read_labelled_file(spark: SparkSession, path: str, on_malformed: str = "fail") -> DataFrame:
    """Read ``label TAB message`` text files into ``label, message`` rows."""
    from textsift.operators.parsing import parse_labelled_lines

    return parse_labelled_lines(read_lines(spark, path), on_malformed=on_malformed, key_col=None)


def read_unlabelled_file(spark: SparkSession, path: str, placeholder: str | None = None) -> DataFrame:
    """Read text files where every whole line is a message to score."""
    lines = read_lines(spark, path)
    label = F.lit(placeholder).cast("string")
    return lines.select(label.alias("label"), tokenize("value").alias("message"))


def read_words(spark: SparkSession, path: str) -> DataFrame:
    """A word list (one word per line) as a de-duplicated ``word`` column, compared exactly."""
    return read_lines(spark, path).select(F.col("value").alias("word")).distinct()


def read_jobs(spark: SparkSession, source) -> DataFrame:
    """``id, name, status`` of every job in a job table, all as text.

    ``source`` is a folder of Parquet rows or a ``JdbcTable``; only the
    three columns are read (the JDBC reader prunes the query to them).
    """
    from textsift.sinks.tables import read_rows

    table = read_rows(spark, source)
    id_col = "id" if "id" in table.columns else "job_id"
    return table.select(
        F.col(id_col).cast("string").alias("id"),
        F.col("name").cast("string").alias("name"),
        F.col("status").cast("string").alias("status"),
    )
