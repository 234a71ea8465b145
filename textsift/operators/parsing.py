"""Parsing raw lines into the message table the classifier trains and scores on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.functions import is_well_formed, label_of, message_of, tokenize
from textsift.sources.tables import distinct_lines

MALFORMED_MODES = ("fail", "drop")


def parse_labelled_lines(
    lines: DataFrame,
    on_malformed: str = "fail",
    key_col: str | None = "line_id",
    value_col: str = "value",
) -> DataFrame:
    """``label TAB message`` lines to ``[key,] label, message`` rows.

    A line is malformed when no tab is left once its trailing tabs are
    removed. ``on_malformed='fail'`` makes any job that reads the result fail
    on the first malformed line (the check is a filter, so column pruning
    cannot skip it); ``'drop'`` leaves such lines out. Repeated lines are
    kept; the label is not trimmed or case-folded.
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")
    ok = is_well_formed(value_col)
    if on_malformed == "drop":
        kept = lines.where(ok)
    else:
        where = F.lit("") if key_col is None else F.concat(F.lit(" at "), F.col(key_col).cast("string"))
        kept = lines.where(
            F.when(ok, F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("malformed labelled line"), where))
            )
        )
    cols = [] if key_col is None else [F.col(key_col)]
    return kept.select(
        *cols,
        label_of(value_col).alias("label"),
        tokenize(message_of(value_col)).alias("message"),
    )


def malformed_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The labelled lines that cannot be parsed, with every column unchanged."""
    return lines.where(~is_well_formed(value_col))


def labelled_corpus(labelled_lines: DataFrame) -> DataFrame:
    """Well-formed labelled lines with ``line_id, value, label, message``.

    ``value`` is kept because the hash split is computed on the raw line.
    """
    ok = is_well_formed("value")
    return labelled_lines.where(ok).select(
        "line_id",
        "value",
        label_of("value").alias("label"),
        tokenize(message_of("value")).alias("message"),
    )


def parse_unlabelled_lines(log_lines: DataFrame, placeholder: str | None = None) -> DataFrame:
    """Log lines to ``line_id, job_id, label, message``; the whole line is the message.

    Each ``line_id`` once. ``label`` is the placeholder (null when none is
    given): a fitted pipeline scores rows without a label, so none is needed.
    Tabs and line breaks are ordinary characters; a null line gives a null
    message.
    """
    return distinct_lines(log_lines).select(
        "line_id",
        "job_id",
        F.lit(placeholder).cast("string").alias("label"),
        tokenize("value").alias("message"),
    )


def scoring_messages(log_lines: DataFrame) -> DataFrame:
    """Distinct log lines with ``message`` tokens, a null line scored as ``''``."""
    return distinct_lines(log_lines).withColumn(
        "message", tokenize(F.coalesce(F.col("value"), F.lit("")))
    )
