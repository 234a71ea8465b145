"""Laws the jobs promise, checked on the table copy with odd rows."""

from pyspark.sql import functions as F

from conftest import data_dir
from textsift.functions import to_full_width, to_half_width
from textsift.plans import corpus, logs
from textsift.sources.tables import read_table


def test_quarantine_and_parse_split_the_corpus(spark):
    d = data_dir("odd")
    bad = {r.line_id for r in corpus.run_quarantine_malformed_lines(spark, d).collect()}
    good = {r.line_id for r in corpus.run_parse_labelled_lines(spark, d).collect()}
    every = {r.line_id for r in read_table(spark, d, "labelled_lines").collect()}
    assert not bad & good and bad | good == every


def test_half_width_keeps_length_and_is_idempotent(spark):
    d = data_dir("odd")
    cn = read_table(spark, d, "cn_texts")
    rows = cn.select(
        F.char_length("value").alias("n"),
        F.char_length(to_half_width("value")).alias("m"),
        (to_half_width(to_half_width("value")) == to_half_width("value")).alias("same"),
    ).collect()
    assert all(r.n == r.m for r in rows)
    assert all(r.same in (True, None) for r in rows)


def test_full_width_round_trip(spark):
    d = data_dir("odd")
    rows = logs.run_to_full_width(spark, d).join(read_table(spark, d, "log_lines").dropDuplicates(["line_id"]), "line_id")
    plain = rows.where(~F.col("value").rlike("[　！-～]"))
    bad = plain.where(to_half_width("text") != F.col("value")).count()
    assert bad == 0
    assert plain.where(F.char_length("text") != F.char_length("value")).count() == 0


def test_token_occurrences_add_up(spark):
    d = data_dir("odd")
    total = logs.run_token_frequencies(spark, d).agg(F.sum("occurrences")).first()[0]
    tokens = logs.run_tokenize_lines(spark, d).agg(F.sum(F.size(F.coalesce("tokens", F.array())))).first()[0]
    assert total == tokens


def test_histogram_adds_up_to_the_corpus(spark):
    d = data_dir("odd")
    hist = corpus.run_message_length_histogram(spark, d).agg(F.sum("lines")).first()[0]
    assert hist == corpus.run_parse_labelled_lines(spark, d).count()
