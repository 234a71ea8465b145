"""Unit cases for the column functions and word-list operators."""

import pytest
from pyspark.sql import functions as F

from textsift.functions import (
    alert_line,
    is_well_formed,
    label_of,
    md5_bucket,
    message_of,
    stand_in_flag,
    to_full_width,
    to_half_width,
    tokenize,
)
from textsift.operators.parsing import parse_labelled_lines


def _one(spark, expr, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("a b", ["a", "b"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a b  ", ["a", "b"]),
        ("", [""]),
        (" ", []),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("a\tb \t", ["a\tb", "\t"]),
        ("x\r", ["x\r"]),
        (None, None),
    ],
)
def test_tokenize_follows_java_split(spark, text, tokens):
    assert _one(spark, tokenize, text) == tokens


def test_alert_line_rendering(spark):
    assert _one(spark, lambda c: alert_line(tokenize(c)), "ERROR disk  full ") == "[ERROR, disk, , full]"
    assert _one(spark, lambda c: alert_line(tokenize(c)), "disk is full") == "[disk, is, full]"


@pytest.mark.parametrize(
    "line,ok,label,message",
    [
        ("ham\tdisk ok", True, "ham", "disk ok"),
        ("spam\tdisk full\textra", True, "spam", "disk full"),
        ('ham\t"open quote', True, "ham", '"open quote'),
        ("ham\t\textra", True, "ham", ""),
        ("\tno label", True, "", "no label"),
        ("a\tb\tc", True, "a", "b"),
        ("ham\t\n", True, "ham", "\n"),
        ("ham", False, None, None),
        ("ham\t", False, None, None),
        ("ham\t\t", False, None, None),
        ("ham disk", False, None, None),
        ("", False, None, None),
    ],
)
def test_labelled_line_parsing(spark, line, ok, label, message):
    row = (
        spark.createDataFrame([(line,)], "value string")
        .select(is_well_formed("value").alias("ok"), label_of("value").alias("l"), message_of("value").alias("m"))
        .first()
    )
    assert row.ok == ok
    if ok:
        assert (row.l, row.m) == (label, message)


def test_fail_mode_fails_and_drop_mode_drops(spark):
    df = spark.createDataFrame([(1, "ham\tok"), (2, "broken")], "line_id bigint, value string")
    assert [r.line_id for r in parse_labelled_lines(df, "drop").collect()] == [1]
    with pytest.raises(Exception):
        parse_labelled_lines(df, "fail").select("line_id").collect()
    with pytest.raises(ValueError):
        parse_labelled_lines(df, "skip")


def test_width_conversion(spark):
    assert _one(spark, to_half_width, "ＣＰＵ　９９％") == "CPU 99%"
    assert _one(spark, to_half_width, "！～") == "!~"
    unchanged = "＀｟。￥ｱ😀"
    assert _one(spark, to_half_width, unchanged) == unchanged
    assert _one(spark, to_full_width, "a 1") == "ａ　１"
    assert _one(spark, to_full_width, "\t\x7fé") == "\t\x7fé"
    assert _one(spark, to_half_width, None) is None


def test_width_round_trip_on_ascii(spark):
    text = "".join(chr(c) for c in range(0x20, 0x7F)) + "\tend"
    assert _one(spark, lambda c: to_half_width(to_full_width(c)), text) == text


def test_md5_bucket_is_stable(spark):
    import hashlib

    for key in ["ham\thello", "", "ünï"]:
        want = int(hashlib.md5(("1234:" + key).encode()).hexdigest()[:8], 16) % 100
        assert _one(spark, lambda c: md5_bucket(c, 100), key) == want


def test_stand_in_flag(spark):
    cases = {"ERROR disk": True, "FATAL": True, "error disk": False, " ERROR": False, "": False, None: False}
    for text, want in cases.items():
        assert _one(spark, stand_in_flag, text) is want
