"""Property checks: tokenising against a plain statement of Java's split, split stability."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import data_dir
from textsift.functions import tokenize
from textsift.plans.corpus import split_train_test
from textsift.sources.tables import read_jobs, read_table


def java_split_on_space(s):
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=["a", "b", " ", "\t", "é", "\r", "😀"], max_size=12), min_size=1, max_size=60))
def test_tokenize_matches_java_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i INT, v STRING")
    got = {r.i: r.t for r in df.select("i", tokenize("v").alias("t")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == java_split_on_space(t)
        assert " ".join(got[i]) == t.rstrip(" ")


def test_split_is_independent_of_partitioning(spark):
    lines = read_table(spark, data_dir("odd"), "labelled_lines")
    a = {r.line_id: r.side for r in split_train_test(lines).collect()}
    b = {r.line_id: r.side for r in split_train_test(lines.repartition(7, "source_file")).collect()}
    assert a == b
    by_value = {}
    for r in lines.join(split_train_test(lines), "line_id").collect():
        by_value.setdefault(r.value, set()).add(r.side)
    assert all(len(s) == 1 for s in by_value.values())
    share = sum(1 for s in a.values() if s == "test") / len(a)
    assert 0.05 < share < 0.15


def test_read_jobs_from_a_table_folder(spark, tmp_path):
    runs = read_table(spark, data_dir("odd"), "job_runs")
    path = str(tmp_path / "jobs")
    runs.write.parquet(path)
    got = read_jobs(spark, path)
    assert got.columns == ["id", "name", "status"]
    assert got.count() == runs.count()
    assert got.where(F.col("id") == "42").count() == 1


LEXICON = ["数据", "数据库", "连接", "失败", "库连", "据库连接失"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=['a', ',', '"', "\\", " ", "\n", "\r", "\t", "é"], min_size=1, max_size=10), min_size=1, max_size=40))
def test_csv_round_trip_of_random_messages(spark, tmp_path_factory, messages):
    from collections import Counter

    from textsift.sinks.tables import read_csv, write_csv

    path = str(tmp_path_factory.mktemp("csv") / "out")
    write_csv(spark.createDataFrame([(m,) for m in messages], "message STRING"), path)
    back = [r.message for r in read_csv(spark, path, "message STRING").collect()]
    assert Counter(back) == Counter(messages)


def parse_reference(line):
    """Plain statement of the labelled-line rules: None when malformed."""
    if "\t" not in line.rstrip("\t"):
        return None
    label, rest = line.split("\t", 1)
    return label, java_split_on_space(rest.split("\t", 1)[0])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=["h", "\t", " ", "x", '"', "\r", "\n"], max_size=10), min_size=1, max_size=60))
def test_labelled_parsing_matches_reference(spark, lines):
    from textsift.operators.parsing import malformed_lines, parse_labelled_lines

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id BIGINT, value STRING")
    got = {r.line_id: (r.label, list(r.message)) for r in parse_labelled_lines(df, "drop").collect()}
    bad = {r.line_id for r in malformed_lines(df).collect()}
    for i, v in enumerate(lines):
        want = parse_reference(v)
        if want is None:
            assert i in bad and i not in got
        else:
            assert got[i] == want and i not in bad
