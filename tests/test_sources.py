"""Text-file sources: labelled and unlabelled lines, word lists."""

import pytest

from textsift.sources.tables import read_labelled_file, read_lines, read_unlabelled_file, read_words


def _write(tmp_path, name, lines):
    path = tmp_path / name
    # made-up lines for the test, one per line, written without a trailing newline issue
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_labelled_file(spark, tmp_path):
    path = _write(tmp_path, "train.tsv", ["ham\tdisk ok", "spam\tdisk full\textra", '\tno label', 'ham\t"open'])
    got = sorted((r.label, list(r.message)) for r in read_labelled_file(spark, path).collect())
    assert got == [("", ["no", "label"]), ("ham", ['"open']), ("ham", ["disk", "ok"]), ("spam", ["disk", "full"])]


def test_labelled_file_fails_on_malformed_by_default(spark, tmp_path):
    path = _write(tmp_path, "bad.tsv", ["ham\tok", "no tab here"])
    with pytest.raises(Exception):
        read_labelled_file(spark, path).collect()
    assert read_labelled_file(spark, path, on_malformed="drop").count() == 1


def test_unlabelled_file(spark, tmp_path):
    path = _write(tmp_path, "run.log", ["disk  full ", "a\tb c"])
    rows = read_unlabelled_file(spark, path).collect()
    assert sorted(list(r.message) for r in rows) == [["a\tb", "c"], ["disk", "", "full"]]
    assert all(r.label is None for r in rows)
    assert {r.label for r in read_unlabelled_file(spark, path, placeholder="ham").collect()} == {"ham"}


def test_word_list(spark, tmp_path):
    path = _write(tmp_path, "stop.txt", ["the", "The", " the", "the", "", "的"])
    assert sorted(r.word for r in read_words(spark, path).collect()) == sorted(["the", "The", " the", "", "的"])
    assert read_lines(spark, path).count() == 6


def test_append_to_a_catalog_table(spark):
    from textsift.sinks.tables import CatalogTable, append_rows, read_rows

    target = CatalogTable("metric_rows_test")
    row = spark.createDataFrame([(1, 0.5, "0")], "model_id BIGINT, accuracy DOUBLE, status STRING")
    append_rows(row, target)
    append_rows(row, target)
    assert read_rows(spark, target).count() == 2
    spark.sql("DROP TABLE metric_rows_test")
