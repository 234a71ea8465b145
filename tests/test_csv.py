from collections import Counter

import pytest
from textsift.sinks.tables import read_csv, write_csv


def test_csv_round_trip_of_awkward_messages(spark, tmp_path):
    # made-up messages that exercise quoting, escapes, blanks and line breaks
    msgs = ["ok", 'x, "y", z', "trailing space ", " lead", "tab\there", "cr\rhere", "nl\nhere",
            'only"quote', "back\\slash", "émoji 😀", "a,b"]
    df = spark.createDataFrame([(m,) for m in msgs], "message STRING")
    path = str(tmp_path / "out")
    write_csv(df, path)
    back = [r.message for r in read_csv(spark, path, "message STRING").collect()]
    assert Counter(back) == Counter(msgs)
    raw = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert raw.startswith("ok\n") or "\nok\n" in raw or raw.count("ok") >= 1
    assert '"x, \\"y\\", z"' in raw


def test_csv_header_first_line(spark, tmp_path):
    df = spark.createDataFrame([("a",)], "message STRING")
    path = str(tmp_path / "h")
    write_csv(df, path, header=True, single_file=True)
    text = "".join(p.read_text() for p in (tmp_path / "h").glob("part-*"))
    assert text.splitlines()[0] == "message"
