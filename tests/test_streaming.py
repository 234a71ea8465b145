"""Streaming jobs: restart from the checkpoint mid-way, then compare with batch results."""

import glob
import os
import shutil
import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir, normalise
from textsift.functions import floor_time, stand_in_flag
from textsift.plans import logs
from textsift.sinks.tables import read_rows
from textsift.sources.tables import CN_TEXTS_SCHEMA, LOG_LINES_SCHEMA, distinct_lines, read_table
from textsift.streaming import jobs


def _chunks(df, n, order_col):
    """Split a table into n parts along a column, copies of a line landing where they fall."""
    ranked = df.withColumn("_part", F.ntile(n).over(Window.orderBy(order_col, "line_id")))
    return [ranked.where(F.col("_part") == i + 1).drop("_part") for i in range(n)]


def _drop_file(df, folder, tmp):
    """Write one DataFrame as a single new Parquet file inside ``folder``."""
    stage = os.path.join(tmp, uuid.uuid4().hex)
    df.coalesce(1).write.parquet(stage)
    part = glob.glob(os.path.join(stage, "part-*.parquet"))[0]
    os.makedirs(folder, exist_ok=True)
    shutil.copy(part, os.path.join(folder, f"{uuid.uuid4().hex}.parquet"))


def _run_in_two_goes(spark, tmp_path, table, schema, order_col, start, folder="odd"):
    d = data_dir(folder)
    parts = _chunks(read_table(spark, d, table), 3, order_col)
    src = str(tmp_path / "src")
    out = str(tmp_path / "out")
    cp = str(tmp_path / "cp")
    for p in parts[:2]:
        _drop_file(p, src, str(tmp_path))
    jobs.drain(start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), out, cp))
    _drop_file(parts[2], src, str(tmp_path))
    jobs.drain(start(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src), out, cp))
    return d, out


def test_dedup_passes_each_line_once(spark, tmp_path):
    d, out = _run_in_two_goes(spark, tmp_path, "log_lines", LOG_LINES_SCHEMA, "received_at", jobs.start_dedup_log_lines)
    got = spark.read.parquet(out)
    assert got.count() == got.select("line_id").distinct().count()
    want = distinct_lines(read_table(spark, d, "log_lines"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_token_counts_equal_batch_counts(spark, tmp_path):
    d, out = _run_in_two_goes(spark, tmp_path, "log_lines", LOG_LINES_SCHEMA, "received_at", jobs.start_token_counts)
    got = jobs.read_token_counts(spark, out)
    want = logs.run_token_frequencies(spark, d).select("token", "occurrences")
    assert normalise(got.collect()) == normalise(want.collect())


def test_flagged_counts_by_window_equal_batch(spark, tmp_path):
    d, out = _run_in_two_goes(
        spark, tmp_path, "log_lines", LOG_LINES_SCHEMA, "received_at", jobs.start_flagged_counts_by_window
    )
    got = jobs.read_flagged_counts(spark, out)
    lines = distinct_lines(read_table(spark, d, "log_lines")).where("emitted_at IS NOT NULL")
    want = lines.groupBy("job_id", floor_time("emitted_at", 600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(stand_in_flag("value"), 1)).alias("flagged")
    )
    assert normalise(got.collect()) == normalise(want.collect())


def test_watermarked_counts_never_exceed_batch(spark, tmp_path):
    d, out = _run_in_two_goes(
        spark, tmp_path, "log_lines", LOG_LINES_SCHEMA, "received_at", jobs.start_windowed_counts_with_watermark
    )
    got = {(r.job_id, r.window_start): (r.lines, r.flagged) for r in spark.read.parquet(out).collect()}
    lines = distinct_lines(read_table(spark, d, "log_lines")).where("emitted_at IS NOT NULL")
    want = {
        (r.job_id, r.window_start): (r.lines, r.flagged)
        for r in lines.groupBy("job_id", floor_time("emitted_at", 600).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(stand_in_flag("value"), 1)).alias("flagged"))
        .collect()
    }
    assert got, "some windows close before the end of the data"
    for k, (n, f) in got.items():
        assert k in want and n <= want[k][0] and f <= want[k][1]


def test_stream_table_reads_file_and_folder_tables(spark, tmp_path):
    from textsift.sources.tables import stream_table

    d = data_dir("odd")
    want = read_table(spark, d, "log_lines").count()
    out1, cp1 = str(tmp_path / "o1"), str(tmp_path / "c1")
    jobs.drain(
        stream_table(spark, d, "log_lines", LOG_LINES_SCHEMA)
        .writeStream.option("checkpointLocation", cp1)
        .trigger(availableNow=True)
        .format("parquet")
        .start(out1)
    )
    assert spark.read.parquet(out1).count() == want
    folder = tmp_path / "tables"
    read_table(spark, d, "log_lines").repartition(3).write.parquet(str(folder / "log_lines.parquet"))
    out2, cp2 = str(tmp_path / "o2"), str(tmp_path / "c2")
    jobs.drain(
        stream_table(spark, str(folder), "log_lines", LOG_LINES_SCHEMA)
        .writeStream.option("checkpointLocation", cp2)
        .trigger(availableNow=True)
        .format("parquet")
        .start(out2)
    )
    assert spark.read.parquet(out2).count() == want


def test_segment_stream_survives_a_lexicon_that_grows(spark, tmp_path):
    d = data_dir("odd")
    stop = read_table(spark, d, "stop_words")
    lexicons = iter([read_table(spark, d, "lexicon").limit(50), read_table(spark, d, "lexicon")])

    def start(source, out, cp):
        return jobs.start_segment_corpus(source, next(lexicons), stop, out, cp)

    d, out = _run_in_two_goes(spark, tmp_path, "cn_texts", CN_TEXTS_SCHEMA, "line_id", start)
    ids = [r.line_id for r in spark.read.parquet(out).select("line_id").collect()]
    assert sorted(ids) == sorted(r.line_id for r in read_table(spark, d, "cn_texts").select("line_id").collect())
