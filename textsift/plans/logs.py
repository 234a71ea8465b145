"""Reports over the shipped log lines: tokens, volumes, delays, hosts and samples.

Every report first reduces ``log_lines`` to one row per ``line_id`` (a line
shipped twice keeps its id and every value). That de-duplication is a hash
shuffle on ``line_id``; per-line work that follows (tokenising, flags, the
first level of per-line counts) stays in those partitions. Per-job and
per-host results are aggregated with map-side partial aggregation, so the
hot job and the hot host never send more than one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import (
    floor_time,
    join_tokens,
    md5_bucket,
    stand_in_flag,
    to_full_width,
    tokenize,
)
from textsift.operators.parsing import parse_unlabelled_lines
from textsift.operators.words import count_words_in, remove_stop_words, small_word_list
from textsift.plans.sql_common import DISTINCT_LOG_LINES_SQL, sql_tokens
from textsift.sources.tables import distinct_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def line_tokens(log_lines: DataFrame, *extra: str) -> DataFrame:
    """Distinct lines with ``tokens`` (null for a null line)."""
    return distinct_lines(log_lines).select("line_id", *extra, tokenize("value").alias("tokens"))


# --- per-line transforms -------------------------------------------------------


def tokenize_lines(log_lines: DataFrame) -> DataFrame:
    """``line_id, tokens`` for every distinct line."""
    return line_tokens(log_lines)


def run_tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token array of every distinct log line; reads its tables from ``data_dir``."""
    return tokenize_lines(_lines(spark, data_dir))


TOKENIZE_LINES_SQL = f"""
SELECT line_id, {sql_tokens('value')} AS tokens
FROM ({DISTINCT_LOG_LINES_SQL})
"""


def join_token_forms(log_lines: DataFrame) -> DataFrame:
    """``line_id, spaced, listed``: tokens joined back with ' ' and with ', '."""
    t = line_tokens(log_lines)
    return t.select(
        "line_id",
        join_tokens("tokens", " ").alias("spaced"),
        join_tokens("tokens", ", ").alias("listed"),
    )


def run_join_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens joined back with ' ' and with ', '; reads its tables from ``data_dir``."""
    return join_token_forms(_lines(spark, data_dir))


JOIN_TOKENS_SQL = f"""
SELECT line_id, array_to_string(t, ' ') AS spaced, array_to_string(t, ', ') AS listed
FROM (SELECT line_id, {sql_tokens('value')} AS t FROM ({DISTINCT_LOG_LINES_SQL}))
"""


def full_width_lines(log_lines: DataFrame) -> DataFrame:
    """``line_id, text``: each distinct line converted to full-width forms."""
    return distinct_lines(log_lines).select("line_id", to_full_width("value").alias("text"))


def run_to_full_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines in full-width forms; reads its tables from ``data_dir``."""
    return full_width_lines(_lines(spark, data_dir))


TO_FULL_WIDTH_SQL = f"""
SELECT line_id,
  translate(value,
    ' !"#$%&''()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{{|}}~',
    '　！＂＃＄％＆＇（）＊＋，－．／０１２３４５６７８９：；＜＝＞？＠ＡＢＣＤＥＦＧＨＩＪＫＬＭＮＯＰＱＲＳＴＵＶＷＸＹＺ［＼］＾＿｀ａｂｃｄｅｆｇｈｉｊｋｌｍｎｏｐｑｒｓｔｕｖｗｘｙｚ｛｜｝～') AS text
FROM ({DISTINCT_LOG_LINES_SQL})
"""


def lines_without_stop_words(log_lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``line_id, tokens`` with stop words removed by exact match."""
    return remove_stop_words(line_tokens(log_lines), "tokens", stop_words)


def run_remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token arrays without stop words; reads its tables from ``data_dir``."""
    return lines_without_stop_words(_lines(spark, data_dir), read_table(spark, data_dir, "stop_words"))


REMOVE_STOP_WORDS_SQL = f"""
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words)
SELECT line_id,
  CASE WHEN t IS NULL THEN NULL ELSE list_filter(t, lambda x: NOT list_contains(sw.words, x)) END AS tokens
FROM (SELECT line_id, {sql_tokens('value')} AS t FROM ({DISTINCT_LOG_LINES_SQL})), sw
"""


def unlabelled_messages(log_lines: DataFrame, placeholder: str | None = None) -> DataFrame:
    return parse_unlabelled_lines(log_lines, placeholder)


def run_parse_unlabelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring input: tokens of every distinct line, optional placeholder label.

    Reads its tables from ``data_dir``.
    """
    return unlabelled_messages(_lines(spark, data_dir))


PARSE_UNLABELLED_LINES_SQL = f"""
SELECT line_id, job_id, NULL::VARCHAR AS label, {sql_tokens('value')} AS message
FROM ({DISTINCT_LOG_LINES_SQL})
"""


# --- token statistics ---------------------------------------------------------------


def token_frequencies(log_lines: DataFrame) -> DataFrame:
    """``token, occurrences, lines`` over all distinct lines.

    Every line brings each of its tokens, and once more each distinct one, so
    that no task keeps counts per line. Only the per-token totals cross the
    network, combined map-side, so a token present in a third of all lines
    costs one partial row per task.
    """
    entry = lambda n, lines: lambda t: F.struct(t.alias("token"), F.lit(n).alias("n"), F.lit(lines).alias("line"))
    every = F.transform("tokens", entry(1, 0))
    once = F.transform(F.array_distinct("tokens"), entry(0, 1))
    return (
        line_tokens(log_lines)
        .select(F.inline(F.concat(every, once)))
        .groupBy("token")
        .agg(F.sum("n").alias("occurrences"), F.sum("line").alias("lines"))
    )


def run_token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and lines per token; reads its tables from ``data_dir``."""
    return token_frequencies(_lines(spark, data_dir))


TOKEN_FREQUENCIES_SQL = f"""
WITH t AS (
  SELECT line_id, unnest({sql_tokens('value')}) AS token FROM ({DISTINCT_LOG_LINES_SQL})
)
SELECT token, count(*) AS occurrences, count(DISTINCT line_id) AS lines FROM t GROUP BY token
"""


def top_tokens_per_job(log_lines: DataFrame, k: int = 10) -> DataFrame:
    """``job_id, rank, token, occurrences``: each job's k most frequent non-empty tokens.

    Ties go to the smaller token in code-point order. The rank filter lets
    Spark keep only the top k per job inside each task before the shuffle
    to the job's partition, so even the hot job sends at most k rows per task.
    """
    counts = (
        line_tokens(log_lines, "job_id")
        .select("job_id", F.explode("tokens").alias("token"))
        .where(F.col("token") != "")
        .groupBy("job_id", "token")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    w = Window.partitionBy("job_id").orderBy(F.col("occurrences").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("job_id", F.col("rank").cast("int").alias("rank"), "token", "occurrences")
    )


def run_top_tokens_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent tokens of each job; reads its tables from ``data_dir``."""
    return top_tokens_per_job(_lines(spark, data_dir))


TOP_TOKENS_PER_JOB_SQL = f"""
WITH t AS (
  SELECT job_id, unnest({sql_tokens('value')}) AS token FROM ({DISTINCT_LOG_LINES_SQL})
), c AS (
  SELECT job_id, token, count(*) AS occurrences FROM t WHERE token <> '' GROUP BY job_id, token
), r AS (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY occurrences DESC, token ASC) AS rank FROM c
)
SELECT job_id, rank::INTEGER AS rank, token, occurrences FROM r WHERE rank <= 10
"""


def stop_word_share_per_job(log_lines: DataFrame, stop_words: DataFrame) -> DataFrame:
    """``job_id, tokens, stop_tokens, share`` per job present in the log lines."""
    words = small_word_list(stop_words)
    if words is None:
        exploded = line_tokens(log_lines, "job_id").select("job_id", F.explode("tokens").alias("word"))
        flagged = exploded.join(
            stop_words.select("word").distinct().withColumn("_stop", F.lit(1)), "word", "left"
        )
        per_job = flagged.groupBy("job_id").agg(
            F.count(F.lit(1)).alias("tokens"), F.count("_stop").alias("stop_tokens")
        )
        all_jobs = distinct_lines(log_lines).select("job_id").distinct()
        per_job = all_jobs.join(per_job, "job_id", "left").fillna(0, ["tokens", "stop_tokens"])
    else:
        t = line_tokens(log_lines, "job_id")
        tokens = F.coalesce(F.col("tokens"), F.array().cast("array<string>"))
        per_job = t.groupBy("job_id").agg(
            F.sum(F.size(tokens)).cast("bigint").alias("tokens"),
            F.sum(count_words_in(tokens, words)).cast("bigint").alias("stop_tokens"),
        )
    return per_job.select(
        "job_id",
        "tokens",
        "stop_tokens",
        F.when(F.col("tokens") > 0, F.col("stop_tokens") / F.col("tokens")).alias("share"),
    )


def run_stop_word_share_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each job's tokens that are stop words; reads its tables from ``data_dir``."""
    return stop_word_share_per_job(_lines(spark, data_dir), read_table(spark, data_dir, "stop_words"))


STOP_WORD_SHARE_PER_JOB_SQL = f"""
WITH sw AS (SELECT list(DISTINCT word) AS words FROM stop_words),
l AS (SELECT job_id, coalesce({sql_tokens('value')}, []::VARCHAR[]) AS t FROM ({DISTINCT_LOG_LINES_SQL})),
j AS (
  SELECT job_id, sum(len(t))::BIGINT AS tokens,
         sum(len(list_filter(t, lambda x: list_contains(sw.words, x))))::BIGINT AS stop_tokens
  FROM l, sw GROUP BY job_id
)
SELECT job_id, tokens, stop_tokens,
       CASE WHEN tokens > 0 THEN stop_tokens / tokens END AS share
FROM j
"""


# --- volumes, delays and hosts ------------------------------------------------------


def flagged_lines_by_hour(log_lines: DataFrame) -> DataFrame:
    """``job_id, hour_start, lines, flagged`` by emission hour (UTC); null hour for undated lines."""
    d = distinct_lines(log_lines)
    return (
        d.select("job_id", floor_time("emitted_at", 3600).alias("hour_start"), stand_in_flag("value").alias("f"))
        .groupBy("job_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("f"), 1)).alias("flagged"))
    )


def run_flagged_lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and flagged lines per job and emission hour; reads its tables from ``data_dir``."""
    return flagged_lines_by_hour(_lines(spark, data_dir))


FLAG_SQL = "coalesce(split_part(value, ' ', 1) IN ('ERROR', 'FATAL'), false)"

FLAGGED_LINES_BY_HOUR_SQL = f"""
SELECT job_id,
  make_timestamp((epoch_us(emitted_at) - (epoch_us(emitted_at) % 3600000000))) AS hour_start,
  count(*) AS lines, count(*) FILTER (WHERE {FLAG_SQL}) AS flagged
FROM ({DISTINCT_LOG_LINES_SQL}) GROUP BY 1, 2
"""


def late_lines_per_job(log_lines: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """``job_id, lines, late, undated, ahead, max_delay_seconds``; delay = received - emitted."""
    d = distinct_lines(log_lines)
    delay = F.unix_micros("received_at") - F.unix_micros("emitted_at")
    return (
        d.select("job_id", delay.alias("delay"))
        .groupBy("job_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(F.col("delay") > late_after_seconds * 1_000_000, 1)).alias("late"),
            F.count(F.when(F.col("delay").isNull(), 1)).alias("undated"),
            F.count(F.when(F.col("delay") < 0, 1)).alias("ahead"),
            F.max("delay").alias("_max"),
        )
        .select(
            "job_id",
            "lines",
            "late",
            "undated",
            "ahead",
            ((F.col("_max") - F.pmod(F.col("_max"), F.lit(1_000_000))) / F.lit(1_000_000))
            .cast("bigint")
            .alias("max_delay_seconds"),
        )
    )


def run_late_lines_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, undated and ahead-of-time lines and the worst delay per job; reads its tables from ``data_dir``."""
    return late_lines_per_job(_lines(spark, data_dir))


LATE_LINES_PER_JOB_SQL = f"""
WITH d AS (SELECT job_id, epoch_us(received_at) - epoch_us(emitted_at) AS delay FROM ({DISTINCT_LOG_LINES_SQL}))
SELECT job_id, count(*) AS lines,
  count(*) FILTER (WHERE delay > 3600000000) AS late,
  count(*) FILTER (WHERE delay IS NULL) AS undated,
  count(*) FILTER (WHERE delay < 0) AS ahead,
  floor(max(delay) / 1000000)::BIGINT AS max_delay_seconds
FROM d GROUP BY job_id
"""


def resent_line_counts(log_lines: DataFrame) -> DataFrame:
    """``job_id, all_rows, lines, resent, max_copies``: re-sent copies per job.

    The per-line count is combined map-side before the shuffle on
    ``(job_id, line_id)``; the per-job totals then come from partial sums.
    """
    per_line = log_lines.groupBy("job_id", "line_id").agg(F.count(F.lit(1)).alias("copies"))
    return (
        per_line.groupBy("job_id")
        .agg(
            F.sum("copies").alias("all_rows"),
            F.count(F.lit(1)).alias("lines"),
            F.max("copies").alias("max_copies"),
        )
        .select("job_id", "all_rows", "lines", (F.col("all_rows") - F.col("lines")).alias("resent"), "max_copies")
    )


def run_resent_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent copies per job; reads its tables from ``data_dir``."""
    return resent_line_counts(_lines(spark, data_dir))


RESENT_LINE_COUNTS_SQL = """
SELECT job_id, count(*) AS all_rows, count(DISTINCT line_id) AS lines,
       count(*) - count(DISTINCT line_id) AS resent,
       (SELECT max(c) FROM (SELECT count(*) AS c FROM log_lines l2 WHERE l2.job_id = l.job_id GROUP BY line_id)) AS max_copies
FROM log_lines l GROUP BY job_id
"""


def host_flag_rates(log_lines: DataFrame) -> DataFrame:
    """``host, lines, flagged, share`` per sending host; a null host is its own row."""
    d = distinct_lines(log_lines)
    return (
        d.groupBy("host")
        .agg(F.count(F.lit(1)).alias("lines"), F.count(F.when(stand_in_flag("value"), 1)).alias("flagged"))
        .withColumn("share", F.col("flagged") / F.col("lines"))
    )


def run_host_flag_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share per sending host; reads its tables from ``data_dir``."""
    return host_flag_rates(_lines(spark, data_dir))


HOST_FLAG_RATES_SQL = f"""
SELECT host, count(*) AS lines, count(*) FILTER (WHERE {FLAG_SQL}) AS flagged,
       count(*) FILTER (WHERE {FLAG_SQL}) / count(*) AS share
FROM ({DISTINCT_LOG_LINES_SQL}) GROUP BY host
"""


def sample_lines_per_job(log_lines: DataFrame, per_mille: int = 10, seed: int = 1234) -> DataFrame:
    """``line_id, job_id, value`` for a repeatable sample of about ``per_mille``/1000 of each job.

    A line is kept by a hash of its id alone, so its fate does not depend on
    other rows or partitioning. The filter is on the de-duplication key, so
    Catalyst applies it before the shuffle.
    """
    kept = log_lines.where(md5_bucket("line_id", 1000, seed) < per_mille)
    return distinct_lines(kept).select("line_id", "job_id", "value")


def run_sample_lines_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable 1% sample of each job's lines for review; reads its tables from ``data_dir``."""
    return sample_lines_per_job(_lines(spark, data_dir))


SAMPLE_LINES_PER_JOB_SQL = f"""
SELECT line_id, job_id, value FROM ({DISTINCT_LOG_LINES_SQL})
WHERE (('0x' || substr(md5('1234:' || line_id::VARCHAR), 1, 8))::BIGINT % 1000) < 10
"""


LOG_LINE_PATTERNS_SQL = r"""
WITH lines AS (
  SELECT DISTINCT ON (line_id) line_id, job_id, received_at,
         list_filter(regexp_split_to_array(split_part(value, chr(10), 1), '[ \t\r]+'), lambda x: x <> '') AS pieces
  FROM log_lines WHERE value IS NOT NULL
)
SELECT coalesce(array_to_string(
         list_transform(pieces, lambda x: CASE WHEN regexp_matches(x, '[0-9]') THEN '<*>' ELSE x END), ' '), '') AS pattern,
       count(*), count(DISTINCT job_id), min(received_at), max(received_at), min(line_id)
FROM lines GROUP BY 1
"""


def log_line_patterns(log_lines: DataFrame) -> DataFrame:
    """Kinds of log lines: first lines with every piece that holds a digit masked as ``<*>``.

    Per pattern, the distinct lines and jobs, the times it was first and last
    received, and its smallest line id. Null values are left out; a value of
    white space only has the empty pattern.
    """
    lines = distinct_lines(log_lines.where("value IS NOT NULL").select("line_id", "job_id", "received_at", "value"))
    pieces = F.filter(F.split(F.substring_index("value", "\n", 1), "[ \t\r]+"), lambda x: x != "")
    masked = F.transform(pieces, lambda x: F.when(x.rlike("[0-9]"), F.lit("<*>")).otherwise(x))
    return lines.groupBy(F.array_join(masked, " ").alias("pattern")).agg(
        F.count("*").alias("lines"),
        F.countDistinct("job_id").alias("jobs"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        F.min("line_id").alias("first_line_id"),
    )


def run_log_line_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinds of log lines with counts and times; reads its tables from ``data_dir``."""
    return log_line_patterns(read_table(spark, data_dir, "log_lines"))
