"""Jobs and reports over the labelled training corpus.

A labelled line is ``label TAB message``; a line with no tab left once its
trailing tabs are removed is malformed. The held-out side of the split is
chosen by a hash of the raw line, so equal lines always land on the same
side and the split does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import held_out, is_well_formed, label_of, md5_bucket, message_of, stand_in_spam
from textsift.operators.parsing import labelled_corpus, malformed_lines, parse_labelled_lines
from textsift.plans.sql_common import LABELLED_CORPUS_SQL, sql_bucket, sql_tokens
from textsift.session import fresh_folder, workspace_folder
from textsift.sinks.tables import append_rows
from textsift.sources.tables import read_table


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labelled_lines")


def metrics_table(spark: SparkSession) -> str:
    """The session's model-metric table (a Parquet folder under the shared folder)."""
    return workspace_folder(spark, "tables/model_metrics")


# --- parsing -----------------------------------------------------------------------


def run_parse_labelled_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines, dropping malformed ones (the tables hold some, so 'fail' would stop)."""
    return parse_labelled_lines(_labelled(spark, data_dir), on_malformed="drop")


PARSE_LABELLED_LINES_SQL = f"""
SELECT line_id, label, {sql_tokens('msg')} AS message FROM ({LABELLED_CORPUS_SQL})
"""


def quarantine_malformed_lines(labelled_lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the malformed lines (every column unchanged) to a new folder and return them."""
    malformed_lines(labelled_lines).select("line_id", "source_file", "line_no", "value").write.mode(
        "errorifexists"
    ).parquet(quarantine_path)
    return labelled_lines.sparkSession.read.parquet(quarantine_path)


def run_quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be parsed, with file and line number; reads its tables from ``data_dir``."""
    return quarantine_malformed_lines(_labelled(spark, data_dir), fresh_folder(spark, "quarantine"))


QUARANTINE_MALFORMED_LINES_SQL = """
SELECT line_id, source_file, line_no, value FROM labelled_lines
WHERE NOT coalesce(regexp_matches(value, '\\t[^\\t]'), false)
"""


def preview_rows(labelled_lines: DataFrame, n: int = 30) -> DataFrame:
    """The first ``n`` well-formed lines by ``line_id``: ``line_id, label, message``."""
    parsed = parse_labelled_lines(labelled_lines, on_malformed="drop")
    return parsed.orderBy("line_id").limit(n)


def run_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 30 parsed lines by id; reads its tables from ``data_dir``."""
    return preview_rows(_labelled(spark, data_dir))


PREVIEW_ROWS_SQL = f"""
SELECT line_id, label, {sql_tokens('msg')} AS message FROM ({LABELLED_CORPUS_SQL})
ORDER BY line_id LIMIT 30
"""


# --- labels and the split -------------------------------------------------------------


def label_counts(corpus: DataFrame) -> DataFrame:
    """``label, lines, label_index``: most frequent label first, ties by label.

    The label dictionary is small by nature (it becomes the classifier's
    output layer), so ordering it in one task is fine.
    """
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("lines"))
    w = Window.orderBy(F.col("lines").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def run_index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label dictionary: count and index, most frequent first; reads its tables from ``data_dir``."""
    return label_counts(labelled_corpus(_labelled(spark, data_dir)))


INDEX_LABELS_SQL = f"""
SELECT label, count(*) AS lines,
       (row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1)::DOUBLE AS label_index
FROM ({LABELLED_CORPUS_SQL}) GROUP BY label
"""


def decode_labels(corpus: DataFrame) -> DataFrame:
    """Decode stand-in predictions (``line_id mod k``) with the fitted label dictionary.

    The dictionary is fitted with MLlib's ``StringIndexer`` (most frequent
    first) and applied with ``IndexToString``, as the classifier does.
    """
    indexer = StringIndexer(inputCol="label", outputCol="indexedLabel", stringOrderType="frequencyDesc")
    model = indexer.fit(corpus.select("label"))
    k = len(model.labels)
    predicted = corpus.select("line_id", (F.col("line_id") % F.lit(k)).cast("double").alias("prediction"))
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=list(model.labels))
    return decoder.transform(predicted)


def run_decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted indices turned back into labels; reads its tables from ``data_dir``."""
    return decode_labels(labelled_corpus(_labelled(spark, data_dir)))


DECODE_LABELS_SQL = f"""
WITH c AS ({LABELLED_CORPUS_SQL}),
d AS (
  SELECT label, row_number() OVER (ORDER BY count(*) DESC, label ASC) - 1 AS idx FROM c GROUP BY label
)
SELECT c.line_id, (c.line_id % (SELECT count(*) FROM d))::DOUBLE AS prediction, d.label AS predicted_label
FROM c JOIN d ON d.idx = c.line_id % (SELECT count(*) FROM d)
"""


def split_train_test(labelled_lines: DataFrame, seed: int = 1234, test_from: int = 90) -> DataFrame:
    """``line_id, bucket, side``: a repeatable ~90/10 split by a hash of the raw line."""
    bucket = md5_bucket("value", 100, seed)
    return labelled_lines.select(
        "line_id",
        bucket.alias("bucket"),
        F.when(bucket >= test_from, F.lit("test")).otherwise(F.lit("train")).alias("side"),
    )


def run_split_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable hash bucket and side of every line; reads its tables from ``data_dir``."""
    return split_train_test(_labelled(spark, data_dir))


SPLIT_TRAIN_TEST_SQL = f"""
SELECT line_id, {sql_bucket('value')}::INTEGER AS bucket,
       CASE WHEN {sql_bucket('value')} >= 90 THEN 'test' ELSE 'train' END AS side
FROM labelled_lines
"""


def training_side(corpus: DataFrame, seed: int = 1234) -> DataFrame:
    return corpus.where(~held_out("value", seed))


def test_side(corpus: DataFrame, seed: int = 1234) -> DataFrame:
    return corpus.where(held_out("value", seed))


def word_vocabulary(corpus: DataFrame, min_count: int = 1) -> DataFrame:
    """``word, occurrences``: tokens of the training side seen at least ``min_count`` times."""
    return (
        training_side(corpus)
        .select(F.explode("message").alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") >= min_count)
    )


def run_word_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens and counts that Word2Vec keeps; reads its tables from ``data_dir``."""
    return word_vocabulary(labelled_corpus(_labelled(spark, data_dir)), min_count=1)


WORD_VOCABULARY_SQL = f"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest({sql_tokens('msg')}) AS word FROM ({LABELLED_CORPUS_SQL}) WHERE {sql_bucket('value')} < 90
) GROUP BY word
"""


def majority_class_baseline(corpus: DataFrame) -> DataFrame:
    """``majority_label, held_out, accuracy``: always predicting the top training label."""
    spark = corpus.sparkSession
    top = (
        training_side(corpus)
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("label").asc())
        .first()
    )
    majority = top.label if top else None
    row = test_side(corpus).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == F.lit(majority), 1)).alias("hits")
    ).first()
    accuracy = (row.hits / row.n) if row.n and majority is not None else None
    return spark.createDataFrame(
        [(majority, int(row.n), accuracy)], "majority_label STRING, held_out BIGINT, accuracy DOUBLE"
    )


def run_majority_class_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the top label: the bar to beat; reads its tables from ``data_dir``."""
    return majority_class_baseline(labelled_corpus(_labelled(spark, data_dir)))


MAJORITY_CLASS_BASELINE_SQL = f"""
WITH c AS ({LABELLED_CORPUS_SQL}),
m AS (SELECT label FROM c WHERE {sql_bucket('value')} < 90 GROUP BY label ORDER BY count(*) DESC, label LIMIT 1),
t AS (SELECT * FROM c WHERE {sql_bucket('value')} >= 90)
SELECT m.label AS majority_label, (SELECT count(*) FROM t) AS held_out,
  CASE WHEN (SELECT count(*) FROM t) > 0
       THEN (SELECT count(*) FROM t WHERE t.label = m.label) / (SELECT count(*) FROM t) END AS accuracy
FROM m
"""


def accuracy_metric_row(corpus: DataFrame, model_id: int, metrics_target=None) -> DataFrame:
    """Held-out accuracy of the rule-based stand-in prediction, as one metric row.

    Returns ``model_id, accuracy, status, percent_text`` and appends
    ``model_id, accuracy, status`` to ``metrics_target`` when given.
    """
    spark = corpus.sparkSession
    row = (
        test_side(corpus)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(stand_in_spam("message") == F.col("label"), 1)).alias("hits"),
        )
        .first()
    )
    accuracy = (row.hits / row.n) if row.n else None
    result = spark.createDataFrame(
        [(int(model_id), accuracy, "0")], "model_id BIGINT, accuracy DOUBLE, status STRING"
    ).withColumn("percent_text", F.format_string("%.4f%%", F.col("accuracy") * 100))
    if metrics_target is not None:
        append_rows(result, metrics_target, ["model_id", "accuracy", "status"])
    return result


def run_accuracy_metric_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of a keyword rule, recorded as a metric row; reads its tables from ``data_dir``."""
    return accuracy_metric_row(labelled_corpus(_labelled(spark, data_dir)), 1, metrics_table(spark))


ACCURACY_METRIC_ROW_SQL = f"""
WITH t AS (
  SELECT label, {sql_tokens('msg')} AS tok FROM ({LABELLED_CORPUS_SQL}) WHERE {sql_bucket('value')} >= 90
), p AS (
  SELECT label, CASE WHEN len(list_filter(tok, lambda x: x IN ('win', 'prize', 'cash', 'free'))) > 0
                     THEN 'spam' ELSE 'ham' END AS pred FROM t
), a AS (
  SELECT CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE pred = label) / count(*) END AS accuracy FROM p
)
SELECT 1::BIGINT AS model_id, accuracy, '0' AS status, printf('%.4f%%', accuracy * 100) AS percent_text FROM a
"""


# --- corpus profile -------------------------------------------------------------------


def corpus_profile_by_label(corpus: DataFrame) -> DataFrame:
    """Per label, plus a null-label row for all: lines, tokens, distinct tokens, longest message."""
    sizes = corpus.select("label", F.size("message").alias("n"))
    per_line = sizes.rollup("label").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").cast("bigint").alias("tokens"),
        F.max("n").cast("int").alias("max_tokens"),
    )
    pairs = corpus.select("label", F.explode("message").alias("token")).distinct()
    per_label = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("distinct_tokens"))
    overall = pairs.select("token").distinct().agg(F.count(F.lit(1)).alias("distinct_tokens")).select(
        F.lit(None).cast("string").alias("label"), "distinct_tokens"
    )
    distinct = per_label.unionByName(overall)
    out = per_line.join(distinct, per_line["label"].eqNullSafe(distinct["label"]), "left").select(
        per_line["label"],
        "lines",
        "tokens",
        F.coalesce(F.col("distinct_tokens"), F.lit(0)).alias("distinct_tokens"),
        "max_tokens",
    )
    return out


def run_corpus_profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, tokens, distinct tokens and longest message per label; reads its tables from ``data_dir``."""
    return corpus_profile_by_label(labelled_corpus(_labelled(spark, data_dir)))


CORPUS_PROFILE_BY_LABEL_SQL = f"""
WITH c AS (SELECT label, {sql_tokens('msg')} AS t FROM ({LABELLED_CORPUS_SQL})),
e AS (SELECT label, unnest(t) AS token FROM c),
a AS (
  SELECT label, count(*) AS lines, sum(len(t))::BIGINT AS tokens, max(len(t))::INTEGER AS max_tokens
  FROM c GROUP BY ROLLUP (label)
),
d AS (
  SELECT label, count(DISTINCT token) AS distinct_tokens FROM e GROUP BY label
  UNION ALL SELECT NULL, count(DISTINCT token) FROM e
)
SELECT a.label, lines, tokens, coalesce(distinct_tokens, 0) AS distinct_tokens, max_tokens
FROM a LEFT JOIN d ON a.label IS NOT DISTINCT FROM d.label
"""


def corpus_text_traits(labelled_lines: DataFrame) -> DataFrame:
    """Per label, counts of well-formed lines with each blemish in the message.

    ``repeats`` counts lines whose whole value already occurred at a smaller
    ``line_id``; copies of a value share its label, so per label that is
    lines minus distinct values, and no line has to meet its copies.
    """
    c = labelled_lines.where(is_well_formed("value")).select(
        "value", label_of("value").alias("label"), message_of("value").alias("m")
    )
    flags = c.select(
        "label",
        "value",
        F.col("m").endswith(" ").alias("trailing_space"),
        F.col("m").contains("  ").alias("double_space"),
        F.col("m").startswith(" ").alias("leading_space"),
        F.col("m").startswith('"').alias("opens_quote"),
        F.col("m").rlike("&([A-Za-z]+|#[0-9]+);").alias("html_entity"),
        F.col("m").rlike("[^\\x{0}-\\x{7F}]").alias("non_ascii"),
        F.col("m").contains("\r").alias("carriage_return"),
    )
    trait_cols = [
        "trailing_space",
        "double_space",
        "leading_space",
        "opens_quote",
        "html_entity",
        "non_ascii",
        "carriage_return",
    ]
    per_value = flags.groupBy("label", "value").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(t).alias(t) for t in trait_cols]
    )
    return per_value.groupBy("label").agg(
        F.sum("copies").alias("lines"),
        *[F.sum(F.when(F.col(t), F.col("copies")).otherwise(0)).alias(t) for t in trait_cols],
        F.sum(F.col("copies") - 1).alias("repeats"),
    ).select("label", "lines", *trait_cols, "repeats")


def run_corpus_text_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blemish counts (spaces, quotes, entities, non-ASCII, repeats) per label.

    Reads its tables from ``data_dir``.
    """
    return corpus_text_traits(_labelled(spark, data_dir))


CORPUS_TEXT_TRAITS_SQL = f"""
WITH c AS ({LABELLED_CORPUS_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY line_id) AS rn FROM c)
SELECT label, count(*) AS lines,
  count(*) FILTER (WHERE suffix(msg, ' ')) AS trailing_space,
  count(*) FILTER (WHERE contains(msg, '  ')) AS double_space,
  count(*) FILTER (WHERE prefix(msg, ' ')) AS leading_space,
  count(*) FILTER (WHERE prefix(msg, '"')) AS opens_quote,
  count(*) FILTER (WHERE regexp_matches(msg, '&([A-Za-z]+|#[0-9]+);')) AS html_entity,
  count(*) FILTER (WHERE regexp_matches(msg, '[^\\x00-\\x7F]')) AS non_ascii,
  count(*) FILTER (WHERE contains(msg, chr(13))) AS carriage_return,
  count(*) FILTER (WHERE rn > 1) AS repeats
FROM r GROUP BY label
"""


def repeated_corpus_lines(labelled_lines: DataFrame) -> DataFrame:
    """``value, copies, first_line_id, files`` for every value that occurs more than once."""
    per_file = labelled_lines.groupBy("value", "source_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_id").alias("first")
    )
    return (
        per_file.groupBy("value")
        .agg(
            F.sum("n").alias("copies"),
            F.min("first").alias("first_line_id"),
            F.count(F.lit(1)).alias("files"),
        )
        .where(F.col("copies") > 1)
    )


def run_repeated_corpus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values that occur more than once, to drop before training; reads its tables from ``data_dir``."""
    return repeated_corpus_lines(_labelled(spark, data_dir))


REPEATED_CORPUS_LINES_SQL = """
SELECT value, count(*) AS copies, min(line_id) AS first_line_id, count(DISTINCT source_file) AS files
FROM labelled_lines GROUP BY value HAVING count(*) > 1
"""


def conflicting_labels(labelled_lines: DataFrame) -> DataFrame:
    """``message, labels, lines`` for message texts that carry two or more labels."""
    c = labelled_lines.where(is_well_formed("value")).select(
        message_of("value").alias("message"), label_of("value").alias("label")
    )
    per_pair = c.groupBy("message", "label").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_pair.groupBy("message")
        .agg(F.array_sort(F.collect_list("label")).alias("labels"), F.sum("n").alias("lines"))
        .where(F.size("labels") >= 2)
    )


def run_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages carrying more than one label; reads its tables from ``data_dir``."""
    return conflicting_labels(_labelled(spark, data_dir))


CONFLICTING_LABELS_SQL = f"""
SELECT msg AS message, list_sort(list(DISTINCT label)) AS labels, count(*) AS lines
FROM ({LABELLED_CORPUS_SQL}) GROUP BY msg HAVING count(DISTINCT label) >= 2
"""


def message_length_histogram(corpus: DataFrame) -> DataFrame:
    """``label, bucket_start, lines``: token counts, exact up to 20, then by tens."""
    n = F.size("message")
    bucket = F.when(n <= 20, n).otherwise(F.floor(n / 10) * 10).cast("int")
    return corpus.groupBy("label", bucket.alias("bucket_start")).agg(F.count(F.lit(1)).alias("lines"))


def run_message_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message lengths in tokens per label; reads its tables from ``data_dir``."""
    return message_length_histogram(labelled_corpus(_labelled(spark, data_dir)))


MESSAGE_LENGTH_HISTOGRAM_SQL = f"""
WITH c AS (SELECT label, len({sql_tokens('msg')}) AS n FROM ({LABELLED_CORPUS_SQL}))
SELECT label, (CASE WHEN n <= 20 THEN n ELSE (n // 10) * 10 END)::INTEGER AS bucket_start, count(*) AS lines
FROM c GROUP BY 1, 2
"""


def spam_share_by_file(labelled_lines: DataFrame, flagged_label: str = "spam") -> DataFrame:
    """``source_file, lines, malformed, spam, spam_share`` per training file."""
    ok = is_well_formed("value")
    per_file = labelled_lines.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(~ok, 1)).alias("malformed"),
        F.count(F.when(ok & (label_of("value") == flagged_label), 1)).alias("spam"),
    )
    good = F.col("lines") - F.col("malformed")
    return per_file.withColumn("spam_share", F.when(good > 0, F.col("spam") / good))


def run_spam_share_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed count and spam share per training file; reads its tables from ``data_dir``."""
    return spam_share_by_file(_labelled(spark, data_dir))


SPAM_SHARE_BY_FILE_SQL = """
WITH c AS (
  SELECT source_file, coalesce(regexp_matches(value, '\\t[^\\t]'), false) AS ok,
         split_part(value, chr(9), 1) AS label FROM labelled_lines
)
SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE NOT ok) AS malformed,
       count(*) FILTER (WHERE ok AND label = 'spam') AS spam,
       CASE WHEN count(*) FILTER (WHERE ok) > 0
            THEN count(*) FILTER (WHERE ok AND label = 'spam') / count(*) FILTER (WHERE ok) END AS spam_share
FROM c GROUP BY source_file
"""



def keyword_lift_by_label(corpus: DataFrame, flagged_label: str = "spam") -> DataFrame:
    """``token, lines, flagged_lines, flagged_share, lift`` over well-formed lines.

    For every token, the lines holding it at least once, how many of those
    carry ``flagged_label``, that share, and its ratio to the flagged share of
    the whole corpus: the words a classifier can learn the label from.
    """
    per_line = corpus.select(
        (F.col("label") == flagged_label).alias("flagged"), F.explode(F.array_distinct("message")).alias("token")
    )
    overall = corpus.agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("label") == flagged_label, 1)).alias("f")
    ).first()
    base = (overall.f / overall.n) if overall.n else None
    counts = per_line.groupBy("token").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("flagged"), 1)).alias("flagged_lines")
    )
    share = F.col("flagged_lines") / F.col("lines")
    lift = share / F.lit(base) if base else F.lit(None).cast("double")
    return counts.select("token", "lines", "flagged_lines", share.alias("flagged_share"), lift.alias("lift"))


def run_keyword_lift_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, how strongly it goes with the flagged label; reads its tables from ``data_dir``."""
    return keyword_lift_by_label(labelled_corpus(_labelled(spark, data_dir)))


KEYWORD_LIFT_BY_LABEL_SQL = f"""
WITH c AS (SELECT label, {sql_tokens('msg')} AS t FROM ({LABELLED_CORPUS_SQL})),
b AS (SELECT count(*) FILTER (WHERE label = 'spam') / count(*) AS base FROM c),
e AS (SELECT label, unnest(list_distinct(t)) AS token FROM c),
k AS (SELECT token, count(*) AS lines, count(*) FILTER (WHERE label = 'spam') AS flagged_lines FROM e GROUP BY token)
SELECT token, lines, flagged_lines, flagged_lines / lines AS flagged_share,
       CASE WHEN b.base > 0 THEN (flagged_lines / lines) / b.base END AS lift
FROM k, b
"""
