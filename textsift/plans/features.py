"""Feature reports: message embeddings, vocabulary coverage, fixed-weight scoring,
nearest words, near-duplicate training lines and approximate summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import is_well_formed, message_of, tokenize
from textsift.operators.similarity import near_duplicate_pairs, nearest_words
from textsift.operators.sketches import heavy_hitters
from textsift.operators.vectors import argmax, embed, forward, softmax
from textsift.plans.logs import line_tokens
from textsift.plans.sql_common import DISTINCT_LOG_LINES_SQL, LABELLED_CORPUS_SQL, sql_tokens
from textsift.session import checkpoint_root
from textsift.sources.tables import distinct_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def _vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_vectors")


# --- embeddings -------------------------------------------------------------------


def embed_messages(log_lines: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """``line_id, features``: mean word vector of each distinct line (unknown tokens dilute it)."""
    return embed(line_tokens(log_lines), "tokens", word_vectors)


def run_embed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean word vector of every distinct line; reads its tables from ``data_dir``."""
    return embed_messages(_lines(spark, data_dir), _vectors(spark, data_dir))


EMBED_MESSAGES_SQL = f"""
WITH l AS (SELECT line_id, coalesce({sql_tokens('value')}, []::VARCHAR[]) AS t FROM ({DISTINCT_LOG_LINES_SQL})),
e AS (SELECT line_id, unnest(t) AS tok FROM l),
v AS (SELECT e.line_id, w.vector FROM e JOIN word_vectors w ON w.word = e.tok),
x AS (SELECT line_id, i, sum(vector[i]) AS s FROM v, range(1, 33) r(i) GROUP BY line_id, i),
y AS (SELECT line_id, list(s ORDER BY i) AS sums FROM x GROUP BY line_id)
SELECT l.line_id,
  CASE WHEN y.sums IS NULL OR len(l.t) = 0 THEN list_transform(range(32), lambda i: 0.0::DOUBLE)
       ELSE list_transform(y.sums, lambda s: s / len(l.t)) END AS features
FROM l LEFT JOIN y ON l.line_id = y.line_id
"""


def out_of_vocabulary_share(log_lines: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """``job_id, tokens, unknown_tokens, share`` per job: tokens without a word vector."""
    known = word_vectors.select(F.col("word").alias("tok"), F.lit(True).alias("known")).distinct()
    exploded = line_tokens(log_lines, "job_id").select("job_id", F.explode_outer("tokens").alias("tok"))
    per_job = exploded.join(known, "tok", "left").groupBy("job_id").agg(
        F.count("tok").alias("tokens"),
        F.count(F.when(F.col("tok").isNotNull() & F.col("known").isNull(), 1)).alias("unknown_tokens"),
    )
    return per_job.withColumn(
        "share", F.when(F.col("tokens") > 0, F.col("unknown_tokens") / F.col("tokens"))
    )


def run_out_of_vocabulary_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each job's tokens without a word vector; reads its tables from ``data_dir``."""
    return out_of_vocabulary_share(_lines(spark, data_dir), _vectors(spark, data_dir))


OUT_OF_VOCABULARY_SHARE_SQL = f"""
WITH l AS (SELECT job_id, coalesce({sql_tokens('value')}, []::VARCHAR[]) AS t FROM ({DISTINCT_LOG_LINES_SQL})),
e AS (SELECT job_id, unnest(t) AS tok FROM l),
c AS (
  SELECT e.job_id, count(*) AS tokens,
         count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM word_vectors w WHERE w.word = e.tok)) AS unknown_tokens
  FROM e GROUP BY e.job_id
)
SELECT j.job_id, coalesce(c.tokens, 0) AS tokens, coalesce(c.unknown_tokens, 0) AS unknown_tokens,
       CASE WHEN c.tokens > 0 THEN c.unknown_tokens / c.tokens END AS share
FROM (SELECT DISTINCT job_id FROM log_lines) j LEFT JOIN c ON c.job_id = j.job_id
"""


# --- scoring with given weights -----------------------------------------------------


def fixed_test_network(inputs: int = 32, hidden: int = 4):
    """Layers of the known test network: inputs -> hidden (sigmoid) -> 2 (softmax).

    Hidden unit j has bias 0.1*j and weight ((i + 3j) mod 7 - 3)/10 from
    input i; output 0 weighs hidden unit j by (j+1)/10, output 1 by -(j+1)/10.
    """
    w1 = [[((i + 3 * j) % 7 - 3) / 10 for i in range(inputs)] for j in range(hidden)]
    b1 = [0.1 * j for j in range(hidden)]
    w2 = [[(j + 1) / 10 for j in range(hidden)], [-(j + 1) / 10 for j in range(hidden)]]
    b2 = [0.0, 0.0]
    return [(w1, b1), (w2, b2)]


def score_with_weights(features: DataFrame, layers, features_col: str = "features") -> DataFrame:
    """``line_id, probability_1, prediction`` from a network with known weights.

    The forward pass is built from column expressions, so it runs in the
    JVM inside the same stage as the features.
    """
    z = forward(F.col(features_col), layers)
    probs = softmax(z)
    return features.select("line_id", probs[1].alias("probability_1"), argmax(z).alias("prediction"))


def mlp_score_fixed_weights(log_lines: DataFrame, word_vectors: DataFrame) -> DataFrame:
    feats = embed_messages(log_lines, word_vectors)
    return score_with_weights(feats, fixed_test_network())


def run_mlp_score_fixed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of a network with given weights; reads its tables from ``data_dir``."""
    return mlp_score_fixed_weights(_lines(spark, data_dir), _vectors(spark, data_dir))


def _hidden_sql(j: int) -> str:
    dot = f"list_sum(list_transform(range(32), lambda i: features[i + 1] * ((((i + {3 * j}) % 7) - 3) / 10)))"
    return f"1 / (1 + exp(-({0.1 * j} + {dot})))"


MLP_SCORE_FIXED_WEIGHTS_SQL = f"""
WITH f AS ({EMBED_MESSAGES_SQL}),
h AS (SELECT line_id, {_hidden_sql(0)} AS h0, {_hidden_sql(1)} AS h1, {_hidden_sql(2)} AS h2, {_hidden_sql(3)} AS h3 FROM f),
z AS (SELECT line_id, 0.1 * h0 + 0.2 * h1 + 0.3 * h2 + 0.4 * h3 AS z0,
             -(0.1 * h0 + 0.2 * h1 + 0.3 * h2 + 0.4 * h3) AS z1 FROM h)
SELECT line_id, exp(z1) / (exp(z0) + exp(z1)) AS probability_1,
       CASE WHEN z1 > z0 THEN 1.0 ELSE 0.0 END AS prediction FROM z
"""


# --- nearest words and near duplicates ------------------------------------------------


def run_similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five nearest words of every word by cosine; reads its tables from ``data_dir``."""
    return nearest_words(_vectors(spark, data_dir), k=5)


SIMILAR_WORDS_SQL = """
WITH p AS (
  SELECT a.word, b.word AS neighbour, list_cosine_similarity(a.vector, b.vector) AS similarity
  FROM word_vectors a JOIN word_vectors b ON a.word <> b.word
), r AS (
  SELECT *, row_number() OVER (PARTITION BY word ORDER BY similarity DESC, neighbour ASC) AS rank FROM p
)
SELECT word, rank::INTEGER AS rank, neighbour, similarity FROM r WHERE rank <= 5
"""


def near_duplicate_lines(labelled_lines: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``line_id_a, line_id_b, jaccard``: well-formed training lines whose token sets nearly match."""
    lines = labelled_lines.where(is_well_formed("value")).select(
        "line_id", message_of("value").alias("message")
    )
    lines = lines.withColumn("tokens", tokenize("message"))
    return near_duplicate_pairs(lines, "line_id", "message", "tokens", threshold=threshold)


def run_near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of training lines with Jaccard >= 0.8; reads its tables from ``data_dir``."""
    return near_duplicate_lines(read_table(spark, data_dir, "labelled_lines"))


NEAR_DUPLICATE_LINES_SQL = f"""
WITH c AS (
  SELECT line_id, msg, list_distinct(list_filter(string_split(msg, ' '), lambda x: x <> '')) AS s
  FROM ({LABELLED_CORPUS_SQL})
), d AS (SELECT * FROM c WHERE len(s) >= 3)
SELECT a.line_id AS line_id_a, b.line_id AS line_id_b,
       len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) AS jaccard
FROM d a JOIN d b ON a.line_id < b.line_id AND a.msg <> b.msg
WHERE len(list_intersect(a.s, b.s)) / len(list_distinct(list_concat(a.s, b.s))) >= 0.8
"""


# --- approximate summaries -------------------------------------------------------------


def approx_distinct_tokens_per_job(log_lines: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """``job_id, distinct_tokens``: HyperLogLog++ estimates (about 1% relative error).

    Jobs whose estimate is small are recounted exactly, so a job with few
    distinct tokens gets an exact answer; only those jobs' tokens take the
    exact path.
    """
    tokens = line_tokens(log_lines, "job_id").select("job_id", F.explode_outer("tokens").alias("token"))
    approx = tokens.groupBy("job_id").agg(F.approx_count_distinct("token", rsd).alias("estimate"))
    checkpoint_root(log_lines.sparkSession)
    approx = approx.checkpoint(eager=True)
    small = approx.where(F.col("estimate") <= exact_below).select("job_id")
    exact = (
        tokens.join(small, "job_id")
        .where(F.col("token").isNotNull())
        .select("job_id", "token")
        .distinct()
        .groupBy("job_id")
        .agg(F.count(F.lit(1)).alias("exact"))
    )
    return approx.join(exact, "job_id", "left").select(
        "job_id",
        F.when(F.col("estimate") <= exact_below, F.coalesce(F.col("exact"), F.lit(0)))
        .otherwise(F.col("estimate"))
        .cast("bigint")
        .alias("distinct_tokens"),
    )


def run_approx_distinct_tokens_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct tokens per job (exact when small); reads its tables from ``data_dir``."""
    return approx_distinct_tokens_per_job(_lines(spark, data_dir))


def approx_line_length_quantiles(log_lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``job_id, p50, p90, p99`` of line length in code points (rank error about 1/accuracy)."""
    d = distinct_lines(log_lines).where(F.col("value").isNotNull())
    q = F.percentile_approx(F.char_length("value"), [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("job_id").agg(q.alias("q")).select(
        "job_id",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def run_approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, p90 and p99 line length per job; reads its tables from ``data_dir``."""
    return approx_line_length_quantiles(_lines(spark, data_dir))


def approx_top_tokens(log_lines: DataFrame, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """``token, occurrences``: tokens holding at least ``share`` of all tokens (counts within ``error``)."""
    return heavy_hitters(line_tokens(log_lines), "tokens", share=share, error=error)


def run_approx_top_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens holding at least 1% of all tokens; reads its tables from ``data_dir``."""
    return approx_top_tokens(_lines(spark, data_dir))

