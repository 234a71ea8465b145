from collections import Counter

import pytest

from conftest import assert_same, data_dir, duck_rows
from textsift.plans import features, training

CASES = [
    (features.run_embed_messages, features.EMBED_MESSAGES_SQL),
    (features.run_out_of_vocabulary_share, features.OUT_OF_VOCABULARY_SHARE_SQL),
    (features.run_mlp_score_fixed_weights, features.MLP_SCORE_FIXED_WEIGHTS_SQL),
    (features.run_similar_words, features.SIMILAR_WORDS_SQL),
    (features.run_near_duplicate_lines, features.NEAR_DUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_feature_reports_match_sql(spark, run, sql, folder):
    d = data_dir(folder)
    assert_same(run(spark, d), sql, d)


def test_embedding_example(spark):
    lines = spark.createDataFrame(
        [(1, 1, "a unknown"), (2, 1, None), (3, 1, "unknown"), (4, 1, ""), (5, 1, " ")],
        "line_id BIGINT, job_id BIGINT, value STRING",
    )
    vecs = spark.createDataFrame([("a", [2.0, 4.0]), ("", [1.0, 1.0])], "word STRING, vector ARRAY<DOUBLE>")
    got = {r.line_id: list(r.features) for r in features.embed_messages(lines, vecs).collect()}
    assert got[1] == [1.0, 2.0]
    assert got[2] == [0.0, 0.0] and got[3] == [0.0, 0.0] and got[5] == [0.0, 0.0]
    assert got[4] == [1.0, 1.0]  # '' is a token with a vector


def _true_token_counts(spark, d):
    rows = duck_rows(
        "SELECT job_id, CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
        "ELSE string_split(rtrim(value, ' '), ' ') END AS t FROM (SELECT DISTINCT ON (line_id) * FROM log_lines) "
        "WHERE value IS NOT NULL",
        d,
    )
    return rows


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_distinct_tokens_within_error(spark, folder):
    d = data_dir(folder)
    exact = {}
    for job, toks in _true_token_counts(spark, d):
        exact.setdefault(job, set()).update(toks)
    got = {r.job_id: r.distinct_tokens for r in features.run_approx_distinct_tokens_per_job(spark, d).collect()}
    jobs = {r[0] for r in duck_rows("SELECT DISTINCT job_id FROM log_lines", d)}
    assert set(got) == jobs
    for job in jobs:
        true = len(exact.get(job, ()))
        if true <= 100:
            assert got[job] == true
        else:
            assert abs(got[job] - true) <= 0.05 * true


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_top_tokens_within_error(spark, folder):
    d = data_dir(folder)
    counts = Counter(t for _, toks in _true_token_counts(spark, d) for t in toks)
    n = sum(counts.values())
    got = {r.token: r.occurrences for r in features.run_approx_top_tokens(spark, d).collect()}
    for tok, c in counts.items():
        if c >= 0.01 * n:
            assert tok in got
    for tok, est in got.items():
        assert counts[tok] >= 0.009 * n
        assert abs(est - counts[tok]) <= 0.001 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_approx_quantiles_within_rank_error(spark, folder):
    d = data_dir(folder)
    lengths = {}
    for job, n in duck_rows(
        "SELECT job_id, length(value) FROM (SELECT DISTINCT ON (line_id) * FROM log_lines) WHERE value IS NOT NULL", d
    ):
        lengths.setdefault(job, []).append(n)
    got = features.run_approx_line_length_quantiles(spark, d).collect()
    assert {r.job_id for r in got} == set(lengths)
    for r in got:
        xs = sorted(lengths[r.job_id])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in xs
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_fit_word_vectors_covers_vocabulary(spark):
    from textsift.plans import corpus

    d = data_dir("sf0.001")
    vecs = training.run_fit_word_vectors(spark, d).collect()
    vocab = {r.word for r in corpus.run_word_vocabulary(spark, d).collect()}
    assert {r.word for r in vecs} == vocab
    assert all(len(r.vector) == 200 for r in vecs)
    again = {r.word: list(r.vector) for r in training.run_fit_word_vectors(spark, d).collect()}
    assert again == {r.word: list(r.vector) for r in vecs}
