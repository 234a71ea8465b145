"""The paths taken when a side is too large to broadcast give the same results."""

from conftest import data_dir
from textsift.plans import features
from textsift.sources.tables import read_table


def test_embedding_with_a_shuffled_vector_table(spark):
    d = data_dir("odd")
    lines = read_table(spark, d, "log_lines")
    vecs = read_table(spark, d, "word_vectors")
    small = {r.line_id: list(r.features) for r in features.embed_messages(lines, vecs).collect()}
    # keep Spark from broadcasting the small test table
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = features.embed_messages(lines, vecs)
        import contextlib
        import io

        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            df.explain()
        assert "BroadcastExchange" not in out.getvalue()
        large = {r.line_id: list(r.features) for r in df.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert small.keys() == large.keys()
    for k in small:
        assert all(abs(a - b) < 1e-12 for a, b in zip(small[k], large[k]))
