"""The stages from raw documents to packed sequences, one after the other, on made-up documents with odd rows."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from test_operators import made_up_text

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, words INT, fingerprint INT"
ITEM = made_up_text(40, 900)


def documents():
    """Made-up documents by kind; insults stand for the words that mark toxic texts."""
    rng = random.Random(2)
    insults = ["grumblor", "snotrick", "wexlump"]
    toxic = {i: made_up_text(60, i) + " " + " x ".join(rng.sample(insults, 2)) for i in range(0, 300, 4)}
    clean = {i: made_up_text(60, i) for i in range(300) if i % 4}
    other = {
        1000: None, 1001: "", 1002: clean[1], 1003: clean[2].upper(), 1004: made_up_text(50, 901) + " " + ITEM + " end",
        1005: made_up_text(50, 902) + " mail jo.24@mail.example.com", 1006: made_up_text(9000, 903),  # made-up address
    }
    return toxic, clean, other


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    toxic, clean, _ = documents()
    folder = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, 1, int(i in toxic)) for i in (*toxic, *clean)] + [(None, None, None), (1000, 0, None)]
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    items = [(1, ITEM), (2, None), (2, None)]
    spark.createDataFrame(items, "item_id BIGINT, text STRING").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_every_stage_does_its_part_and_keeps_the_rest(spark, tables):
    toxic, clean, other = documents()
    rows = [(i, t, None, "s", None if t is None else len(t), "x", 1, 2) for i, t in {**toxic, **clean, **other}.items()]
    rows.append(rows[100])  # a row that occurs twice
    docs, kept = spark.createDataFrame(rows, SCHEMA), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, tables), "stage")
        kept[name] = {r.doc_id: r for r in docs.collect()}
        if name != "packing":
            assert docs.schema == spark.createDataFrame([], SCHEMA).schema

    lost = set(toxic) - set(kept["toxicity"])
    assert len(lost) > 0.9 * len(toxic) and set(kept["toxicity"]) >= set(clean) | set(other)
    # of the null and the empty text, and of each text and its copies, the smallest id stays
    assert set(kept["toxicity"]) - set(kept["near_duplicates"]) == {1001, 1002, 1003}
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {1004}
    before, after = kept["decontamination"], kept["personal_data"]
    assert {i for i in before if before[i].text != after[i].text} == {1005} and after[1000].text is None
    assert "jo.24@" not in after[1005].text and all(r.text is None or r.n_chars == len(r.text) for r in after.values())
    assert set(kept["packing"]) == set(after)
    pieces = docs.groupBy("doc_id").agg(F.sum("length").alias("n"), F.max("doc_tokens").alias("tokens"))
    assert pieces.where(f"doc_id <> {rows[-1][0]} AND n <> tokens").isEmpty() and pieces.where("doc_id = 1006 AND n > 8192").count() == 1


def test_no_documents_make_no_sequences(spark, tables):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), tables).count() == 0
