"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all documents that the
stage before it kept and returns documents with the same columns; the last
one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, tokenizer_path
from textsift.llm.decontaminate import drop_leaked
from textsift.llm.packing import pack_documents
from textsift.llm.pii import new_key, replace_personal_data
from textsift.llm.simhash import drop_near_duplicates
from textsift.llm.toxicity import fit_toxicity, toxicity_score


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Drop documents that the toxicity models, fitted on the labelled ones, score at ``threshold`` or more."""
    model = fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.where(toxicity_score(model) < threshold)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints of three-word shingles link at two bits."""
    return drop_near_duplicates(docs, shingle=3, radius=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str, key: bytes | None = None) -> DataFrame:
    """Replace personal data by surrogates, with a key of this run's own if none is given, and update the length column."""
    return replace_personal_data(docs, key or new_key()).withColumn("n_chars", F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables; each stage's result is written before the next."""
    docs = documents_of(spark, data_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
