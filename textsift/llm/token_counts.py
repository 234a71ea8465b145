"""Token counts with a digest cache: every distinct text is encoded once per tokenizer.

Counts are stored under two digests, that of the text and that of the
tokenizer (its file and its library's version). A run joins its texts'
digests to the stored counts, encodes one copy of each text that is missing
and appends the new counts, so a later run over a grown corpus pays only for
texts it has not seen.
"""

from __future__ import annotations

import hashlib
from importlib.metadata import version

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, read_bytes, text_of, tokenizer_path
from textsift.session import fresh_folder

CACHE_SCHEMA = "text_digest STRING, n_tokens BIGINT, tokenizer_digest STRING"
TEXTS_PER_CALL = 64


def _library(file_name: str) -> str:
    return "sentencepiece" if file_name.endswith(".model") else "tokenizers"


def tokenizer_digest(path: str) -> str:
    """Digest of a tokenizer: a new file or library version makes a new one."""
    library = _library(path)
    return hashlib.sha256(read_bytes(path) + f"{library} {version(library)}".encode()).hexdigest()


def _encoder(model: bytes, library: str):
    """A function from a list of texts to their token counts, without added tokens."""
    if library == "sentencepiece":
        import sentencepiece

        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)]
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_str(model.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(e.ids) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def encode_counts(texts: DataFrame, tokenizer_file: str) -> DataFrame:
    """``text_digest, n_tokens`` of every row of ``text_digest, text``, encoded where it lies."""
    model, library = read_bytes(tokenizer_file), _library(tokenizer_file)

    def run(batches):
        import pyarrow as pa

        count = _encoder(model, library)
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_PER_CALL):
                part = batch.slice(start, TEXTS_PER_CALL)
                counts = pa.array(count(part.column("text").to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("text_digest"), counts], ["text_digest", "n_tokens"])

    return texts.select("text_digest", "text").mapInArrow(run, "text_digest STRING, n_tokens BIGINT")


def read_cache(spark: SparkSession, cache_path: str, digest: str) -> DataFrame:
    """``text_digest, n_tokens`` stored for one tokenizer; one row per text even after concurrent appends."""
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(cache_path)
        .where(F.col("tokenizer_digest") == digest)
        .groupBy("text_digest")
        .agg(F.max("n_tokens").alias("n_tokens"))
    )


def count_tokens(docs: DataFrame, tokenizer_file: str, cache_path: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every row of ``doc_id, text``.

    ``cache_path`` is a folder of stored counts, made on first use. A null
    text counts as empty (0 tokens); repeated rows and null ids stay, each
    with its count; other columns are ignored. Copies of a text meet in one
    row before they move, so a text that a third of the rows repeat costs
    one row per task.
    """
    spark = docs.sparkSession
    digest = tokenizer_digest(tokenizer_file)
    spark.createDataFrame([], CACHE_SCHEMA).write.partitionBy("tokenizer_digest").mode("append").parquet(cache_path)
    keyed = docs.select("doc_id", text_of().alias("text")).withColumn("text_digest", F.sha2("text", 256))
    missing = (
        keyed.select("text_digest", "text")
        .dropDuplicates(["text_digest"])
        .join(read_cache(spark, cache_path, digest), "text_digest", "left_anti")
    )
    new = encode_counts(missing, tokenizer_file).withColumn("tokenizer_digest", F.lit(digest))
    new.write.partitionBy("tokenizer_digest").mode("append").parquet(cache_path)
    return keyed.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest").join(
        read_cache(spark, cache_path, digest), "text_digest"
    ).select("doc_id", "n_bytes", "n_tokens")


def run_count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and whether it exceeds a 4096-token window, from a new cache."""
    counts = count_tokens(
        documents_of(spark, data_dir), tokenizer_path("piece_bpe_32k.model"), fresh_folder(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 4096)
