"""Finding benchmark items inside training documents by spaced-seed hashing.

A seed hashes five words of a short window and ignores the others, so a
passage still shares seeds with its source after words were replaced. Every
window of every document is hashed under a few fixed masks and joined to the
seeds of the benchmark; around each hit the whole item is then compared with
the document word by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, text_of

WHITE_SPACE = " \t\n\x0b\f\r"
# Word positions each mask looks at; between them they survive a replaced word at any spacing.
MASKS = ((0, 1, 2, 3, 5), (0, 1, 3, 4, 6), (0, 2, 3, 6, 7))
SPAN = 1 + max(max(m) for m in MASKS)
SEEDS_PER_BLOCK = 500_000  # benchmark seeds sent to every task at once, some 20 MB


def _words(column: str = "text") -> Column:
    return F.split(F.trim(F.lower(text_of(column)), F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+")


def _seeds(texts: DataFrame) -> DataFrame:
    """One row per window and mask: the columns of ``texts`` (with ``words``), ``at`` and ``seed``."""
    windows = F.when(F.size("words") >= SPAN, F.sequence(F.lit(0), F.size("words") - SPAN))
    placed = texts.select("*", F.explode(windows).alias("at"))
    hashes = [F.xxhash64(F.lit(i), *(F.col("words")[F.col("at") + p] for p in mask)) for i, mask in enumerate(MASKS)]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8) -> DataFrame:
    """``doc_id, item_id, overlap, start``: benchmark items that occur in documents.

    An item occurs where at least ``overlap`` of its words stand in the
    document at the same distances (letter case and white space aside);
    ``start`` is the word it begins at, and the best place per document and
    item is returned. Null and empty texts match nothing, nor do items shorter
    than a window, which ordinary phrases would match. Repeated rows act as
    one; a null id is an id of its own; other columns are ignored.

    The documents never move: the benchmark's seeds go to them in blocks of a
    fixed size, one pass over the documents per block.
    """
    items = stored(benchmark.select("item_id", _words().alias("item")).distinct(), "benchmark")
    windows = _seeds(items.withColumnRenamed("item", "words"))
    seeds = stored(
        windows.select("seed", "item_id", F.col("at").alias("item_at"), F.size("words").alias("length")), "benchmark"
    )
    blocks = 1 + seeds.count() // SEEDS_PER_BLOCK
    windows = _seeds(docs.select("doc_id", _words().alias("words")))

    def hits(block: int) -> DataFrame:
        part = F.broadcast(seeds.where(F.pmod("seed", F.lit(blocks)) == block))
        start = F.col("at") - F.col("item_at")
        passage = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.col("length") + F.least(start, F.lit(0)))
        return windows.join(part, "seed").select("doc_id", "item_id", start.alias("start"), passage.alias("passage"))

    # an item that is there hits at most of its windows; one row per place goes on
    found = reduce(DataFrame.union, (hits(b) for b in range(blocks)))
    places = found.groupBy("doc_id", "item_id", "start").agg(F.first("passage").alias("passage"))
    cut_off = F.least("start", F.lit(0))  # words of the item before the document begins
    same = F.filter(
        F.sequence(F.lit(0), F.size("item") - 1), lambda i: F.get("passage", i + cut_off) == F.get("item", i)
    )
    compared = places.join(items, "item_id").withColumn("overlap", F.size(same) / F.size("item"))
    best = F.max(F.struct("overlap", (-F.col("start")).alias("back")))
    return (
        compared.where(F.col("overlap") >= overlap)
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", "best.overlap", (-F.col("best.back")).alias("start"))
    )


def drop_leaked(docs: DataFrame, benchmark: DataFrame, overlap: float = 0.8) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs; all columns stay."""
    leaked = find_leaks(docs, benchmark, overlap).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(*docs.columns)


def run_find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark, with the item and its place."""
    return find_leaks(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
