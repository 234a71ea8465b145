"""How quality filters act on each other: what every filter removes in every order of the filters.

Each document gets the set of filters it fails. Filters that look at one
document are expressions; repeats of an earlier document come from a
left-semi join of the table with itself. The failures are united per
document, and counts per combination of failures answer for every order of
the filters without applying any of them again.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, text_of

REPEATS = "E"  # the filter that compares documents


def text_failures(text: Column) -> dict[str, Column]:
    """Filters on one text, true where it fails; words are runs without ASCII white space."""
    words = F.array_remove(F.split(text, "[ \t-\r]+"), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def earlier_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``doc_id, digest, text`` whose text is that of a smaller id.

    The other side of the join holds each text once, with its smallest id, so
    no group of copies is compared pair by pair.
    """
    first = docs.groupBy("digest", "text").agg(F.min("doc_id").alias("first_id"))
    first = first.select(F.col("digest").alias("first_digest"), F.col("text").alias("first_text"), "first_id")
    same = (F.col("digest") == F.col("first_digest")) & (F.col("text") == F.col("first_text"))
    return docs.join(first, same & (F.col("first_id") < F.col("doc_id")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, failed, n, good, toxic``: documents per part and set of failed filters, with those labelled so.

    ``failed`` has bit ``i`` for the ``i``-th filter in the order of their letters.
    """
    keyed = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), text_of().alias("text"))
    keyed = keyed.withColumn("digest", F.xxhash64("text"))
    own = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures(F.col("text")).values()))
    singles = keyed.select("doc_id", "part", "digest", own.alias("failed"), F.lit(1).alias("n"))
    repeats = earlier_copies(keyed.select("doc_id", "part", "digest", "text")).select(
        "doc_id", "part", "digest", F.lit(1 << 4).alias("failed"), F.lit(0).alias("n")
    )
    per_document = singles.unionByName(repeats).groupBy("doc_id", "part", "digest")
    per_document = per_document.agg(F.bit_or("failed").alias("failed"), F.sum("n").alias("n"))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (
        per_document.join(marks, "doc_id", "left")
        .groupBy("part", "failed")
        .agg(F.sum("n").alias("n"), *(F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c) for c in ("good", "toxic")))
    )


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each filter keeps and removes in every order: one row per part, order of filters and step.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id, quality,
    toxic``; other columns are ignored. Parts are sources, null being ''. The
    counts are ``kept`` after the step, ``removed`` by it, ``redundant`` (fails
    this filter, removed earlier), ``unique_fails`` (fails this filter only),
    ``good_lost`` and ``toxic_lost`` (removed by it and labelled so), and
    ``shapley``: what the filter removes, summed over all orders. A null text
    is empty. Rows that repeat an id count each, and are no copies of each
    other; rows without an id are no copies either. An empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    letters = [*text_failures(F.lit("")), REPEATS]
    bit = {x: 1 << i for i, x in enumerate(letters)}
    steps = [
        ("".join(order), at + 1, sum(bit[x] for x in order[:at]), bit[order[at]])
        for order in permutations(letters)
        for at in range(len(letters))
    ]
    orders = len(steps) // len(letters)
    places = sorted({(earlier, own) for _, _, earlier, own in steps})  # a step's counts depend on nothing else
    places = F.array(*(F.struct(F.lit(earlier).alias("earlier"), F.lit(own).alias("own")) for earlier, own in places))
    steps = spark.createDataFrame(steps, "filter_order STRING, step INT, earlier INT, own INT")

    fails = F.col("failed").bitwiseAND(F.col("own")) != 0
    passed = F.col("failed").bitwiseAND(F.col("earlier")) == 0
    counts = {
        "kept": ("n", passed & ~fails),
        "removed": ("n", passed & fails),
        "redundant": ("n", ~passed & fails),
        "unique_fails": ("n", F.col("failed") == F.col("own")),
        "good_lost": ("good", passed & fails),
        "toxic_lost": ("toxic", passed & fails),
    }
    # of the filters a document fails, each comes first in the same number of orders
    first_in = F.lit(orders) / F.bit_count("failed")
    found = failure_counts(docs, labels).select("*", F.inline(places)).groupBy("part", "earlier", "own")
    found = found.agg(
        *(F.sum(F.when(where, F.col(value)).otherwise(0)).alias(name) for name, (value, where) in counts.items()),
        F.sum(F.when(fails, F.col("n") * first_in.cast("long")).otherwise(0)).alias("shapley"),
    )
    return found.join(F.broadcast(steps), ["earlier", "own"]).select("part", "filter_order", "step", *counts, "shapley")


def run_audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per source."""
    return audit_filters(documents_of(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))
