"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint has 64 bits, each the majority vote of that bit in
the hashes of its word shingles. Two documents are linked when their
fingerprints differ in at most ``radius`` bits.

Candidates come from tables that each look at a subset of the bits. The
subsets are built so that no choice of ``radius`` bits touches all of them:
any pair within the radius agrees on every bit of some table, so no link is
lost. Fingerprints that share a table's bits are then linked through the
fingerprints between them, a bounded number for each one, so no group of near
copies is ever compared pair by pair.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, text_of
from textsift.llm.components import connected_components

BITS = 64


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def simhash(docs: DataFrame, shingle: int = 3, column: str = "text", seed: int = 42) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as BIGINT) of every row.

    Letters A-Z count as lower case; words are runs without ASCII white space;
    a text of fewer than ``shingle`` words is one shingle, and one without
    words has fingerprint 0. A bit is set when it is set in over half of the
    shingles' XXH64 hashes, repeats included.
    """

    def of(text: str) -> int:
        from itertools import repeat

        import xxhash

        words = text.encode().lower().split()
        if not words:
            return 0
        grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(seed)), "<u8")
        votes = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 65_536):
            part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
            votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            marks = pa.array([of(x.as_py()) for x in batch.column("text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), marks], ["doc_id", "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), text_of(column).alias("text"))
    return texts.mapInArrow(run, "doc_id BIGINT, fingerprint BIGINT")


def covering_masks(radius: int) -> list[int]:
    """Bit masks of which, for any ``radius`` bits, at least one holds none of them.

    Every bit gets a non-zero vector of ``radius + 1`` binary digits, and every
    such vector v a mask of the bits whose vectors have an odd product with v.
    Any ``radius`` vectors leave some v orthogonal to all of them.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << b for b in range(BITS) if bin((b % n + 1) & v).count("1") % 2) for v in range(1, n + 1)]


def fingerprint_links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """``fingerprint, hub`` links that connect exactly what links within ``radius`` bits connect.

    ``fingerprints`` holds distinct values. Two fingerprints are within the
    radius if and only if a value lies within half of it from one and the rest
    from the other, so candidates that meet at such a value are linked to the
    smallest of the nearer ones there.
    """
    if not 0 <= radius <= 3:
        raise ValueError("radius must be 0 to 3: the values around a fingerprint grow with its power")
    masks = F.array(*(F.lit(_signed(m)) for m in covering_masks(radius)))
    keyed = fingerprints.select("fingerprint", F.posexplode(masks).alias("table", "mask"))
    keyed = keyed.select("fingerprint", "table", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key"))
    shared = keyed.groupBy("table", "key").agg(F.min("fingerprint").alias("a"), F.max("fingerprint").alias("b"))
    candidates = keyed.join(shared.where("a <> b"), ["table", "key"], "left_semi").select("fingerprint").distinct()

    near, far = radius // 2, radius - radius // 2
    steps = [sum(1 << b for b in bits) for k in range(far + 1) for bits in combinations(range(BITS), k)]
    steps = F.array(*(F.struct(F.lit(_signed(x)).alias("bits"), F.lit(bin(x).count("1") <= near).alias("near")) for x in steps))
    around = candidates.select("fingerprint", F.explode(steps).alias("step")).select(
        F.col("fingerprint").bitwiseXOR(F.col("step.bits")).alias("between"), "fingerprint", "step.near"
    )
    # at most one fingerprint per step lies around a value, so these lists are short
    meeting = around.groupBy("between").agg(
        F.min(F.when(F.col("near"), F.col("fingerprint"))).alias("hub"), F.collect_list("fingerprint").alias("members")
    )
    return (
        meeting.where("hub IS NOT NULL AND size(members) > 1")
        .select(F.explode("members").alias("fingerprint"), "hub")
        .where("fingerprint <> hub")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row; the last is the smallest id reachable over links.

    Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with one id count as one document if their texts are equal; a null
    id stays and gets its component's smallest id, if any. Other columns are
    ignored.
    """
    marked = stored(simhash(docs, shingle), "simhash")
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "simhash")
    roots = connected_components(fingerprint_links(distinct.select("fingerprint"), radius))
    labelled = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    components = labelled.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, the one with the smallest id.

    Keeps every column. Rows without an id cannot be told apart and stay.
    """
    found = near_duplicates(docs, shingle, radius)
    extra = found.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def run_group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint as 16 hexadecimal digits and its group of near duplicates."""
    found = near_duplicates(documents_of(spark, data_dir))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
