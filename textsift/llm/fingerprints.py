"""Compact document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once. The hash's high bits choose one of
``BINS`` bins, and every bin keeps its smallest hash. An empty bin copies the
first filled bin in an order of its own that is fixed for all texts (optimal
densification), so that fingerprints of short texts stay comparable. Only four
bits of each bin are stored, as one hexadecimal digit; the share of equal
digits is corrected for those that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, text_of

SHINGLE = 5
BINS = 256  # a power of two
PROBES = 10  # bins an empty one looks at before all filled ones are ranked
CHANCE = 1 / 16  # that two unrelated digits agree
WHITE_SPACE = " \t\n\x0b\f\r"


def _bin(h: Column) -> Column:
    """The bin of a hash, from its high bits; sorted hashes have sorted bins."""
    return F.shiftright(h, 65 - BINS.bit_length()).cast("int") + BINS // 2


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, the fingerprint of column ``text``: ``BINS`` hexadecimal digits.

    Words are separated by white space. A text of fewer than five words is one
    shingle, so all texts without words share one fingerprint, as do equal
    texts. Null counts as empty.
    """
    kept = df.columns
    words = F.split(F.trim(text_of(text), F.lit(WHITE_SPACE)), f"[{WHITE_SPACE}]+")
    w = F.col("_words")
    shingles = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - SHINGLE, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE))),
    )
    h = F.col("_hashes")
    smallest = F.filter(h, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(h, i - 1))))
    bins, found = F.col("_bins"), F.col("_smallest")
    values = F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.get(found, F.array_position(bins, b).cast("int") - 1)
    )
    # for every probe another permutation of the bins, so none is copied more often than others
    probes = [F.array(*(F.lit((b * (2 * t + 1) + 97 * t) % BINS) for b in range(BINS))) for t in range(1, PROBES + 1)]
    v = F.col("_values")
    first_of_all = lambda b: F.array_min(
        F.zip_with(bins, found, lambda x, d: F.struct(F.xxhash64(b, x).alias("rank"), d.alias("hash")))
    )["hash"]
    dense = F.transform(v, lambda x, b: F.coalesce(x, *(F.get(v, F.get(p, b)) for p in probes), first_of_all(b)))
    # hashed again with the bin, so that bins which hold one shingle's hash agree by chance independently
    digit = lambda x, b: F.lower(F.hex(F.xxhash64(x, b).bitwiseAND(F.lit(15))))
    return (
        df.withColumn("_words", words)
        .withColumn("_hashes", F.sort_array(shingles))
        .withColumn("_smallest", smallest)
        .withColumn("_bins", F.transform("_smallest", _bin))
        .withColumn("_values", values)
        .withColumn("_dense", dense)
        .select(*kept, F.array_join(F.transform("_dense", digit), "").alias(name))
    )


def likeness(a: str, b: str) -> Column:
    """Estimated share of shingles that two fingerprint columns' texts have in common, 0 to 1."""
    same = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: F.substring(a, i, 1) == F.substring(b, i, 1)))
    return F.greatest(F.lit(0.0), (same / BINS - CHANCE) / (1 - CHANCE))


def next_in_descending_order(ids: DataFrame) -> DataFrame:
    """Add ``next_id`` to distinct ``doc_id`` rows: the next smaller id, and for the smallest the largest.

    Ids are dealt by range, so each task orders its own share; only the ends
    of the shares, one row each, are ordered in one place.
    """
    dealt = stored(ids.repartitionByRange(F.col("doc_id")).withColumn("share", F.spark_partition_id()), "id-order")
    ends = dealt.groupBy("share").agg(F.max("doc_id").alias("largest"))
    below = F.lag("largest").over(Window.orderBy("share"))
    ends = ends.select("share", F.coalesce(below, F.lit(ends.agg(F.max("largest")).first()[0])).alias("below"))
    smaller = F.lag("doc_id").over(Window.partitionBy("share").orderBy("doc_id"))
    ordered = dealt.withColumn("smaller", smaller).join(F.broadcast(ends), "share")
    return ordered.select(*ids.columns, F.coalesce("smaller", "below").alias("next_id"))


def run_fingerprint_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they look.

    The copy's last third is replaced by the beginning of the next document in
    descending order of ids, which shows how far fingerprints follow an edit.
    """
    docs = documents_of(spark, data_dir).select("doc_id", text_of().alias("text"))
    lengths = docs.select("doc_id", F.char_length("text").alias("n_chars"))
    order = stored(next_in_descending_order(lengths), "id-order")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("owner"), third.alias("third"))
    heads = docs.join(wanted, "doc_id").select(
        F.col("owner").alias("doc_id"), "third", F.expr("substring(text, 1, third)").alias("head")
    )
    edited = docs.join(heads, "doc_id").select(
        "doc_id",
        "text",
        F.char_length("text").cast("long").alias("n_chars"),
        F.concat(F.expr("substring(text, 1, char_length(text) - third)"), F.col("head")).alias("edited"),
    )
    edited = edited.withColumn("edited_sha256", F.sha2("edited", 256))
    marked = add_fingerprint(add_fingerprint(edited, "text", "fingerprint"), "edited", "edited_fingerprint")
    marked = stored(marked.drop("text", "edited"), "fingerprints")
    following = marked.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return (
        marked.join(order.select("doc_id", "next_id"), "doc_id")
        .join(following, "next_id")
        .select(
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
            likeness("fingerprint", "next_fingerprint").alias("near_next"),
        )
    )
