"""Exact removal of long passages that occur more than once, byte by byte.

A byte goes when it lies in a string of ``length`` bytes that also starts
somewhere else. Every such string has an anchor, the place inside it with the
smallest hash, which depends on its bytes alone; so equal strings have equal
anchors. Strings that share an anchor in a document make one context, and
only contexts whose anchor occurs again are looked at further:

* equal contexts are repeated throughout;
* different contexts of one anchor go to one shard, whose suffixes are sorted
  by their first ``length`` bytes with Larsson and Sadakane's refinement:
  ranks by the first eight bytes are combined into ranks by 16, 32 and so on,
  for the suffixes that are not unique yet;
* anchors with more contexts than a shard holds are never brought together:
  equal strings start equally far from their anchor, so digests of ever
  narrower ranges of starts are counted until every string is decided.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, in_steps, stored, text_of

BYTES_PER_STEP = 2 << 20
SHARD_BYTES = 2 << 20
PARTS = 8  # ranges into which a range of starts is split
FILTER_BITS = 26  # a filter of numbers takes 2**FILTER_BITS bits; errors only cost work
MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)


def anchor_size(length: int) -> int:
    """Bytes hashed for an anchor: 32, doubled up to a third of ``length``. Long anchors seldom stand in different passages."""
    return 32 << max(0, (length // 96).bit_length() - 1)


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First start, number of starts, anchor hash and bytes before the anchor of every run of strings that share one.

    ``data`` holds texts one after the other, ``ends`` where each ends.
    """
    none = (np.zeros(0, np.int64),) * 4
    if len(data) < length:
        return none
    eight = np.ndarray((len(data) - 7,), "<u8", data.tobytes(), strides=(1,))
    size = 32
    h = np.zeros(len(data) - size + 1, np.uint64)
    for i, mix in enumerate(MIX):
        h = (h ^ eight[8 * i : 8 * i + len(h)]) * np.uint64(mix)
        h ^= h >> np.uint64(29)
    while size < anchor_size(length):  # the hash of twice as many bytes, from those of its halves
        h = (h[:-size] ^ (h[size:] >> np.uint64(7))) * np.uint64(MIX[0])
        h ^= h >> np.uint64(29)
        size *= 2
    grams, window = len(h), length - size + 1
    # the hash's high bits and the place, so that the smallest is the leftmost of equal ones
    place = (h & ~np.uint64((1 << 32) - 1)) | np.arange(grams, dtype=np.uint64)
    rows = -(-grams // window)
    padded = np.full(rows * window, np.iinfo(np.uint64).max)
    padded[:grams] = place
    padded = padded.reshape(rows, window)
    ahead = np.minimum.accumulate(padded, axis=1).reshape(-1)
    behind = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    count = len(data) - length + 1
    at = np.minimum(behind[:count], ahead[window - 1 : window - 1 + count]) & np.uint64((1 << 32) - 1)
    sizes = np.diff(ends, prepend=0)
    left = np.repeat(ends, sizes)[:count] - np.arange(count)
    starts = np.flatnonzero(left >= length)
    if len(starts) == 0:
        return none
    at = at[starts].astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (np.diff(at) != 0) | (np.diff(starts) != 1)]))
    return starts[new], np.diff(np.append(new, len(starts))), h[at[new]].view(np.int64), at[new] - starts[new]


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """For each of ``starts``, whether its ``length`` bytes also begin at another of them."""
    n = len(data)
    eight = np.ndarray((n,), "<u8", data.tobytes() + bytes(8), strides=(1,))
    rank = np.unique(eight, return_inverse=True)[1].astype(np.int64)
    depth, active = 8, np.arange(n)
    while 2 * depth <= length:
        # suffixes alone in their rank stay alone; the others are split by what follows
        active = active[np.bincount(rank, minlength=n)[rank[active]] > 1]
        after = np.where(active + depth < n, rank[np.minimum(active + depth, n - 1)] + 1, 0)
        key = rank[active] * (n + 1) + after
        order = np.argsort(key)
        key = key[order]
        first = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
        # the first suffix of each new group names it, so names never clash with those of the rest
        name = active[order][np.flatnonzero(first)][np.cumsum(first) - 1] if len(key) else key
        rank = rank.copy()
        rank[active[order]] = name + n
        rank = np.unique(rank, return_inverse=True)[1]
        depth *= 2
    key = rank[starts].astype(np.int64) * (n + 1) + rank[starts + length - depth]
    _, back, count = np.unique(key, return_inverse=True, return_counts=True)
    return count[back] > 1


def _joined(texts) -> tuple[np.ndarray, np.ndarray]:
    import pyarrow.compute as pc

    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)).astype(np.int64)
    return np.frombuffer(b"".join(texts.cast("binary").to_pylist()), np.uint8), ends


def _bit_map(numbers: DataFrame) -> np.ndarray:
    """A bit map of the column ``number``, 64 bits to an element."""
    slot = F.col("number").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = numbers.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(number & 63 AS INT)))").alias("bits")
    )
    found = words.toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return out


def _in_bit_map(numbers: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = numbers & ((1 << FILTER_BITS) - 1)
    return (bits[slot >> 6] >> (slot & 63)) & 1 == 1


def _anchor_filter(keyed: DataFrame, length: int) -> np.ndarray:
    """A bit map of the anchors that occur more than once, as packed bytes."""

    def run(batches):
        import pyarrow as pa

        for step in (s for batch in batches for s in in_steps(batch, BYTES_PER_STEP)):
            yield pa.RecordBatch.from_arrays([pa.array(anchors(*_joined(step.column("text")), length)[2])], ["anchor"])

    seen = keyed.select("text").mapInArrow(run, "anchor BIGINT").groupBy("anchor").count().where("count > 1")
    return _bit_map(seen.select(F.col("anchor").alias("number")))


def _contexts(keyed: DataFrame, length: int, repeated: np.ndarray) -> DataFrame:
    """``key, start, anchor, before, digest, context`` of every run of strings whose anchor may occur again."""
    filter_ = keyed.sparkSession.sparkContext.broadcast(repeated)

    def run(batches):
        import pyarrow as pa

        bits = filter_.value
        for step in (s for batch in batches for s in in_steps(batch, BYTES_PER_STEP)):
            data, ends = _joined(step.column("text"))
            start, n, anchor, before = anchors(data, ends, length)
            keep = _in_bit_map(anchor, bits)
            start, n, anchor, before = start[keep], n[keep], anchor[keep], before[keep]
            doc = np.searchsorted(ends, start, "right")
            context = [data[a : a + m + length - 1].tobytes() for a, m in zip(start.tolist(), n.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    step.column("key").take(pa.array(doc)),
                    pa.array(start - np.where(doc > 0, ends[doc - 1], 0)),
                    pa.array(anchor),
                    pa.array(before, pa.int32()),
                    pa.array([hashlib.blake2b(c, digest_size=16).digest() for c in context], pa.binary()),
                    pa.array(context, pa.binary()),
                ],
                ["key", "start", "anchor", "before", "digest", "context"],
            )

    return keyed.select("key", "text").mapInArrow(
        run, "key STRING, start BIGINT, anchor BIGINT, before INT, digest BINARY, context BINARY"
    )


def _shard_spans(length: int):
    """A function from rows ``anchor, digest, context``, sorted by anchor, to repeated spans of each context."""

    def spans(rows):
        import pyarrow as pa

        contexts = [r[2] for r in rows]
        sizes = np.array([len(c) for c in contexts])
        first = np.cumsum(sizes) - sizes
        n = sizes - length + 1
        of = np.repeat(np.arange(len(rows)), n)
        starts = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n) + first[of]
        hit = repeated_starts(np.frombuffer(b"".join(contexts), np.uint8), starts, length)
        at, of = (starts - first[of])[hit], of[hit]
        new = np.concatenate([[True], (np.diff(of) != 0) | (np.diff(at) > length)])[: len(at)]
        last = np.concatenate([new[1:], [True]])[: len(at)]
        which = [rows[i] for i in of[new]]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([r[0] for r in which], pa.int64()),
                pa.array([r[1] for r in which], pa.binary()),
                pa.array(at[new]),
                pa.array(at[last] + length),
            ],
            ["anchor", "digest", "low", "high"],
        )

    def run(batches):
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "digest", "context"))):
                if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield spans(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield spans(rows)

    return run


def _parts(length: int, step: int):
    """A function from contexts and the ranges of ``step`` starts open in each to their ``PARTS`` parts.

    Starts count from the farthest one before the anchor. ``core`` identifies
    the bytes that all strings of a part have in common, ``whole`` those that
    any of the context's strings in it covers, from ``low`` to ``high``.
    """

    inner, farthest = step // PARTS, length - anchor_size(length)

    def run(batches):
        import pyarrow as pa

        def name(data, low, high):
            return hashlib.blake2b(data, digest_size=16, salt=b"%d %d" % (low, high)).digest()

        names = ["anchor", "before", "digest", "context", "ranges"]
        for batch in batches:
            rows = []
            for anchor, before, digest, context, ranges in zip(*(batch.column(c).to_pylist() for c in names)):
                zero = farthest - before
                stop = zero + len(context) - length + 1
                for first in (x for r in ranges for x in range(r, r + step, inner)):
                    end = first + inner
                    low, high = max(first, zero), min(end, stop)
                    if low < high:
                        core = name(context[end - 1 - zero : first + length - zero], first, end)
                        span = low - zero, high - 1 - zero + length
                        rows.append((anchor, digest, first, *span, core, name(context[slice(*span)], low, high)))
            types = [pa.int64(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["anchor", "digest", "first", "low", "high", "core", "whole"],
            )

    return run


def _counted_spans(different: DataFrame, length: int) -> DataFrame:
    """``anchor, digest, low, high``: repeated spans of different contexts, however many share an anchor.

    A part that occurs again as a whole is repeated. Parts that only have
    their core in common are split further, one of each kind.
    """
    different = stored(different, "contexts", "zstd")
    step, found = PARTS, None
    while step < length - anchor_size(length) + 1:
        step *= PARTS
    open_ = different.withColumn("ranges", F.array(F.lit(0)))
    while True:
        parts = open_.mapInArrow(
            _parts(length, step),
            "anchor BIGINT, digest BINARY, first INT, low BIGINT, high BIGINT, core BINARY, whole BINARY",
        )
        parts = stored(parts, "parts")
        one = F.min(F.struct("anchor", "digest", "first")).alias("one")
        kinds = stored(parts.groupBy("core", "whole").agg(F.count("*").alias("n"), one), "parts")
        again = parts.join(kinds.where("n > 1").select("whole"), "whole", "left_semi")
        again = again.select("anchor", "digest", "low", "high")
        found = again if found is None else found.union(again)
        if step == PARTS:
            return found
        shared = stored(kinds.groupBy("core").count().where("count > 1").select("core"), "parts")
        ranges = kinds.join(shared, "core", "left_semi").select("one.*")
        ranges = ranges.groupBy("anchor", "digest").agg(F.collect_list("first").alias("ranges"))
        open_, step = different.join(stored(ranges, "parts"), ["anchor", "digest"]), step // PARTS


def _one_of_each(contexts: DataFrame, copies: DataFrame) -> DataFrame:
    """A row of every context that shares its anchor with a different one, and a few rows besides.

    ``copies`` names the row to take in ``number``. Rows are chosen where they
    lie, so the bytes of other copies are never moved.
    """
    mixed = copies.groupBy("anchor").count().where("count > 1")
    bits = contexts.sparkSession.sparkContext.broadcast(_bit_map(copies.join(mixed, "anchor", "left_semi").select("number")))

    @F.pandas_udf("boolean")
    def chosen(numbers: pd.Series) -> pd.Series:
        return pd.Series(_in_bit_map(numbers.to_numpy(), bits.value))

    return contexts.where(chosen(_row_number()))


def _row_number():
    return F.xxhash64("key", "start")


def _by_size(contexts: DataFrame, copies: DataFrame, shard_bytes: int) -> tuple[DataFrame, DataFrame | None]:
    """The different contexts of anchors that fit a shard, and those of anchors that do not, if there are any."""
    mixed = copies.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("size").alias("bytes")).where("kinds > 1")
    mixed = stored(mixed, "anchors")

    def of(chosen):
        found = contexts.select("anchor", "before", "digest", "context").join(chosen.select("anchor"), "anchor", "left_semi")
        return found.dropDuplicates(["anchor", "digest"])

    large = mixed.where(F.col("bytes") > shard_bytes)
    return of(mixed.where(F.col("bytes") <= shard_bytes)), None if large.isEmpty() else of(large)


def repeated_spans(keyed: DataFrame, length: int = 400, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``key, spans``: for every text with repeated strings, the byte ranges they cover, in order.

    ``keyed`` has ``key, text``, with no null; rows of one key must be equal.
    Only contexts of anchors with at most ``shard_bytes`` of them are sorted together.
    """
    contexts = stored(_contexts(keyed, length, _anchor_filter(keyed, length)), "contexts", "zstd")
    copies = contexts.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.max(F.octet_length("context")).alias("size"), F.min(_row_number()).alias("number")
    )
    copies = stored(copies, "contexts")
    small, large = _by_size(_one_of_each(contexts, copies), copies, shard_bytes)
    small = small.select("anchor", "digest", "context").repartition("anchor").sortWithinPartitions("anchor")
    partly = small.mapInArrow(_shard_spans(length), "anchor BIGINT, digest BINARY, low BIGINT, high BIGINT")
    if large is not None:
        partly = partly.union(_counted_spans(large, length))
    partly = stored(partly, "spans")
    known = copies.where("n > 1").select("anchor", "digest", F.lit(0).cast("long").alias("low"), F.col("size").cast("long").alias("high"))
    single = partly.join(copies.where("n = 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    placed = contexts.select("key", "start", "anchor", "digest").join(known.union(single), ["anchor", "digest"])
    span = F.struct((F.col("start") + F.col("low")).alias("low"), (F.col("start") + F.col("high")).alias("high"))
    return placed.groupBy("key").agg(F.sort_array(F.collect_set(span)).alias("spans"))


def _packed(batches):
    """Rows ``doc_id, key, text`` with the text compressed, as whole texts are moved to their spans."""
    import pyarrow as pa
    import pyarrow.compute as pc

    zstd = pa.Codec("zstd")
    for batch in batches:
        texts = batch.column("text").cast(pa.binary())
        packed = [zstd.compress(t.as_buffer(), asbytes=True) for t in texts]
        columns = [batch.column("doc_id"), batch.column("key"), pc.binary_length(texts).cast(pa.int64()), pa.array(packed, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "key", "n_bytes", "packed"])


def _without(texts, spans):
    """The bytes that remain of each text, the number removed and the number of separate removed runs."""
    for data, ranges in zip(texts, spans):
        end, kept, runs = 0, [], 0
        first = 0
        for r in ranges or ():
            if r["low"] > end or runs == 0:
                kept.append(data[first : r["low"]])
                runs += 1
            end = first = max(end, r["high"])
        kept = b"".join([*kept, data[first:]])
        yield kept, len(data) - len(kept), runs


def remove_repeated(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, kept, n_removed, n_spans`` of every row of ``doc_id, text``.

    ``kept`` holds the bytes that remain, concatenated; a character may be cut
    where a repeated string begins or ends inside it. Null counts as empty,
    and texts shorter than ``length`` stay whole. Repeated rows are copies of
    each other and lose what they share; other columns are ignored.
    """
    plain = docs.select("doc_id", text_of().alias("text"))
    digest = F.sha2(F.concat_ws("|", F.col("doc_id").cast("string"), "text"), 256)
    # half the digest, written briefly, as every context carries it
    keyed = plain.select(F.col("doc_id").cast("long"), F.base64(F.unhex(F.substring(digest, 1, 32))).alias("key"), "text")
    packed = keyed.mapInArrow(_packed, "doc_id BIGINT, key STRING, n_bytes BIGINT, packed BINARY")
    joined = packed.join(repeated_spans(keyed, length), "key", "left").select("doc_id", "n_bytes", "packed", "spans")

    def run(batches):
        import pyarrow as pa

        zstd = pa.Codec("zstd")
        for step in (s for batch in batches for s in in_steps(batch, BYTES_PER_STEP, "n_bytes")):
            sizes = step.column("n_bytes")
            texts = (zstd.decompress(p, n, asbytes=True) for p, n in zip(step.column("packed").to_pylist(), sizes.to_pylist()))
            kept, removed, runs = zip(*_without(texts, step.column("spans").to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [
                    step.column("doc_id"),
                    sizes,
                    pa.array(kept, pa.binary()),
                    pa.array(removed, pa.int64()),
                    pa.array(runs, pa.int64()),
                ],
                ["doc_id", "n_bytes", "kept", "n_removed", "n_spans"],
            )

    return joined.mapInArrow(
        run, "doc_id BIGINT, n_bytes BIGINT, kept BINARY, n_removed BIGINT, n_spans BIGINT"
    )


def run_remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 400 bytes that occur twice are removed."""
    return remove_repeated(documents_of(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
