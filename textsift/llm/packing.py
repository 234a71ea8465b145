"""Packing documents into fixed-length training sequences by column generation.

Documents become token ids and are cut into full sequences and one shorter
rest each. Filling sequences with the rests is a cutting-stock problem over
the histogram of their lengths, whose size does not depend on the corpus: a
linear program chooses how often each pattern of lengths is used, a knapsack
recursion prices new patterns, and the rounded patterns are handed to the
pieces by their rank within their length class.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, tokenizer_path
from textsift.llm.tokens import cut_documents

MAX_CLASSES = 160  # length classes of the linear program
PIECES_PER_BUCKET = 50_000  # pieces ranked by one task


def length_classes(counts: dict[int, int], limit: int = MAX_CLASSES) -> np.ndarray:
    """Upper ends of at most ``limit`` length classes that waste few tokens when lengths are rounded up."""
    lengths = np.array(sorted(counts, reverse=True), np.int64)
    n = np.array([counts[x] for x in lengths], np.int64)
    allowed = 0.0
    while True:
        tops, waste = [], 0.0
        for length, count in zip(lengths, n):
            waste = waste + count * (tops[-1] - length) if tops else 0.0
            if not tops or waste > allowed:
                tops.append(length)
                waste = 0.0
        if len(tops) <= limit:
            return np.array(tops[::-1], np.int64)
        allowed = max(1.0, allowed * 1.3)


def best_pattern(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of the highest total price within ``capacity``: an unbounded knapsack.

    For one width, the best use of every capacity is a running maximum along
    capacities that differ by multiples of that width.
    """
    best = np.zeros((len(widths) + 1, capacity + 1))
    for i, (w, price) in enumerate(zip(widths.tolist(), prices.tolist())):
        now = best[i + 1]
        now[:] = best[i]
        if price <= 0:
            continue
        if 8 * w > capacity:
            for low in range(w, capacity + 1, w):  # a few blocks, each from the one below
                block = now[low : low + w]
                np.maximum(block, now[low - w : low - w + len(block)] + price, out=block)
        else:
            rows = -(-(capacity + 1) // w)
            gain = np.arange(rows)[:, None] * price
            grid = np.full(rows * w, -np.inf)
            grid[: capacity + 1] = now
            grid = np.maximum.accumulate(grid.reshape(rows, w) - gain) + gain
            now[:] = grid.reshape(-1)[: capacity + 1]
    pattern, left = np.zeros(len(widths), np.int64), capacity
    for i in range(len(widths), 0, -1):
        while left >= widths[i - 1] and best[i, left] > best[i - 1, left] + 1e-12:
            pattern[i - 1] += 1
            left -= widths[i - 1]
    return float(best[-1, capacity]), pattern


def _first_fit(widths: np.ndarray, demand: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Patterns for a small rest: longest first, each into the first sequence with room."""
    patterns: list[np.ndarray] = []
    room = np.zeros(0, np.int64)
    for i in range(len(widths) - 1, -1, -1):
        for _ in range(demand[i]):
            fits = np.flatnonzero(room >= widths[i])
            if len(fits) == 0:
                patterns.append(np.zeros(len(widths), np.int64))
                room = np.append(room, capacity)
                fits = [len(room) - 1]
            patterns[fits[0]][i] += 1
            room[fits[0]] -= widths[i]
    return patterns


def plan_patterns(
    widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-3, max_columns: int = 4000
) -> list[tuple[int, np.ndarray]]:
    """``(times, pattern)`` pairs that cover ``demand`` exactly with nearly as few sequences as possible.

    Columns are generated until none can lower the linear program's optimum by
    more than ``gap`` of it. Fractions are rounded down and what they leave,
    at most a few pieces per class, is packed first-fit.
    """
    if len(widths) == 0:
        return []
    patterns = np.diag(capacity // widths)
    inverse = np.diag(1.0 / (capacity // widths))
    times = inverse @ demand
    for _ in range(max_columns):
        value, column = best_pattern(widths, inverse.sum(axis=0), capacity)
        if value <= 1 + gap:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-9, times / np.where(change > 1e-9, change, 1), np.inf)
        out = int(np.argmin(ratio))
        step = ratio[out]
        times = np.maximum(times - step * change, 0)
        times[out] = step
        inverse[out] /= change[out]
        others = change.copy()
        others[out] = 0
        inverse -= np.outer(others, inverse[out])
        patterns[:, out] = column
    whole = np.floor(times + 1e-6).astype(np.int64)
    while (over := patterns @ whole - demand).max() > 0:  # only rounding errors get here
        whole[np.flatnonzero(patterns[int(np.argmax(over))] * whole)[0]] -= 1
    used = [(int(x), patterns[:, i]) for i, x in enumerate(whole) if x]
    return used + [(1, p) for p in _first_fit(widths, demand - patterns @ whole, capacity)]


def assign_sequences(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Add ``sequence_id, offset`` to every row of ``doc_id, start, length, ...``.

    ``pieces`` is read several times, so pass a stored table. Only the
    histogram of lengths (at most ``capacity`` rows) and the patterns (at most
    a few per length class) leave the executors. Pieces of one length, even a
    third of all, are ranked in buckets by many tasks.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    tops = length_classes(counts)
    demand = np.zeros(len(tops), np.int64)
    for length, n in counts.items():
        demand[np.searchsorted(tops, length)] += n
    filled, first, slots = np.zeros(len(tops), np.int64), 0, []
    for times, pattern in plan_patterns(tops, demand, capacity):
        for i in np.flatnonzero(pattern):
            until = filled[i] + times * pattern[i]
            slots.append((int(i), int(filled[i]), int(until), int(pattern[i]), first))
            filled[i] = until
        first += times
    slots = spark.createDataFrame(slots, "class INT, low BIGINT, high BIGINT, per_sequence BIGINT, first BIGINT")

    class_of = spark.createDataFrame(
        [(int(x), int(np.searchsorted(tops, x))) for x in counts], "length BIGINT, class INT"
    )
    buckets = 1 + sum(counts.values()) // PIECES_PER_BUCKET
    dealt = pieces.join(F.broadcast(class_of), "length").withColumn(
        "bucket", F.pmod(F.xxhash64("doc_id", "start"), F.lit(buckets))
    )
    before = Window.partitionBy("class").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("class", "bucket").agg(F.count("*").alias("n"))
    offsets = offsets.select("class", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("class", "bucket").orderBy(F.desc("length"), "doc_id", "start")
    ranked = (
        dealt.withColumn("rank", F.row_number().over(within) - 1)
        .join(offsets, ["class", "bucket"])
        .withColumn("rank", F.col("rank") + F.col("earlier"))
    )
    placed = ranked.join(F.broadcast(slots), "class").where("low <= rank AND rank < high")
    placed = placed.withColumn("sequence_id", F.expr("first + (rank - low) DIV per_sequence"))
    ahead = Window.partitionBy("sequence_id").orderBy("doc_id", "start", "rank", "class")
    return placed.withColumn("offset", F.sum("length").over(ahead) - F.col("length")).select(
        *pieces.columns, "sequence_id", "offset"
    )


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.

    The ids themselves are those ``cut_documents`` returns for the same
    ``doc_id, start``; only their checksum is carried through the shuffles.
    An empty table gives an empty result.
    """
    pieces = cut_documents(docs, tokenizer_file, end_id, capacity)
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    return assign_sequences(stored(pieces, "pieces"), capacity)


def run_pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return pack_documents(documents_of(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
