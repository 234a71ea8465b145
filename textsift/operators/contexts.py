"""Word vectors from the words that stand next to each other, learned in passes that all tasks share.

Words are alike when they have the same neighbours. The table of neighbours,
nearer ones counting more, has a row and a column per word; its strongest
directions become the vectors. They are found by multiplying the table again
and again with a few columns, which needs one walk over the messages and never
the table itself. What tasks find is added up, so the result does not depend on
their number, and equal messages are walked over once, with their count.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MESSAGES_PER_TASK = 5_000
WORDS_PER_BLOCK = 1_024
DAMPING = 0.25  # words count by this power less, so that a few very frequent ones do not take all directions


def _encoder(words, window: int):
    """A function from messages and their counts to word numbers, with ``window`` gaps after every message."""

    def run(batches):
        import pyarrow as pa
        import pyarrow.compute as pc

        known = words.value
        for batch in batches:
            tokens = batch.column("tokens")
            found = pc.index_in(tokens.flatten(), value_set=known)
            message = pc.list_parent_indices(tokens).to_numpy()[found.is_valid().to_numpy(zero_copy_only=False)]
            at = np.arange(len(message)) + message * window
            ids = np.full(len(message) + len(batch) * window, len(known), np.int32)
            ids[at] = found.drop_null().to_numpy()
            times = np.zeros(len(ids), np.float32)
            times[at] = batch.column("times").to_numpy()[message]
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (ids, times)], ["ids", "times"])

    return run


def _neighbour_sums(vectors, window: int, words_per_block: int):
    """A function from encoded messages to the sums, per word, of its neighbours' vectors."""
    run_of = 64  # words multiplied at once with those around them
    apart = np.abs(np.arange(run_of)[:, None] + window - np.arange(run_of + 2 * window))
    near = np.where(apart > 0, np.maximum(window + 1 - apart, 0) / window, 0).astype(np.float32)

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        known = vectors.value
        sums = np.zeros_like(known)
        for ids, times in (x for b in batches for x in zip(b.column(0).to_pylist(), b.column(1).to_pylist())):
            ids, times = np.frombuffer(ids, np.int32), np.frombuffer(times, np.float32)
            rest = -len(ids) % run_of
            padded = np.pad(ids, (window, rest + window), constant_values=len(known) - 1)
            times = np.pad(times, (0, rest))
            around = np.lib.stride_tricks.sliding_window_view(padded, run_of + 2 * window)[::run_of]
            for first in range(0, len(around), 256):
                found = (near @ known[around[first : first + 256]]).reshape(-1, known.shape[1])
                here = slice(first * run_of, first * run_of + len(found))
                found *= times[here, None]
                word = padded[window:][here]
                order = np.argsort(word, kind="stable")
                word, found = word[order], found[order]
                starts = np.flatnonzero(np.diff(word, prepend=-1))
                ends = np.append(starts[1:], len(word))
                once = starts[ends - starts == 1]
                sums[word[once]] += found[once]
                for first_row, end in zip(starts[ends - starts > 1].tolist(), ends[ends - starts > 1].tolist()):
                    sums[word[first_row]] += found[first_row:end].sum(0)
        blocks = range(0, len(sums) - 1, words_per_block)
        for first in blocks:
            columns = [first], [TaskContext.get().partitionId()], [sums[:-1][first : first + words_per_block].tobytes()]
            types = pa.int64(), pa.int32(), pa.binary()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["first", "part", "sums"])

    return run


def _adder():
    """A function that adds up what the tasks found for one block of words, in the order of the tasks."""

    def add_up(table):
        import pyarrow as pa

        sums = table.sort_by("part").column("sums")
        total = sum(np.frombuffer(x.as_py(), np.float32).astype(np.float64) for x in sums)
        return pa.table([table.column("first")[:1], pa.array([total.astype(np.float32).tobytes()], pa.binary())], ["first", "sums"])

    return add_up


def _upright(columns: np.ndarray) -> np.ndarray:
    """Columns of length one at right angles that span the same space; zeros where there are fewer."""
    squares, turn = np.linalg.eigh((columns.T @ columns).astype(np.float64))
    kept = squares > 1e-6 * squares.max()
    return columns @ (turn * np.where(kept, 1 / np.sqrt(np.where(kept, squares, 1)), 0)).astype(np.float32)


def context_vectors(
    messages: DataFrame, size: int, window: int, min_count: int, passes: list[int], seed: int
) -> tuple[list[str], dict[int, np.ndarray]]:
    """The words seen at least ``min_count`` times and, per number of passes, a vector of ``size`` numbers for each.

    More passes go on where fewer end, so all cost as much as the most.

    ``messages`` has one column of token arrays. A word ``d`` places away
    counts ``(window + 1 - d) / window``, up to ``window`` places. Words that
    never have a neighbour keep a random vector, so they can be told apart.
    """
    sc = messages.sparkSession.sparkContext
    messages = messages.toDF("tokens")
    counts = messages.select(F.explode("tokens").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= min_count).orderBy(F.desc("n"), "word").toArrow()
    if not len(counts):
        raise ValueError("no word is frequent enough to get a vector")
    words = counts.column("word").combine_chunks()
    scale = (counts.column("n").to_numpy().astype(np.float64) ** -DAMPING).astype(np.float32)[:, None]
    tasks = max(1, min(sc.defaultParallelism, messages.count() // MESSAGES_PER_TASK))
    once = messages.groupBy("tokens").agg(F.count("*").cast("float").alias("times"))
    encoded = once.repartition(tasks, "tokens").sortWithinPartitions(F.xxhash64("tokens"), "tokens")
    encoded = encoded.mapInArrow(_encoder(sc.broadcast(words), window), "ids BINARY, times BINARY")
    encoded = encoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        start = np.random.default_rng(seed).normal(size=(len(words), size)).astype(np.float32)
        found, alone, vectors = start, None, {}
        for done in range(max(passes) + 1):
            if done in passes:
                vectors[done] = _upright(found)
                if alone is not None:
                    vectors[done][alone] = start[alone] / len(words) ** 0.5
                vectors[done] *= scale
            if done == max(passes):
                break
            shared = sc.broadcast(np.concatenate([scale * _upright(found), np.zeros((1, size), np.float32)]))
            parts = encoded.mapInArrow(
                _neighbour_sums(shared, window, WORDS_PER_BLOCK), "first BIGINT, part INT, sums BINARY"
            )
            # a set number of partitions, as otherwise few of them add up all that was found
            parts = parts.repartition(sc.defaultParallelism, "first")
            blocks = parts.groupBy("first").applyInArrow(_adder(), "first BIGINT, sums BINARY").collect()
            blocks = b"".join(bytes(b.sums) for b in sorted(blocks, key=lambda b: b.first))
            found = scale * np.frombuffer(blocks, np.float32).reshape(len(words), size)
            alone = ~found.any(1) if alone is None else alone
            shared.destroy()
    finally:
        encoded.unpersist()
    return words.to_pylist(), vectors
