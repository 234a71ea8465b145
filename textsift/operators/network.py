"""Fitting the classifier's network in passes that the tasks share.

In every pass each task walks over its own messages in small batches, starting
from the weights all tasks have in common; their mean is the start of the next
pass. One pass is one Spark job that returns a few weights per task, so its
time grows with the messages and shrinks with the cores.
"""

from __future__ import annotations

import pickle

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MESSAGES_PER_TASK = 50_000
STEP_SIZE = 0.003


def _collect_from_tasks(messages: DataFrame, work) -> list:
    """``work(features, labels, learns, checks)`` of every task's messages as arrays, in the order of the tasks."""

    def run(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        batches = [b for b in batches if b.num_rows]
        if batches:
            table = pa.Table.from_batches(batches)
            features = np.concatenate([b.column(0).flatten().to_numpy() for b in batches]).reshape(len(table), -1)
            rest = (table.column(c).to_numpy() for c in ("label", "learns", "checks"))
            found = pickle.dumps(work(features, *rest))
            part = pa.array([TaskContext.get().partitionId()], pa.int32())
            yield pa.RecordBatch.from_arrays([part, pa.array([found], pa.binary())], ["part", "found"])

    rows = messages.mapInArrow(run, "part INT, found BINARY").collect()
    return [pickle.loads(r.found) for r in sorted(rows, key=lambda r: r.part)]


def _moments():
    """Number, sums and sums of squares of a task's features."""

    def work(features, labels, learns, checks):
        wide = features.astype("float64")
        return np.array([np.full(wide.shape[1], len(wide)), wide.sum(0), (wide**2).sum(0)])

    return work


def _start(layers: list[int], seed: int) -> np.ndarray:
    """First weights: uniform with Glorot's width, four times as wide before a sigmoid."""
    rng = np.random.default_rng(seed)
    parts = []
    for i, (a, b) in enumerate(zip(layers, layers[1:])):
        width = (6 / (a + b)) ** 0.5 * (4 if i < len(layers) - 2 else 1)
        parts += [rng.uniform(-width, width, a * b), np.zeros(b)]
    return np.concatenate(parts).astype("float32")


def _one_pass(layers: list[int], state: tuple, centre, scale, seed: int):
    """A task's part of a pass: how the common weights do on the messages to check, and where its steps lead.

    Steps follow Adam. ``state`` holds the weights, the running means of the
    gradient and of its square, and the number of steps taken.
    """
    step_size = STEP_SIZE

    def matrices(flat):
        at = 0
        for a, b in zip(layers, layers[1:]):
            yield flat[at : at + a * b].reshape(a, b), flat[at + a * b : at + (a + 1) * b]
            at += (a + 1) * b

    def outputs(x, network):
        outs = [x]
        for i, (w, b) in enumerate(network):
            z = outs[-1] @ w + b
            if i < len(network) - 1:
                outs.append(1 / (1 + np.exp(-np.clip(z, -30, 30))))
            else:
                z = np.exp(z - z.max(1, keepdims=True))
                outs.append(z / z.sum(1, keepdims=True))
        return outs

    def work(features, labels, learns, checks):
        x, y = (features - centre) / scale, labels.astype("int64")
        weights, mean, square, steps = state[0].copy(), state[1].copy(), state[2].copy(), state[3]
        network, slope = list(matrices(weights)), np.zeros_like(weights)
        slopes = list(matrices(slope))
        chances = outputs(x[checks], network)[-1]
        right = int((chances.argmax(1) == y[checks]).sum())
        loss = float(-np.log(np.maximum(chances[np.arange(len(chances)), y[checks]], 1e-12)).sum())
        learn = np.random.default_rng([seed, steps]).permutation(np.flatnonzero(learns))
        size = min(max(len(learn) // 128, 8), 128)
        for first in range(0, len(learn), size):
            at = learn[first : first + size]
            outs = outputs(x[at], network)
            error = outs[-1]
            error[np.arange(len(at)), y[at]] -= 1
            error /= len(at)
            for i in reversed(range(len(network))):
                slopes[i][0][:], slopes[i][1][:] = outs[i].T @ error, error.sum(0)
                if i:
                    error = (error @ network[i][0].T) * outs[i] * (1 - outs[i])
            steps += 1
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            rate = step_size * (1 - 0.999**steps) ** 0.5 / (1 - 0.9**steps)
            weights -= np.float32(rate) * mean / (np.sqrt(square) + np.float32(1e-8))
        return len(learn), right, loss, (weights, mean, square, steps)

    return work


def fit_weights(
    rows: DataFrame, aside: Column, layers: list[int], seed: int, limits: list[int], patience: int
) -> dict[int, np.ndarray]:
    """Weights of a sigmoid network with a softmax on top, as Spark's perceptron lays them out, per limit of passes.

    ``rows`` holds ``features`` and ``indexedLabel``; rows where ``aside`` is
    true are only used to compare passes, and the weights with the most right
    predictions there are taken. With none on either side, all rows serve for
    both. Fitting ends at the highest limit, or after ``patience`` passes with
    neither more right predictions nor a lower loss. How rows are dealt and
    ordered follows from their content, so equal rows give equal weights.
    """
    sizes = rows.agg(F.count("*").alias("all"), F.count_if(aside).alias("aside")).first()
    split = 0 < sizes.aside < sizes["all"]
    messages = rows.select(
        vector_to_array("features", "float32").alias("features"),
        F.col("indexedLabel").alias("label"),
        (~aside if split else F.lit(True)).alias("learns"),
        (aside if split else F.lit(True)).alias("checks"),
    )
    messages = messages.repartition(1 + sizes["all"] // MESSAGES_PER_TASK)
    messages = messages.sortWithinPartitions(F.xxhash64("features", "label")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, total, squares = sum(_collect_from_tasks(messages, _moments()))
        centre = total / n
        scale = np.sqrt(np.maximum(squares / n - centre**2, 0))
        scale[scale < 1e-9] = 1
        weights = _start(layers, seed)
        state = (weights, np.zeros_like(weights), np.zeros_like(weights), 0)
        taken, best, most, least, waited = {}, weights, -1, np.inf, 0
        for done in range(max(limits) + 1):
            work = _one_pass(layers, state, centre.astype("float32"), scale.astype("float32"), seed)
            found = _collect_from_tasks(messages, work)
            right, loss = sum(f[1] for f in found), sum(f[2] for f in found)
            waited = 0 if right > most or loss < least else waited + 1
            if right > most:
                best, most = state[0], right
            least = min(least, loss)
            taken[done] = best
            if waited == patience:
                break
            shares = np.array([f[0] for f in found]) / sum(f[0] for f in found)
            mixed = (sum(s * f[3][i].astype("float64") for s, f in zip(shares, found)).astype("float32") for i in range(3))
            state = (*mixed, max(f[3][3] for f in found))
    finally:
        messages.unpersist()
    return {limit: _unscaled(taken.get(limit, best), layers, centre, scale) for limit in limits}


def _unscaled(weights: np.ndarray, layers: list[int], centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """The same network for features that are not centred and scaled."""
    weights = weights.astype("float64")
    inputs, outs = layers[:2]
    first = weights[: inputs * outs].reshape(inputs, outs) / scale[:, None]
    weights[inputs * outs : (inputs + 1) * outs] -= centre @ first
    weights[: inputs * outs] = first.ravel()
    return weights
