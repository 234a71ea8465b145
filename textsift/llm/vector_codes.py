"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's rounds over cover trees. Every block of rows
gets one tree per part of the vectors, built once and stored. A round walks
down the trees: where the triangle inequality leaves one entry for a whole
subtree, the subtree's cumulative sums are added to that entry; only where it
does not, smaller subtrees and at last single vectors are compared. All
arithmetic is on integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
import io

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import stored

LEAF = 8  # subtrees of at most this many vectors are not divided
LARGEST = 2**28  # components beyond this could overflow 64-bit squared distances


def _spread(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``first <= i < last``, one range after another."""
    sizes = last - first
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


def _squares(a: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=-1)


def build_tree(points: np.ndarray) -> dict[str, np.ndarray]:
    """A cover tree over integer ``points``, one row each, as arrays.

    ``order`` lists the rows so that every subtree is a range of it, its
    centre first; node ``i`` is the range ``low[i]`` to ``high[i]``, lies
    within ``radius[i]`` of its centre and has the children ``first[i]`` to
    ``last[i]``. Children cover their points within half of their parent's
    radius and their centres lie further apart than that.
    """
    order = np.arange(len(points))
    levels, low, high, made = [], np.array([0]), np.array([len(points)]), 0
    while len(low):
        sizes = high - low
        places = _spread(low, high)
        group = np.repeat(np.arange(len(low)), sizes)
        own = points[order[places]]
        far = np.maximum.reduceat(_squares(own - own[np.cumsum(sizes) - sizes][group]), np.cumsum(sizes) - sizes)
        split = (sizes > LEAF) & (far > 0)
        made += len(low)

        inside = split[group]
        places, group, own = places[inside], group[inside], own[inside]
        child = np.zeros(len(places), np.int64)
        left, turn = np.arange(len(places)), 0
        while len(left):  # the first uncovered row of every node becomes a centre
            begins = np.flatnonzero(np.diff(group[left], prepend=-1))
            centres = np.repeat(left[begins], np.diff(np.append(begins, len(left))))
            near = 4 * _squares(own[left] - own[centres]) <= far[group[left]]
            child[left[near]] = turn
            left, turn = left[~near], turn + 1
        to = np.lexsort((child, group))  # stable, so a centre stays first
        order[places] = order[places[to]]
        key = group * (turn + 1) + child
        begins = np.flatnonzero(np.diff(key[to], prepend=-1))
        next_low = places[begins]
        next_high = next_low + np.diff(np.append(begins, len(places)))
        children = np.bincount(group[to][begins], minlength=len(low))
        last = made + np.cumsum(children)
        levels.append((low, high, np.sqrt(far), last - children, last))
        low, high = next_low, next_high
    names = ("low", "high", "radius", "first", "last")
    return {"order": order, "points": points[order]} | dict(zip(names, map(np.concatenate, zip(*levels))))


def assign(tree: dict[str, np.ndarray], book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``low, high, entry``: ranges of the tree's order and their nearest entry of ``book``, the first of equally near ones."""
    _, kept = np.unique(book, axis=0, return_index=True)
    kept.sort()  # a repeated entry never wins against its first copy
    book = book[kept]
    points, out, nodes = tree["points"], [], np.array([0])

    def distances(x):
        return _squares(x)[:, None] - 2 * (x @ book.T) + _squares(book)

    while len(nodes):
        apart = distances(points[tree["low"][nodes]])
        radius = tree["radius"][nodes]
        sure = radius == 0
        if len(book) > 1:
            two = np.sqrt(np.partition(apart, 1, axis=1)[:, :2].astype(float))
            sure |= two[:, 0] + 2 * radius < two[:, 1] * (1 - 1e-9)
        else:
            sure[:] = True
        out.append((tree["low"][nodes[sure]], tree["high"][nodes[sure]], apart[sure].argmin(axis=1)))
        nodes = nodes[~sure]
        leaf = tree["first"][nodes] == tree["last"][nodes]
        single = _spread(tree["low"][nodes[leaf]], tree["high"][nodes[leaf]])
        out.append((single, single + 1, distances(points[single]).argmin(axis=1)))
        nodes = _spread(tree["first"][nodes[~leaf]], tree["last"][nodes[~leaf]])
    low, high, entry = map(np.concatenate, zip(*out))
    return low, high, kept[entry]


def _packed(tree: dict[str, np.ndarray]) -> bytes:
    """A tree as bytes, whole numbers in the narrowest type that holds them."""
    out = io.BytesIO()
    np.savez(out, **{k: v if v.dtype.kind == "f" else v.astype(np.min_scalar_type(-np.abs(v).max() - 1)) for k, v in tree.items()})
    return out.getvalue()


def _unpacked(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return {k: v if v.dtype.kind == "f" else v.astype(np.int64) for k, v in arrays.items()}


def _plant_trees(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """One row per block of ``vec_id, label, embedding``: its ids, labels and the trees of its parts."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(float)
            values = np.floor(values * scale)
            if np.abs(values).max(initial=0) > LARGEST:
                raise ValueError(f"components must stay within {LARGEST / scale:g}")
            rows = values.astype(np.int64).reshape(batch.num_rows, parts, -1)
            trees = [_packed(build_tree(rows[:, i])) for i in range(parts)]
            lists = [pa.ListArray.from_arrays([0, batch.num_rows], batch.column(c)) for c in ("vec_id", "label")]
            yield pa.RecordBatch.from_arrays([*lists, pa.array([trees])], ["ids", "labels", "trees"])

    types = dict(vectors.dtypes)
    schema = f"ids ARRAY<{types['vec_id']}>, labels ARRAY<{types['label']}>, trees ARRAY<BINARY>"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, schema)


def _sums(blocks: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``part, entry, n, total``: how many parts are nearest to each entry, and their sums, one row per task."""

    def run(batches):
        import pyarrow as pa

        totals = [np.zeros_like(book) for book in books]
        counts = [np.zeros(len(book), np.int64) for book in books]
        for batch in batches:
            for trees in batch.column("trees"):
                for total, count, book, data in zip(totals, counts, books, trees):
                    tree = _unpacked(data.as_py())
                    low, high, entry = assign(tree, book)
                    upto = np.concatenate([np.zeros((1, book.shape[1]), np.int64), np.cumsum(tree["points"], axis=0)])
                    np.add.at(total, entry, upto[high] - upto[low])
                    np.add.at(count, entry, high - low)
        rows = [(i, j, int(count[j]), total[j].tolist()) for i, (total, count) in enumerate(zip(totals, counts)) for j in np.flatnonzero(count).tolist()]
        yield pa.RecordBatch.from_pylist(
            [dict(zip(("part", "entry", "n", "total"), r)) for r in rows],
            pa.schema({"part": pa.int32(), "entry": pa.int32(), "n": pa.int64(), "total": pa.list_(pa.int64())}),
        )

    return blocks.select("trees").mapInArrow(run, "part INT, entry INT, n BIGINT, total ARRAY<BIGINT>")


def fit_codebooks(blocks: DataFrame, books: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """The codebooks after ``rounds`` of assigning all parts and moving every entry to the floor of its parts' mean.

    Only sums per entry reach the driver, as many numbers as the codebooks
    hold. An entry without parts stays.
    """
    for _ in range(rounds):
        found = _sums(blocks, books).select("part", "entry", "n", F.posexplode("total").alias("at", "value"))
        found = found.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.sum("value").alias("value"))
        books = [book.copy() for book in books]
        for r in found.collect():
            books[r.part][r.entry, r.at] = r.value // r.n
    return books


def digest_of(books: list[np.ndarray]) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in books for x in book.ravel().tolist()).encode()).hexdigest()


def encode_vectors(blocks: DataFrame, books: list[np.ndarray], vectors: DataFrame) -> DataFrame:
    """``vec_id, label, code, error`` of every row in ``blocks``, typed as in ``vectors``."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for ids, labels, trees in zip(*(batch.column(c) for c in ("ids", "labels", "trees"))):
                codes = np.empty((len(ids), len(books)), np.uint8)
                error = np.zeros(len(ids), np.int64)
                for i, (book, data) in enumerate(zip(books, trees)):
                    tree = _unpacked(data.as_py())
                    low, high, entry = assign(tree, book)
                    places, entry = _spread(low, high), np.repeat(entry, high - low)
                    codes[tree["order"][places], i] = entry
                    error[tree["order"][places]] += _squares(tree["points"][places] - book[entry])
                text = codes.tobytes().hex()
                width = 2 * len(books)
                code = [text[j : j + width] for j in range(0, len(text), width)]
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values, pa.array(code), pa.array(error)], ["vec_id", "label", "code", "error"]
                )

    types = dict(vectors.dtypes)
    return blocks.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code STRING, error BIGINT")


def compress_vectors(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of every usable row of ``vec_id, embedding, label``.

    Components count in steps of 1/``scale``, rounded down. Codebooks start as
    the parts of the rows with the smallest ids; fewer rows make smaller
    codebooks. Left out are vectors that are null, hold null, NaN or infinite
    components, or differ in length from the first usable one. Repeated rows
    stay, each with its code; rows without an id count as the last; null
    labels share one sum. An empty table gives an empty result. Other columns
    are ignored.
    """
    if entries > 256:
        raise ValueError("a code has two digits, so a codebook has at most 256 entries")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") > 0))
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect()
    length = len(first[0].embedding) if first else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components have no {parts} equal parts")
    kept = kept.where(F.size("embedding") == length)
    start = np.array([r.embedding for r in first if len(r.embedding) == length], float).reshape(-1, parts, length // parts)
    start = np.floor(start * scale).astype(np.int64)
    blocks = stored(_plant_trees(kept, parts, scale), "cover-trees")
    books = fit_codebooks(blocks, [start[:, i] for i in range(parts)], rounds if first else 0)
    coded = stored(encode_vectors(blocks, books, kept), "vector-codes")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of_label")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest_of(books)).alias("codebooks_sha256")
    )


def run_compress_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings, eight parts of sixteen entries each."""
    return compress_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
