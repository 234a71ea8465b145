"""Packing documents into as few fixed-length sequences as possible, cutting only those longer than one.

Pieces are placed best fit, longest first, and a local search then exchanges
pieces between the sequences that still have room. Every exchange makes a
fuller sequence fuller, so that the sum of squared fills grows, until
sequences become empty.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.llm.common import documents_of, stored, tokenizer_path
from textsift.llm.tokens import cut_documents

PIECES_PER_SHARD = 20_000  # pieces packed by one task; each shard may end with one sequence more than needed


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of every piece: longest first, each into the fullest sequence with room for it."""
    home = np.empty(len(lengths), np.int64)
    at: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by their room
    rooms, n = 0, 0  # bit r of rooms: some sequence has room r
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            into = at[room].pop()
            rooms ^= (not at[room]) << room
        else:
            room, into, n = capacity, n, n + 1
        home[i] = into
        at[room - length].append(into)
        rooms |= 1 << (room - length)
    return home


def _exchange(lengths, home, room, giver, takers, capacity) -> bool:
    """Give a fuller sequence one or two pieces of ``giver``, for one piece or nothing; False if no exchange fits."""
    own = np.flatnonzero(home == giver)
    sizes, times = np.unique(lengths[own], return_counts=True)
    items = np.flatnonzero(takers[home])
    reach = np.zeros(capacity + 1, np.int64)  # the most that may replace a piece of each length, or nothing
    np.maximum.at(reach, lengths[items], lengths[items] + room[home[items]])
    reach[0] = room[takers].max(initial=0)
    singles = [(x,) for x in sizes[::-1].tolist()]
    pairs = [(x, y) for i, x in enumerate(sizes.tolist()) for y in sizes[: i + (times[i] > 1)].tolist()]
    for given in singles + pairs:
        total = sum(given)
        returned = np.flatnonzero(reach[:total] >= total)
        if not len(returned):
            continue
        back = int(returned[0])  # the shortest, so that most moves over
        if back:
            piece = items[(lengths[items] == back) & (room[home[items]] + back >= total)][0]
            taker = home[piece]
            home[piece] = giver
        else:
            taker = np.flatnonzero(takers & (room >= total))[0]
        for x in given:
            home[own[(lengths[own] == x) & (home[own] == giver)][0]] = taker
        room[taker] -= total - back
        room[giver] += total - back
        return True
    return False


def empty_sequences(lengths: np.ndarray, home: np.ndarray, capacity: int) -> np.ndarray:
    """``home`` after a local search that empties sequences.

    The emptiest sequence gives pieces to fuller ones until none can take
    more. The search ends when the sequences with room have less of it than one
    sequence holds, or when each of them has a piece over half a sequence, as
    exchanges among them can then empty none, or when no exchange is left.
    """
    home = home.copy()
    room = capacity - np.bincount(home, lengths).astype(np.int64)
    stuck = np.zeros(len(room), bool)
    while True:
        partial = (room > 0) & (room < capacity)
        large = np.count_nonzero(partial[home] & (2 * lengths > capacity))
        givers = partial & ~stuck
        if room[partial].sum() < capacity or large == np.count_nonzero(partial) or not givers.any():
            return home
        giver = int(np.argmax(np.where(givers, room, -1)))
        takers = partial & (room <= room[giver])
        takers[giver] = False
        stuck[giver] = not _exchange(lengths, home, room, giver, takers, capacity)


def pack_best_fit(docs: DataFrame, tokenizer_file: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """Where every piece goes: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Only documents longer than ``capacity`` are cut; their first piece may be
    shorter, the others fill a sequence each. Null and empty texts are the one
    id ``end_id``; repeated rows and rows without an id are packed each on
    their own; an empty table gives an empty result; other columns are
    ignored. The ids themselves are those of ``cut_documents``.
    """
    pieces = cut_documents(docs, tokenizer_file, end_id, capacity, short_first=True)
    pieces = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "best-fit")
    shards = 1 + pieces.count() // PIECES_PER_SHARD
    row = F.monotonically_increasing_id()  # deals repeated rows evenly too
    dealt = pieces.withColumn("shard", F.pmod(F.xxhash64(row), F.lit(shards)))

    def pack(table):
        import pyarrow as pa

        lengths = table.column("length").to_numpy()
        home = empty_sequences(lengths, best_fit(lengths, capacity), capacity)
        order = np.argsort(home, kind="stable")
        sizes = lengths[order]
        ends = np.cumsum(sizes)
        opens = np.flatnonzero(np.diff(home[order], prepend=-1))
        before = (ends - sizes)[opens].repeat(np.diff(np.append(opens, len(order))))
        shard = table.column("shard")[0].as_py()
        return (
            table.take(pa.array(order))
            .drop_columns(["shard"])
            .append_column("sequence_id", pa.array(home[order] + (shard << 32)))
            .append_column("offset", pa.array(ends - sizes - before))
        )

    schema = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT, sequence_id BIGINT, offset BIGINT"
    return dealt.groupBy("shard").applyInArrow(pack, schema)


def run_pack_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, the longer ones cut."""
    return pack_best_fit(documents_of(spark, data_dir), tokenizer_path("byte_bpe_50k.json"))
