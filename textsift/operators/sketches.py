"""Approximate summaries: heavy hitters with bounded error.

Misra-Gries summaries are mergeable: each task keeps at most ``capacity``
counters over its own tokens, and the summaries of all tasks are added up
with an ordinary grouped sum. The merged count of every token is below the
true count by at most ``N / (capacity + 1)``, N being the number of tokens.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import checkpoint_root

SUMMARY_SCHEMA = "token STRING, n BIGINT, is_total BOOLEAN"


def _misra_gries(tokens_col: str, capacity: int):
    """The per-partition summary function.

    Everything it uses is defined inside it (or comes from numpy and
    pandas), so it is shipped to the Python workers by value and the
    workers do not need this package installed.
    """

    def reduce(counts: pd.Series) -> pd.Series:
        # keep at most ``capacity`` counters: subtract the (capacity+1)-th largest count
        if len(counts) <= capacity:
            return counts
        kth = np.partition(counts.to_numpy(), len(counts) - capacity - 1)[len(counts) - capacity - 1]
        reduced = counts - kth
        return reduced[reduced > 0]

    def run(batches):
        summary = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            arrays = [a for a in pdf[tokens_col].to_numpy() if a is not None and len(a)]
            if not arrays:
                continue
            flat = pd.Series(np.concatenate(arrays), dtype=object)
            total += len(flat)
            summary = summary.add(flat.value_counts(), fill_value=0).astype("int64")
            summary = reduce(summary)
        out = pd.DataFrame({"token": summary.index.astype(object), "n": summary.to_numpy(), "is_total": False})
        total_row = pd.DataFrame({"token": [None], "n": [total], "is_total": [True]})
        yield pd.concat([out, total_row], ignore_index=True)

    return run


def heavy_hitters(df: DataFrame, tokens_col: str, share: float = 0.01, error: float = 0.001) -> DataFrame:
    """``token, occurrences``: tokens holding at least ``share`` of all tokens, counts within ``error``.

    Every token with a true count of at least ``share * N`` is returned, none
    below ``(share - error) * N``, and each count is at most ``error * N``
    below the true one. One pass over the data; only the per-task summaries
    (at most ``1/error`` rows each) are shuffled.
    """
    checkpoint_root(df.sparkSession)
    capacity = int(np.ceil(1.0 / error))
    slack = 1.0 / (capacity + 1)
    summaries = df.select(tokens_col).mapInPandas(_misra_gries(tokens_col, capacity), SUMMARY_SCHEMA)
    # the merged summaries are small (at most capacity rows per task); a
    # reliable checkpoint keeps them for the two reads below
    merged = summaries.groupBy("token", "is_total").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    total = merged.where("is_total").agg(F.sum("n")).first()[0] or 0
    floor = (share - slack) * total
    return merged.where(~F.col("is_total") & (F.col("n") >= F.lit(floor))).select(
        "token", F.col("n").alias("occurrences")
    )
