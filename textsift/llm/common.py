"""Helpers shared by the operators of this package."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.session import fresh_folder


def text_of(column: str = "text") -> Column:
    """The text of a document; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def stored(df: DataFrame, purpose: str, compression: str = "snappy") -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Later steps read the files, so nothing is computed twice and a lost
    executor costs only its own tasks. For tables that hold much text,
    ``zstd`` takes less disk and a little more time.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_bytes(path: str) -> bytes:
    """A small local file of the submitting machine, to be sent along with a task."""
    with open(path, "rb") as f:
        return f.read()


def documents_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def in_steps(batch, limit: int, column: str = "text"):
    """Slices of an Arrow batch that hold about ``limit`` bytes of text each, or one longer text.

    ``column`` holds the texts or their number of bytes.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    sizes = batch.column(column)
    if not pa.types.is_integer(sizes.type):
        sizes = pc.binary_length(sizes)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False))
    if len(ends) == 0:
        return
    step = ends // limit
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1), len(ends)]
    for first, last in zip(cuts[:-1], cuts[1:]):
        yield batch.slice(first, last - first)
