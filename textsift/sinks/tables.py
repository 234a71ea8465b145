"""Sinks: text and CSV folders, and tables (Parquet folders, versioned folders, catalog or JDBC).

Every write is one Spark job. A task that fails is retried and, if it keeps
failing, fails the job: no row is skipped silently. File outputs are
committed by Spark's output committer, so a folder appears complete or not
at all.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.session import path_exists


@dataclass(frozen=True)
class JdbcTable:
    """A database table reached through JDBC, written in batched inserts."""

    url: str
    table: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 1000
    num_partitions: int | None = None


@dataclass(frozen=True)
class CatalogTable:
    """A table of the session's catalog (Hive metastore, Glue, Unity, ...), by name."""

    name: str


@dataclass(frozen=True)
class VersionedTable:
    """A folder of Parquet rows that can be replaced while others read it.

    Rows lie in part folders. The newest row under ``<path>/versions`` names
    the parts that make up the table, and is written only when they are
    complete, so a reader finds the old rows or the new ones and never a mix.
    One job at a time may write.
    """

    path: str

    def parts(self, spark: SparkSession) -> list[str] | None:
        """The parts of the newest version, or None before the first."""
        if not path_exists(spark, f"{self.path}/versions/_SUCCESS"):
            return None
        return spark.read.parquet(f"{self.path}/versions").orderBy(F.desc("version")).first().parts

    def publish(self, spark: SparkSession, parts: list[str]) -> None:
        """Make ``parts`` the table."""
        row = spark.createDataFrame([(time.time_ns(), parts)], "version BIGINT, parts ARRAY<STRING>")
        row.coalesce(1).write.mode("append").parquet(f"{self.path}/versions")


TableTarget = "str | JdbcTable | CatalogTable | VersionedTable"


def table_target(text: str | None, properties: dict | None = None):
    """The table that a setting names.

    ``jdbc:...#table`` is a database table, reached with ``properties`` such as
    user and password; ``catalog:name`` a table of the session's catalog;
    ``versions:path`` a :class:`VersionedTable`; anything else the path of a
    Parquet folder.
    """
    if not text:
        return None
    if text.startswith("jdbc:"):
        url, found, table = text.rpartition("#")
        if not found or not table:
            raise ValueError("a database table is written as <JDBC address>#<table>")
        return JdbcTable(url, table, properties or {})
    for start, kind in (("catalog:", CatalogTable), ("versions:", VersionedTable)):
        if text.startswith(start):
            return kind(text[len(start) :])
    return text


def replace_rows(df: DataFrame, target: VersionedTable) -> None:
    """Make ``df``, which may be read from the table itself, the table's new content."""
    part = f"part-{uuid.uuid4().hex}"
    df.write.parquet(f"{target.path}/{part}")
    target.publish(df.sparkSession, [part])


def append_part(df: DataFrame, target: VersionedTable, name: str) -> None:
    """Append ``df`` as the part ``name``; a part the table already has is not written again.

    Streams name parts by batch, so that a replayed batch adds nothing.
    """
    parts = target.parts(df.sparkSession) or []
    if name not in parts:
        df.write.mode("overwrite").parquet(f"{target.path}/{name}")
        target.publish(df.sparkSession, [*parts, name])


def append_rows(df: DataFrame, target, columns: list[str] | None = None) -> None:
    """Append ``df`` to a table: a Parquet folder path or one of the table classes of this module.

    JDBC writes use batched inserts, one connection per partition, capped by
    ``num_partitions`` so the database is not flooded; any insert error fails
    the job.
    """
    out = df.select(*columns) if columns else df
    if isinstance(target, JdbcTable):
        props = {**target.properties, "batchsize": str(target.batch_size)}
        if target.num_partitions:
            props["numPartitions"] = str(target.num_partitions)
        out.write.jdbc(target.url, target.table, mode="append", properties=props)
    elif isinstance(target, CatalogTable):
        out.write.mode("append").saveAsTable(target.name)
    elif isinstance(target, VersionedTable):
        append_part(out, target, f"part-{uuid.uuid4().hex}")
    else:
        out.write.mode("append").parquet(target)


def has_rows(spark, target) -> bool:
    """Whether :func:`read_rows` finds the table; a database table is taken to be there."""
    if isinstance(target, JdbcTable):
        return True
    if isinstance(target, CatalogTable):
        return spark.catalog.tableExists(target.name)
    if isinstance(target, VersionedTable):
        return target.parts(spark) is not None
    return path_exists(spark, target)


def read_rows(spark, target) -> DataFrame:
    """Read back a table written by :func:`append_rows`."""
    if isinstance(target, JdbcTable):
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    if isinstance(target, CatalogTable):
        return spark.table(target.name)
    if isinstance(target, VersionedTable):
        parts = target.parts(spark)
        if parts is None:
            raise ValueError(f"no rows were ever written to {target.path}")
        # parts may lack columns that others have
        return spark.read.option("mergeSchema", True).parquet(*(f"{target.path}/{p}" for p in parts))
    return spark.read.parquet(target)


def write_lines(df: DataFrame, path: str, col: str = "value") -> None:
    """Write one text line per row to a new folder; fail if the folder exists.

    Line breaks inside a value would split it into two lines on reading, so
    callers replace them first (see :func:`single_line`).
    """
    df.select(F.col(col).cast("string").alias("value")).write.mode("errorifexists").text(path)


def single_line(text) -> F.Column:
    """Replace each line feed and carriage return by one space; null becomes ''."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), "[\r\n]", " ")


def write_csv(df: DataFrame, path: str, header: bool = False, single_file: bool = False) -> None:
    """Write CSV in Spark's default dialect to a new folder.

    Fields are quoted only when they hold the separator, a quote or a line
    break, and inner quotes are escaped with a backslash. ``single_file``
    asks for one part file: the rows are shuffled into one partition, so the
    work before the write stays parallel and only the write itself is one
    task (use it only for exports known to be small).
    """
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("errorifexists")
        .option("header", header)
        # keep leading and trailing spaces, tabs and carriage returns as they are
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv(spark, path: str, schema: str, header: bool = False) -> DataFrame:
    """Read CSV written by :func:`write_csv`; a quoted record may span lines."""
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("multiLine", True)
        # records end at "\n"; naming it keeps a carriage return inside a
        # quoted field as it is instead of turning it into a line feed
        .option("lineSep", "\n")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
