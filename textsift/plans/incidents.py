"""Flagged log lines grouped into incidents, so that one failure is handled once and not line by line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsift.functions import stand_in_flag
from textsift.plans.sql_common import DISTINCT_LOG_LINES_SQL
from textsift.sources.tables import distinct_lines, read_table

# Time slots of a job that one task looks at when it follows an incident from slot to slot.
SLOTS_PER_BLOCK = 1000


def _incident_starts(slots: DataFrame, gap: int) -> DataFrame:
    """``job_id, slot, started_at``: when the incident that each slot belongs to began.

    ``slots`` has ``job_id, slot, first, last`` in microseconds. Only the slot
    just before can hold a line within the gap, so incidents are cut by an
    equi-join. Starts are then carried forward within blocks of slots, and
    from block to block with one row each, so a job is never in one task.
    """
    before = slots.select("job_id", (F.col("slot") + 1).alias("slot"), F.col("last").alias("before"))
    cut = slots.join(before, ["job_id", "slot"], "left").select(
        "job_id",
        "slot",
        F.floor(F.col("slot") / SLOTS_PER_BLOCK).alias("block"),
        F.when(F.col("before").isNull() | (F.col("first") - F.col("before") > gap), F.col("first")).alias("start"),
    )
    earlier_blocks = Window.partitionBy("job_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = cut.groupBy("job_id", "block").agg(F.max("start").alias("start"))
    carried = blocks.select("job_id", "block", F.max("start").over(earlier_blocks).alias("carried"))
    so_far = Window.partitionBy("job_id", "block").orderBy("slot").rowsBetween(Window.unboundedPreceding, 0)
    return (
        cut.withColumn("own", F.max("start").over(so_far))
        .join(carried, ["job_id", "block"])
        .select("job_id", "slot", F.coalesce("own", "carried").alias("started_at"))
    )


def group_into_incidents(lines: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Incidents of each job: runs of ``lines`` that follow each other within ``gap``, the gap itself included.

    ``lines`` has ``line_id, job_id, host, emitted_at``, one row per line;
    undated lines are left out. Returns ``job_id, started_at, ended_at, lines,
    hosts, first_line_id``, the last being the smallest id emitted at the
    start. Lines are first summed up in time slots as long as the gap: lines
    of one slot always belong together, whatever lies between them, so a busy
    job costs one row per task and slot.
    """
    gap = gap // dt.timedelta(microseconds=1)
    width = F.lit(max(gap, 1))
    at = F.unix_micros("emitted_at")
    by_host = (
        lines.where("emitted_at IS NOT NULL")
        .select("job_id", "host", ((at - F.pmod(at, width)) / width).cast("bigint").alias("slot"), at.alias("at"), "line_id")
        .groupBy("job_id", "slot", "host")
        .agg(F.min(F.struct("at", "line_id")).alias("opening"), F.max("at").alias("last"), F.count("*").alias("lines"))
    )
    slots = by_host.groupBy("job_id", "slot").agg(F.min("opening.at").alias("first"), F.max("last").alias("last"))
    return (
        by_host.join(_incident_starts(slots, gap), ["job_id", "slot"])
        .groupBy("job_id", "started_at", "host")
        .agg(F.min("opening").alias("opening"), F.max("last").alias("last"), F.sum("lines").alias("lines"))
        .groupBy("job_id", "started_at")
        .agg(
            F.timestamp_micros(F.max("last")).alias("ended_at"),
            F.sum("lines").alias("lines"),
            F.count("host").alias("hosts"),
            F.min("opening").getField("line_id").alias("first_line_id"),
        )
        .withColumn("started_at", F.timestamp_micros("started_at"))
    )


def run_group_flagged_lines_into_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents of ERROR and FATAL lines at most 30 minutes apart; reads its tables from ``data_dir``."""
    lines = read_table(spark, data_dir, "log_lines").where(stand_in_flag("value"))
    return group_into_incidents(distinct_lines(lines))


GROUP_FLAGGED_LINES_INTO_INCIDENTS_SQL = f"""
WITH flagged AS (
  SELECT job_id, line_id, host, emitted_at FROM ({DISTINCT_LOG_LINES_SQL})
  WHERE split_part(value, ' ', 1) IN ('ERROR', 'FATAL') AND emitted_at IS NOT NULL
), marked AS (
  SELECT *, coalesce(emitted_at - lag(emitted_at) OVER w > INTERVAL 30 MINUTE, true) AS opens
  FROM flagged WINDOW w AS (PARTITION BY job_id ORDER BY emitted_at, line_id)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY job_id ORDER BY emitted_at, line_id) AS incident FROM marked
)
SELECT job_id, min(emitted_at)::TIMESTAMP AS started_at, max(emitted_at)::TIMESTAMP AS ended_at, count(*) AS lines,
       count(DISTINCT host) AS hosts, arg_min(line_id, (emitted_at, line_id)) AS first_line_id
FROM numbered GROUP BY job_id, incident
"""
