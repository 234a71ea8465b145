"""Alert records and the alert table: rendering, appending, merging and review state.

An alert row is ``job_id, job_log_line, time_stamp, feedback_status``; the
line is stored as its tokens joined by ', ' inside brackets. Jobs that only
append take any table; those that replace rows need a versioned one, so that
a reader never sees half a write.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.functions import alert_line, stand_in_flag, tokenize
from textsift.plans.sql_common import DISTINCT_LOG_LINES_SQL, sql_tokens
from textsift.session import fresh_folder
from textsift.sinks.tables import VersionedTable, append_rows, read_rows, replace_rows
from textsift.sources.tables import distinct_lines, read_table

ALERT_COLUMNS = ["job_id", "job_log_line", "time_stamp", "feedback_status"]

# The run time the registered report jobs stamp on new alerts, so that their
# output is repeatable.
FIXED_RUN_TIME = dt.datetime(2026, 5, 2, 0, 0, 0)


def run_time_literal(run_time: dt.datetime) -> F.Column:
    """A timestamp literal for a naive UTC datetime, independent of the session time zone."""
    epoch = dt.datetime(1970, 1, 1)
    micros = (run_time - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def render_alerts(flagged: DataFrame, run_time: dt.datetime, tokens_col: str = "tokens") -> DataFrame:
    """``line_id, job_id, job_log_line, time_stamp, feedback_status`` for flagged rows."""
    return flagged.select(
        "line_id",
        "job_id",
        alert_line(tokens_col).alias("job_log_line"),
        run_time_literal(run_time).alias("time_stamp"),
        F.lit(0).cast("int").alias("feedback_status"),
    )


def alert_records(log_lines: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Alert records for the lines the rule-based stand-in flag marks."""
    # copies of a line are identical: filter first, so only flagged lines are shuffled
    d = distinct_lines(log_lines.where(stand_in_flag("value")))
    return render_alerts(d.withColumn("tokens", tokenize("value")), run_time)


def run_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert rows for the lines the ERROR/FATAL rule flags; reads its tables from ``data_dir``."""
    return alert_records(read_table(spark, data_dir, "log_lines"), FIXED_RUN_TIME)


FLAG_SQL = "coalesce(split_part(value, ' ', 1) IN ('ERROR', 'FATAL'), false)"
FIXED_RUN_TIME_SQL = "TIMESTAMP '2026-05-02 00:00:00'"

ALERT_RECORDS_SQL = f"""
SELECT line_id, job_id, '[' || array_to_string({sql_tokens('value')}, ', ') || ']' AS job_log_line,
       {FIXED_RUN_TIME_SQL} AS time_stamp, 0::INTEGER AS feedback_status
FROM ({DISTINCT_LOG_LINES_SQL}) WHERE {FLAG_SQL}
"""


def copy_alert_table(job_alerts: DataFrame, path: str) -> str:
    """Start a new alert table at ``path`` holding the rows of ``job_alerts``."""
    job_alerts.select(*ALERT_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def append_alerts(new_alerts: DataFrame, alert_table) -> None:
    """Append alert rows to the alert table in batches; any write error fails the job."""
    append_rows(new_alerts, alert_table, ALERT_COLUMNS)


def run_append_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table after appending new alerts; reads its tables from ``data_dir``."""
    table = copy_alert_table(read_table(spark, data_dir, "job_alerts"), fresh_folder(spark, "alert_table"))
    append_alerts(alert_records(read_table(spark, data_dir, "log_lines"), FIXED_RUN_TIME), table)
    return spark.read.parquet(table)


APPEND_ALERTS_SQL = f"""
SELECT job_id, job_log_line, time_stamp::TIMESTAMP AS time_stamp, feedback_status FROM job_alerts
UNION ALL
SELECT job_id, job_log_line, time_stamp, feedback_status FROM ({ALERT_RECORDS_SQL})
"""


def alerts_per_job(job_alerts: DataFrame) -> DataFrame:
    """Per job: rows, distinct lines, review state and time range.

    Distinct lines are counted from (job, line) groups, which are combined
    map-side first, so the hot job's replayed rows never pile up in one task.
    """
    per_line = job_alerts.groupBy("job_id", "job_log_line").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("feedback_status") == 0, 1)).alias("pending"),
        F.count(F.when(F.col("feedback_status") != 0, 1)).alias("reviewed"),
        F.count(F.when(F.col("feedback_status").isNull(), 1)).alias("null_status"),
        F.min("time_stamp").alias("first_at"),
        F.max("time_stamp").alias("last_at"),
    )
    return per_line.groupBy("job_id").agg(
        F.sum("rows").alias("alert_rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("pending").alias("pending"),
        F.sum("reviewed").alias("reviewed"),
        F.sum("null_status").alias("null_status"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )


def run_alerts_per_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct lines, review state and time range per job; reads its tables from ``data_dir``."""
    return alerts_per_job(read_table(spark, data_dir, "job_alerts"))


ALERTS_PER_JOB_SQL = """
SELECT job_id, count(*) AS alert_rows, count(DISTINCT job_log_line) AS distinct_lines,
  count(*) FILTER (WHERE feedback_status = 0) AS pending,
  count(*) FILTER (WHERE feedback_status <> 0) AS reviewed,
  count(*) FILTER (WHERE feedback_status IS NULL) AS null_status,
  min(time_stamp)::TIMESTAMP AS first_at, max(time_stamp)::TIMESTAMP AS last_at
FROM job_alerts GROUP BY job_id
"""


def dedupe_alerts(job_alerts: DataFrame) -> DataFrame:
    """One row per (job, line): the earliest raising, ties to the smallest status (null last).

    ``copies`` counts all rows of the pair. A minimum over a struct picks
    the kept row inside the aggregation, so no window has to hold a pair's
    rows together.
    """
    first = F.min(
        F.struct(
            F.col("time_stamp").alias("t"),
            F.col("feedback_status").isNull().alias("status_missing"),
            F.col("feedback_status").alias("s"),
        )
    )
    return job_alerts.groupBy("job_id", "job_log_line").agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    ).select(
        "job_id",
        "job_log_line",
        F.col("_first.t").alias("time_stamp"),
        F.col("_first.s").alias("feedback_status"),
        "copies",
    )


def replace_with_deduped(alert_table: VersionedTable, spark: SparkSession) -> DataFrame:
    """Replace the alert table by its collapsed rows; readers see all old rows or all new ones."""
    replace_rows(dedupe_alerts(read_rows(spark, alert_table)), alert_table)
    return read_rows(spark, alert_table)


def _table_of(job_alerts: DataFrame) -> VersionedTable:
    """A new alert table that holds the rows of ``job_alerts``."""
    table = VersionedTable(fresh_folder(job_alerts.sparkSession, "alert_table"))
    append_rows(job_alerts, table, ALERT_COLUMNS)
    return table


def run_dedupe_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (job, line), the first raising, with its copy count; reads its tables from ``data_dir``."""
    return replace_with_deduped(_table_of(read_table(spark, data_dir, "job_alerts")), spark)


DEDUPE_ALERTS_SQL = """
SELECT job_id, job_log_line, time_stamp::TIMESTAMP AS time_stamp, feedback_status, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id, job_log_line
                               ORDER BY time_stamp, feedback_status NULLS LAST) AS rn,
            count(*) OVER (PARTITION BY job_id, job_log_line) AS copies
  FROM job_alerts
) WHERE rn = 1
"""


def merge_alerts(job_alerts: DataFrame, new_alerts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The alert table after merging a run's alerts on (job, line).

    Pairs already in the table keep their rows and get none; each new pair
    gets one row stamped ``run_time`` with status 0. Merging the same run
    twice changes nothing.
    """
    existing = job_alerts.select("job_id", "job_log_line").distinct()
    fresh = (
        new_alerts.select("job_id", "job_log_line")
        .distinct()
        .join(existing, ["job_id", "job_log_line"], "left_anti")
        .select(
            "job_id",
            "job_log_line",
            run_time_literal(run_time).alias("time_stamp"),
            F.lit(0).cast("int").alias("feedback_status"),
        )
    )
    return job_alerts.select(*ALERT_COLUMNS).unionByName(fresh)


def merge_into_table(alert_table: VersionedTable, new_alerts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Merge a run's alerts into the alert table in one step; readers see it before or after the merge."""
    spark = new_alerts.sparkSession
    replace_rows(merge_alerts(read_rows(spark, alert_table), new_alerts, run_time), alert_table)
    return read_rows(spark, alert_table)


def run_merge_alerts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert table after merging a run on (job, line); reads its tables from ``data_dir``."""
    table = _table_of(read_table(spark, data_dir, "job_alerts"))
    new = alert_records(read_table(spark, data_dir, "log_lines"), FIXED_RUN_TIME)
    return merge_into_table(table, new, FIXED_RUN_TIME)


MERGE_ALERTS_UPSERT_SQL = f"""
WITH n AS (SELECT DISTINCT job_id, job_log_line FROM ({ALERT_RECORDS_SQL}))
SELECT job_id, job_log_line, time_stamp::TIMESTAMP AS time_stamp, feedback_status FROM job_alerts
UNION ALL
SELECT job_id, job_log_line, {FIXED_RUN_TIME_SQL}, 0::INTEGER FROM n
WHERE NOT EXISTS (SELECT 1 FROM job_alerts a WHERE a.job_id = n.job_id AND a.job_log_line = n.job_log_line)
"""


def feedback_backlog(job_alerts: DataFrame) -> DataFrame:
    """Per job: pairs still waiting for review and the oldest of their rows."""
    pairs = job_alerts.groupBy("job_id", "job_log_line").agg(
        F.max((F.col("feedback_status") == 0).cast("int")).alias("has_pending"),
        F.max(((F.col("feedback_status") != 0)).cast("int")).alias("has_verdict"),
        F.min("time_stamp").alias("oldest"),
    )
    pending = pairs.where((F.col("has_pending") == 1) & (F.coalesce(F.col("has_verdict"), F.lit(0)) == 0))
    return pending.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("pending"), F.min("oldest").alias("oldest_pending")
    )


def run_feedback_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending alert pairs and the oldest of them per job; reads its tables from ``data_dir``."""
    return feedback_backlog(read_table(spark, data_dir, "job_alerts"))


FEEDBACK_BACKLOG_SQL = """
WITH p AS (
  SELECT job_id, job_log_line, min(time_stamp) AS oldest FROM job_alerts GROUP BY job_id, job_log_line
  HAVING count(*) FILTER (WHERE feedback_status = 0) > 0
     AND count(*) FILTER (WHERE feedback_status <> 0) = 0
)
SELECT job_id, count(*) AS pending, min(oldest)::TIMESTAMP AS oldest_pending FROM p GROUP BY job_id
"""


ALERT_REVIEW_OUTCOMES_SQL = """
WITH alerts AS (
  SELECT job_id, job_log_line,
         coalesce(bool_or(feedback_status = 1), false) AS yes, coalesce(bool_or(feedback_status = 2), false) AS no
  FROM job_alerts GROUP BY job_id, job_log_line
), jobs AS (
  SELECT job_id, count(*) FILTER (yes OR no) AS reviewed, count(*) FILTER (yes AND NOT no) AS confirmed,
         count(*) FILTER (no AND NOT yes) AS false_alarms, count(*) FILTER (yes AND no) AS disputed
  FROM alerts GROUP BY job_id
)
SELECT *, confirmed / reviewed, false_alarms / reviewed, disputed / reviewed FROM jobs WHERE reviewed > 0
"""


def alert_review_outcomes(alerts: DataFrame) -> DataFrame:
    """Per job, how many reviewed alerts were confirmed, false alarms or disputed, and their shares.

    An alert is a distinct (job, line). Status 1 confirms it and 2 marks a
    false alarm; replayed rows and rows without a verdict change nothing.
    """
    status = F.col("feedback_status")
    verdicts = alerts.groupBy("job_id", "job_log_line").agg(
        F.coalesce(F.max(status == 1), F.lit(False)).alias("yes"), F.coalesce(F.max(status == 2), F.lit(False)).alias("no")
    )
    yes, no = F.col("yes"), F.col("no")
    counts = verdicts.where(yes | no).groupBy("job_id").agg(
        F.count("*").alias("reviewed"),
        F.count_if(yes & ~no).alias("confirmed"),
        F.count_if(no & ~yes).alias("false_alarms"),
        F.count_if(yes & no).alias("disputed"),
    )
    share = lambda c: F.col(c) / F.col("reviewed")
    return counts.select(
        "*",
        share("confirmed").alias("confirmed_share"),
        share("false_alarms").alias("false_alarm_share"),
        share("disputed").alias("disputed_share"),
    )


def run_alert_review_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdicts on each job's reviewed alerts; reads its tables from ``data_dir``."""
    return alert_review_outcomes(read_table(spark, data_dir, "job_alerts"))


def trace_alerts_to_log_lines(job_alerts: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per alert (job and line), the log lines it came from, their hosts and the first to arrive.

    The alerts are those of the table and of the lines that the stand-in rule
    flags. Returns ``job_id, job_log_line, alert_rows, source_lines, hosts,
    first_received, first_line_id``; an alert without source lines stays, with
    zeros and nulls. Lines meet their alerts by digest, so that no text but
    that of alerts is shuffled.
    """
    rendered = alert_line(tokenize(F.coalesce(F.col("value"), F.lit(""))))
    flagged = stand_in_flag("value")
    lines = distinct_lines(log_lines.select("line_id", "job_id", "host", "received_at", rendered.alias("line"), flagged.alias("flagged")))
    arrival = F.when(F.col("received_at").isNotNull(), F.struct("received_at", "line_id"))
    sources = lines.select(
        "job_id", F.sha2("line", 256).alias("digest"), F.when(F.col("flagged"), F.col("line")).alias("job_log_line"),
        F.col("flagged").cast("int").alias("alerts"), F.lit(1).alias("lines"), "host", arrival.alias("arrival"),
    )
    raised = job_alerts.select("job_id", F.sha2("job_log_line", 256).alias("digest"), "job_log_line", F.lit(1).alias("alerts"), F.lit(0).alias("lines"))
    per_host = sources.unionByName(raised, allowMissingColumns=True).groupBy("job_id", "digest", "host").agg(
        F.max("job_log_line").alias("job_log_line"), F.sum("alerts").alias("alerts"), F.sum("lines").alias("lines"), F.min("arrival").alias("arrival")
    )
    found = per_host.groupBy("job_id", "digest").agg(
        F.max("job_log_line").alias("job_log_line"),
        F.sum("alerts").alias("alert_rows"),
        F.sum("lines").alias("source_lines"),
        F.count("host").alias("hosts"),
        F.min("arrival").alias("arrival"),
    )
    return found.where("alert_rows > 0").select(
        "job_id", "job_log_line", "alert_rows", "source_lines", "hosts",
        F.col("arrival.received_at").alias("first_received"), F.col("arrival.line_id").alias("first_line_id"),
    )


def run_trace_alerts_to_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source lines, hosts and first arrival of every alert; reads its tables from ``data_dir``."""
    return trace_alerts_to_log_lines(read_table(spark, data_dir, "job_alerts"), read_table(spark, data_dir, "log_lines"))


TRACE_ALERTS_TO_LOG_LINES_SQL = f"""
WITH lines AS (
  SELECT *, '[' || array_to_string({sql_tokens("coalesce(value, '')")}, ', ') || ']' AS line FROM ({DISTINCT_LOG_LINES_SQL})
),
raised AS (
  SELECT job_id, job_log_line, count(*) AS alert_rows
  FROM (SELECT job_id, job_log_line FROM job_alerts UNION ALL SELECT job_id, line FROM lines WHERE {FLAG_SQL})
  GROUP BY ALL
)
SELECT r.job_id, r.job_log_line, any_value(alert_rows) AS alert_rows, count(l.line_id) AS source_lines,
  count(DISTINCT l.host) AS hosts, min(l.received_at)::TIMESTAMP AS first_received, arg_min(l.line_id, (l.received_at, l.line_id)) AS first_line_id
FROM raised r LEFT JOIN lines l ON l.job_id IS NOT DISTINCT FROM r.job_id AND l.line IS NOT DISTINCT FROM r.job_log_line
GROUP BY r.job_id, r.job_log_line
"""
