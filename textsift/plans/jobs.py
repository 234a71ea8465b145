"""Job requests: dispatch, export registry, listing, restart chains and line volumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsift.plans.sql_common import DISTINCT_LOG_LINES_SQL
from textsift.session import checkpoint_root, workspace_folder
from textsift.sinks.tables import append_rows
from textsift.sources.tables import distinct_lines, read_table

# The two modes the entry point accepts, compared exactly (case and spaces matter).
TRAIN_MODE = "train"
RUN_MODE = "run"


def dispatch_job_requests(job_runs: DataFrame) -> DataFrame:
    """``job_id, mode, action, reason``: what the entry point does with each request.

    The mode check comes first: anything but exactly 'train' or 'run' is
    rejected as ``bad_mode``; an accepted mode without an input path is
    rejected as ``missing_argument``.
    """
    mode = F.col("mode")
    accepted = mode.isin(TRAIN_MODE, RUN_MODE)
    missing = F.col("input_path").isNull() | (F.col("input_path") == "")
    action = F.when(~accepted | mode.isNull(), F.lit("rejected")).when(missing, F.lit("rejected")).otherwise(mode)
    reason = (
        F.when(~accepted | mode.isNull(), F.lit("bad_mode"))
        .when(missing, F.lit("missing_argument"))
        .otherwise(F.lit(None).cast("string"))
    )
    return job_runs.select("job_id", "mode", action.alias("action"), reason.alias("reason"))


def run_dispatch_job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each request trains, scores or is rejected, and why; reads its tables from ``data_dir``."""
    return dispatch_job_requests(read_table(spark, data_dir, "job_runs"))


DISPATCH_JOB_REQUESTS_SQL = """
SELECT job_id, mode,
  CASE WHEN mode NOT IN ('train', 'run') THEN 'rejected'
       WHEN input_path IS NULL OR input_path = '' THEN 'rejected' ELSE mode END AS action,
  CASE WHEN mode NOT IN ('train', 'run') THEN 'bad_mode'
       WHEN input_path IS NULL OR input_path = '' THEN 'missing_argument' END AS reason
FROM job_runs
"""


def export_path(export_root: str, job_id) -> F.Column:
    """Where a scoring job's flagged-message CSV goes: ``<root>/test<job_id>.csv``."""
    return F.concat(F.lit(export_root.rstrip("/") + "/test"), F.col(job_id).cast("string"), F.lit(".csv"))


def output_registry_rows(job_runs: DataFrame, export_root: str) -> DataFrame:
    """``job_id, output_path`` for every request whose mode is exactly 'run'."""
    return job_runs.where(F.col("mode") == RUN_MODE).select(
        "job_id", export_path(export_root, "job_id").alias("output_path")
    )


def register_output_paths(job_runs: DataFrame, export_root: str, registry) -> DataFrame:
    """Append the registry rows to the output-registry table and return them."""
    rows = output_registry_rows(job_runs, export_root)
    append_rows(rows, registry)
    return rows


# Export root used by the registered jobs; the reports compare paths as text.
EXPORT_ROOT = "exports"


def run_register_output_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export path of every scoring request, appended to the registry; reads its tables from ``data_dir``."""
    registry = workspace_folder(spark, "tables/output_registry")
    return register_output_paths(read_table(spark, data_dir, "job_runs"), EXPORT_ROOT, registry)


REGISTER_OUTPUT_PATH_SQL = """
SELECT job_id, 'exports/test' || job_id::VARCHAR || '.csv' AS output_path FROM job_runs WHERE mode = 'run'
"""


def list_train_jobs(job_runs: DataFrame) -> DataFrame:
    """``id, name, status`` of every job, all as text."""
    return job_runs.select(F.col("job_id").cast("string").alias("id"), "name", "status")


def run_list_train_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, name and status of every job as text; reads its tables from ``data_dir``."""
    return list_train_jobs(read_table(spark, data_dir, "job_runs"))


LIST_TRAIN_JOBS_SQL = "SELECT job_id::VARCHAR AS id, name, status FROM job_runs"


def restart_chains(job_runs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``job_id, root_job_id, depth``: the original job each request restarts.

    Pointer doubling: every round each row jumps to its current root's root,
    so a chain of length n is resolved in about log2(n) joins. Each round's
    state is checkpointed to cut the lineage. ``restart_of`` values that name
    no known job end a chain.
    """
    checkpoint_root(job_runs.sparkSession)
    jobs = job_runs.select("job_id", "restart_of")
    known = jobs.select(F.col("job_id").alias("p"))
    links = jobs.join(known, jobs["restart_of"] == known["p"], "left").select(
        "job_id", F.col("p").alias("parent")
    )
    # state: root reached so far, links followed, and that root's own parent
    state = links.select(
        "job_id",
        F.coalesce("parent", "job_id").alias("root"),
        F.when(F.col("parent").isNotNull(), 1).otherwise(0).alias("depth"),
    )
    for _ in range(max_rounds):
        step = state.alias("s").join(
            state.alias("r"), F.col("s.root") == F.col("r.job_id"), "left"
        ).select(
            F.col("s.job_id").alias("job_id"),
            F.coalesce(F.col("r.root"), F.col("s.root")).alias("root"),
            (F.col("s.depth") + F.coalesce(F.col("r.depth"), F.lit(0))).alias("depth"),
            (F.coalesce(F.col("r.depth"), F.lit(0)) > 0).alias("moved"),
        )
        step = step.checkpoint()
        if step.where("moved").limit(1).count() == 0:
            state = step
            break
        state = step.drop("moved")
    else:
        raise RuntimeError("restart chains did not settle; is there a cycle in restart_of?")
    return state.select("job_id", F.col("root").alias("root_job_id"), F.col("depth").cast("int").alias("depth"))


def run_restart_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """The original job each request restarts, and the chain depth; reads its tables from ``data_dir``."""
    return restart_chains(read_table(spark, data_dir, "job_runs"))


RESTART_CHAINS_SQL = """
WITH RECURSIVE walk(job_id, cur, depth) AS (
  SELECT job_id, job_id, 0 FROM job_runs
  UNION ALL
  SELECT w.job_id, p.job_id, w.depth + 1
  FROM walk w JOIN job_runs j ON j.job_id = w.cur JOIN job_runs p ON p.job_id = j.restart_of
)
SELECT job_id, arg_max(cur, depth) AS root_job_id, max(depth)::INTEGER AS depth FROM walk GROUP BY job_id
"""


def job_line_volumes(job_runs: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per job in either table: known, mode, status, lines, chars and emission range.

    Lines are aggregated per job before the join, so the join sees one row
    per job on each side.
    """
    per_job = distinct_lines(log_lines).groupBy("job_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.char_length("value")).alias("chars"),
        F.min("emitted_at").alias("first_emitted"),
        F.max("emitted_at").alias("last_emitted"),
    )
    jobs = job_runs.select("job_id", "mode", "status", F.lit(True).alias("known"))
    joined = jobs.join(per_job, "job_id", "full_outer")
    return joined.select(
        "job_id",
        F.coalesce(F.col("known"), F.lit(False)).alias("known"),
        "mode",
        "status",
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.col("chars"), F.lit(0)).cast("bigint").alias("chars"),
        "first_emitted",
        "last_emitted",
    )


def run_job_line_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, characters and emission range per job, known or not; reads its tables from ``data_dir``."""
    return job_line_volumes(read_table(spark, data_dir, "job_runs"), read_table(spark, data_dir, "log_lines"))


JOB_LINE_VOLUMES_SQL = f"""
WITH l AS (
  SELECT job_id, count(*) AS lines, sum(length(value)) AS chars,
         min(emitted_at) AS first_emitted, max(emitted_at) AS last_emitted
  FROM ({DISTINCT_LOG_LINES_SQL}) GROUP BY job_id
)
SELECT coalesce(j.job_id, l.job_id) AS job_id, j.job_id IS NOT NULL AS known, j.mode, j.status,
       coalesce(l.lines, 0)::BIGINT AS lines, coalesce(l.chars, 0)::BIGINT AS chars,
       l.first_emitted::TIMESTAMP AS first_emitted, l.last_emitted::TIMESTAMP AS last_emitted
FROM job_runs j FULL OUTER JOIN l ON j.job_id = l.job_id
"""
