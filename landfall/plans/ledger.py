"""Ledger jobs: current state, summaries, the status read, retention and lease reclaim.

Each job takes a session and the folder holding the input tables, and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the input tables; the tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.iso import iso_to_instant
from landfall.operators import ledger
from landfall.session import fresh_output, prepare
from landfall.sources import tables

SERVICE_TIME_ZONE = "Asia/Ho_Chi_Minh"
RETENTION_DAYS = 30
AS_OF = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
# Lease time-to-live in seconds; the daily-file vendors hold their lock longer.
LEASE_TTL_SECONDS = 3600
LEASE_TTL_BY_VENDOR = {"harvard_hmm": 14400, "harvard_spark": 14400}
STALE_LOCK_MESSAGE = "Stale vendor lock was reclaimed"


def _state(spark: SparkSession, folder: str):
    prepare(spark)
    events = tables.ledger_events(spark, folder)
    run_state = ledger.runs(events)
    return events, run_state


def current_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every registered run."""
    _, run_state = _state(spark, folder)
    return run_state


def current_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every page checkpoint."""
    events, run_state = _state(spark, folder)
    return ledger.checkpoints(events, run_state)


def current_run_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every course registered for a run."""
    events, _ = _state(spark, folder)
    return ledger.run_courses(events)


def current_run_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every data domain of each run."""
    events, _ = _state(spark, folder)
    return ledger.run_domains(events)


def current_ingested_files(spark: SparkSession, folder: str) -> DataFrame:
    """Source files already ingested per vendor and domain."""
    events, _ = _state(spark, folder)
    return ledger.ingested_files(events)


def summarize_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Record counters, course counts and completed records by domain for every run."""
    events, run_state = _state(spark, folder)
    summary = ledger.run_summary(run_state, ledger.checkpoints(events, run_state), ledger.run_courses(events))
    return summary.select(
        "run_id", "vendor", "status", "course_catalog_records", "enrollment_records",
        "courses_succeeded", "courses_failed", "records_by_domain",
    )


def newest_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Each vendor's newest run."""
    _, run_state = _state(spark, folder)
    return ledger.latest_runs(run_state).select("vendor", "run_id", "status", "started_at", "finished_at")


def newest_run_records_by_domain(spark: SparkSession, folder: str) -> DataFrame:
    """For each vendor's newest run, the records landed per domain, as flat rows."""
    events, run_state = _state(spark, folder)
    latest = ledger.latest_runs(run_state).select("vendor", "run_id")
    by_domain = ledger.completed_records_by_domain(ledger.checkpoints(events, run_state))
    return latest.join(by_domain, "run_id").select("vendor", "run_id", "data_domain", "records")


def newest_run_status(spark: SparkSession, folder: str) -> DataFrame:
    """The status read: each vendor's newest run with its counters and records by domain."""
    events, run_state = _state(spark, folder)
    latest = ledger.latest_runs(run_state).select("vendor", "run_id")
    summary = ledger.run_summary(run_state, ledger.checkpoints(events, run_state), ledger.run_courses(events))
    return latest.join(summary.drop("vendor"), "run_id").select(
        "vendor", "run_id", "status", "started_at", "finished_at", "error_message",
        "course_catalog_records", "enrollment_records", "courses_succeeded", "courses_failed",
        "records_by_domain",
    )


def outstanding_work(spark: SparkSession, folder: str) -> DataFrame:
    """Courses and domains of each run that still need processing, ordered by key."""
    events, _ = _state(spark, folder)
    return ledger.pending_work(ledger.run_courses(events), ledger.run_domains(events))


def daily_vendor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Runs per vendor and service-local day, by outcome, with completed records."""
    events, run_state = _state(spark, folder)
    return ledger.vendor_daily_health(run_state, ledger.checkpoints(events, run_state), SERVICE_TIME_ZONE)


def purge_plan(run_state: DataFrame, leases: DataFrame, as_of: dt.datetime, days: int) -> DataFrame:
    """Runs with a flag ``purged``: finished before the cutoff and holding no lease."""
    cutoff = F.lit(as_of - dt.timedelta(days=days))
    held = leases.select("vendor", "run_id").distinct().withColumn("leased", F.lit(True))
    return (
        run_state.join(held, ["vendor", "run_id"], "left")
        .withColumn(
            "purged",
            F.col("status").isin(*ledger.RUN_FINAL)
            & F.col("finished_at").isNotNull()
            & (F.col("finished_at") < cutoff)
            & F.col("leased").isNull(),
        )
        .withColumn("purged", F.coalesce(F.col("purged"), F.lit(False)))
    )


def retained_events(events: DataFrame, plan: DataFrame) -> DataFrame:
    """The ledger without the run, page, course and domain events of purged runs.

    Ingested source files are never purged.
    """
    gone = plan.filter("purged").select("run_id")
    run_scoped = F.col("entity").isin("run", "page", "course", "domain")
    scoped = events.filter(run_scoped).join(gone, "run_id", "left_anti")
    return scoped.unionByName(events.filter(~run_scoped))


def purge_expired(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ledger retention, write the new ledger snapshot, and count purged and kept runs."""
    events, run_state = _state(spark, folder)
    plan = purge_plan(run_state, tables.vendor_leases(spark, folder), AS_OF, RETENTION_DAYS)
    out = fresh_output(spark, "ledger_snapshot")
    retained_events(events, plan).write.mode("errorifexists").parquet(out)
    return plan.groupBy("vendor").agg(
        F.count_if(F.col("purged")).alias("purged_runs"),
        F.count_if(~F.col("purged")).alias("kept_runs"),
    )


def lease_review(leases: DataFrame, run_state: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Every lease with ``stale`` and ``run_failed`` flags.

    A lease is stale when its last heartbeat (else acquisition time) is not
    ISO-8601 text with a zone, or is older than the vendor's time-to-live.
    """
    ttl = F.lit(LEASE_TTL_SECONDS)
    for vendor, seconds in LEASE_TTL_BY_VENDOR.items():
        ttl = F.when(F.col("vendor") == vendor, F.lit(seconds)).otherwise(ttl)
    last_seen = iso_to_instant(F.coalesce(F.col("heartbeat_at"), F.col("acquired_at")), require_zone=True)
    as_of_ts = F.lit(as_of)
    stale = last_seen.isNull() | (last_seen < as_of_ts - F.make_interval(secs=ttl))
    running = run_state.select("run_id", (F.col("status") == ledger.RUN_RUNNING).alias("running"))
    return (
        leases.withColumn("stale", F.coalesce(stale, F.lit(True)))
        .join(running, "run_id", "left")
        .withColumn("run_failed", F.col("stale") & F.coalesce(F.col("running"), F.lit(False)))
    )


def reclaim_stale(spark: SparkSession, folder: str) -> DataFrame:
    """Fail runs held by stale leases: append run updates to the ledger, drop stale leases."""
    events, run_state = _state(spark, folder)
    leases = tables.vendor_leases(spark, folder)
    review = lease_review(leases, run_state, AS_OF).cache()
    base = events.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    # Leases hold at most one row per vendor, so numbering them is a tiny window.
    appended = review.filter("run_failed").select(
        (F.lit(base) + F.row_number().over(Window.orderBy("vendor"))).cast("bigint").alias("seq"),
        F.lit("run").alias("entity"), F.lit("update").alias("op"), "run_id", "vendor",
        F.lit("failed").alias("status"), F.lit(STALE_LOCK_MESSAGE).alias("error_message"),
        F.lit(AS_OF).alias("changed_at"),
    )
    out = fresh_output(spark, "lease_reclaim")
    appended.write.mode("errorifexists").parquet(f"{out}/ledger_append")
    review.filter(~F.col("stale")).select(*leases.columns).write.mode("errorifexists").parquet(f"{out}/leases")
    return review.select("vendor", "run_id", "stale", "run_failed")


# The same results stated in SQL over the input tables, one statement per job above; the tests compare them.

_RUNS_CTE = """
runs AS (
  SELECT r.run_id, r.vendor, COALESCE(u.status, 'running') AS status, r.started_at,
         u.changed_at AS finished_at, u.error_message,
         COALESCE(c.catalog_completed, false) AS catalog_completed
  FROM (SELECT run_id, vendor, changed_at AS started_at,
               ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY seq) AS rn
        FROM ledger_events WHERE entity = 'run' AND op = 'register') r
  LEFT JOIN (SELECT run_id, status, changed_at, error_message,
                    ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
             FROM ledger_events WHERE entity = 'run' AND op = 'update') u
    ON u.run_id = r.run_id AND u.rn = 1
  LEFT JOIN (SELECT run_id, catalog_completed,
                    ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY seq DESC) AS rn
             FROM ledger_events WHERE entity = 'run' AND catalog_completed IS NOT NULL) c
    ON c.run_id = r.run_id AND c.rn = 1
  WHERE r.rn = 1
)"""

_CHECKPOINTS_CTE = """
pe AS (SELECT *, COALESCE(course_id, '') AS cid FROM ledger_events WHERE entity = 'page'),
pfirst AS (SELECT run_id, data_domain, cid, page_offset, changed_at,
                  ROW_NUMBER() OVER (PARTITION BY run_id, data_domain, cid, page_offset ORDER BY seq) AS rn
           FROM pe),
plast AS (SELECT run_id, data_domain, cid, page_offset, status, changed_at, records_count, error_message,
                 ROW_NUMBER() OVER (PARTITION BY run_id, data_domain, cid, page_offset ORDER BY seq DESC) AS rn
          FROM pe),
checkpoints AS (
  SELECT l.run_id, l.data_domain, l.cid AS course_id, l.page_offset, runs.vendor, l.status,
         f.changed_at AS started_at, l.changed_at AS finished_at,
         CAST(CASE WHEN l.status = 'completed' THEN l.records_count ELSE 0 END AS BIGINT) AS records_count,
         CASE WHEN l.status = 'completed' THEN NULL ELSE l.error_message END AS error_message
  FROM plast l
  JOIN pfirst f ON f.run_id = l.run_id AND f.data_domain IS NOT DISTINCT FROM l.data_domain
               AND f.cid = l.cid AND f.page_offset IS NOT DISTINCT FROM l.page_offset AND f.rn = 1
  LEFT JOIN runs ON runs.run_id = l.run_id
  WHERE l.rn = 1
)"""

_COURSES_CTE = """
creg AS (SELECT run_id, course_id, MIN(seq) AS reg_seq FROM ledger_events
         WHERE entity = 'course' AND op = 'register' GROUP BY run_id, course_id),
cupd AS (SELECT run_id, course_id, seq, status, error_message,
                ROW_NUMBER() OVER (PARTITION BY run_id, course_id ORDER BY seq DESC) AS rn
         FROM ledger_events WHERE entity = 'course' AND op = 'update'),
courses AS (
  SELECT r.run_id, r.course_id,
         CASE WHEN u.seq > r.reg_seq THEN u.status ELSE 'pending' END AS status,
         CASE WHEN u.seq > r.reg_seq THEN u.error_message END AS error_message
  FROM creg r LEFT JOIN cupd u ON u.run_id = r.run_id AND u.course_id IS NOT DISTINCT FROM r.course_id
                                AND u.rn = 1
)"""

_DOMAINS_CTE = """
dkeys AS (SELECT DISTINCT run_id, data_domain FROM ledger_events WHERE entity = 'domain'),
dupd AS (SELECT run_id, data_domain, status, error_message,
                ROW_NUMBER() OVER (PARTITION BY run_id, data_domain ORDER BY seq DESC) AS rn
         FROM ledger_events WHERE entity = 'domain' AND op = 'update'),
domains AS (
  SELECT k.run_id, k.data_domain, COALESCE(u.status, 'pending') AS status, u.error_message
  FROM dkeys k LEFT JOIN dupd u ON u.run_id = k.run_id AND u.data_domain IS NOT DISTINCT FROM k.data_domain
                                 AND u.rn = 1
)"""

_SUMMARY_CTE = """
bydomain AS (SELECT run_id, data_domain, CAST(COALESCE(SUM(records_count), 0) AS BIGINT) AS records
             FROM checkpoints WHERE status = 'completed' GROUP BY run_id, data_domain),
summary AS (
  SELECT runs.run_id, runs.vendor, runs.status, runs.started_at, runs.finished_at, runs.error_message,
         CAST(COALESCE((SELECT SUM(records) FROM bydomain b WHERE b.run_id = runs.run_id
                        AND b.data_domain = 'course_catalog'), 0) AS BIGINT) AS course_catalog_records,
         CAST(COALESCE((SELECT SUM(records) FROM bydomain b WHERE b.run_id = runs.run_id
                        AND b.data_domain = 'learning_history'), 0) AS BIGINT) AS enrollment_records,
         CAST((SELECT COUNT(*) FROM courses c WHERE c.run_id = runs.run_id
               AND c.status = 'completed') AS BIGINT) AS courses_succeeded,
         CAST((SELECT COUNT(*) FROM courses c WHERE c.run_id = runs.run_id
               AND c.status IN ('failed', 'retryable_failed', 'terminal_failed')) AS BIGINT) AS courses_failed,
         COALESCE((SELECT MAP(LIST(data_domain), LIST(records)) FROM bydomain b
                   WHERE b.run_id = runs.run_id AND b.data_domain IS NOT NULL), MAP()) AS records_by_domain
  FROM runs
)"""

_LATEST_CTE = """
latest AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor ORDER BY started_at DESC, run_id DESC) AS rn
                          FROM runs WHERE vendor IS NOT NULL) WHERE rn = 1)"""

CURRENT_RUNS_SQL = f"WITH {_RUNS_CTE} SELECT * FROM runs"

CURRENT_CHECKPOINTS_SQL = f"WITH {_RUNS_CTE}, {_CHECKPOINTS_CTE} SELECT * FROM checkpoints"

CURRENT_RUN_COURSES_SQL = f"WITH {_COURSES_CTE} SELECT * FROM courses"

CURRENT_RUN_DOMAINS_SQL = f"WITH {_DOMAINS_CTE} SELECT * FROM domains"

CURRENT_INGESTED_FILES_SQL = """
SELECT vendor, data_domain, source_key, run_id, changed_at AS completed_at
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor, data_domain, source_key ORDER BY seq DESC) AS rn
      FROM ledger_events WHERE entity = 'source_file') WHERE rn = 1
"""

RUN_SUMMARY_SQL = f"""WITH {_RUNS_CTE}, {_CHECKPOINTS_CTE}, {_COURSES_CTE}, {_SUMMARY_CTE}
SELECT run_id, vendor, status, course_catalog_records, enrollment_records, courses_succeeded,
       courses_failed, records_by_domain FROM summary"""

LATEST_RUNS_SQL = f"""WITH {_RUNS_CTE}, {_LATEST_CTE}
SELECT vendor, run_id, status, started_at, finished_at FROM latest"""

LATEST_RUN_RECORDS_BY_DOMAIN_SQL = f"""WITH {_RUNS_CTE}, {_CHECKPOINTS_CTE}, {_LATEST_CTE}
SELECT l.vendor, l.run_id, c.data_domain, CAST(COALESCE(SUM(c.records_count), 0) AS BIGINT) AS records
FROM latest l JOIN checkpoints c ON c.run_id = l.run_id
WHERE c.status = 'completed'
GROUP BY l.vendor, l.run_id, c.data_domain"""

LATEST_RUN_STATUS_SQL = f"""WITH {_RUNS_CTE}, {_CHECKPOINTS_CTE}, {_COURSES_CTE}, {_SUMMARY_CTE}, {_LATEST_CTE}
SELECT l.vendor, s.run_id, s.status, s.started_at, s.finished_at, s.error_message,
       s.course_catalog_records, s.enrollment_records, s.courses_succeeded, s.courses_failed,
       s.records_by_domain
FROM latest l JOIN summary s ON s.run_id = l.run_id"""

PENDING_WORK_SQL = f"""WITH {_COURSES_CTE}, {_DOMAINS_CTE}
SELECT * FROM (
  SELECT run_id, 'course' AS kind, course_id AS item, status FROM courses
  WHERE status IN ('pending', 'failed', 'retryable_failed')
  UNION ALL
  SELECT run_id, 'domain' AS kind, data_domain AS item, status FROM domains
  WHERE status IN ('pending', 'failed', 'retryable_failed'))
ORDER BY run_id, kind, item"""

VENDOR_DAILY_HEALTH_SQL = f"""WITH {_RUNS_CTE}, {_CHECKPOINTS_CTE},
rec AS (SELECT run_id, SUM(records_count) AS records FROM checkpoints WHERE status = 'completed' GROUP BY run_id)
SELECT runs.vendor, CAST(timezone('{SERVICE_TIME_ZONE}', runs.started_at) AS DATE) AS day,
       COUNT(*) AS runs,
       COUNT(*) FILTER (WHERE status = 'succeeded') AS succeeded,
       COUNT(*) FILTER (WHERE status = 'partial_failure') AS partial_failure,
       COUNT(*) FILTER (WHERE status = 'failed') AS failed,
       COUNT(*) FILTER (WHERE status = 'running') AS running,
       CAST(COALESCE(SUM(rec.records), 0) AS BIGINT) AS records
FROM runs LEFT JOIN rec ON rec.run_id = runs.run_id
GROUP BY 1, 2"""

PURGE_EXPIRED_RUNS_SQL = f"""WITH {_RUNS_CTE},
flagged AS (
  SELECT runs.vendor,
         (status IN ('succeeded', 'partial_failure', 'failed') AND finished_at IS NOT NULL
          AND finished_at < TIMESTAMPTZ '2026-09-01 00:00:00+00' - INTERVAL 30 DAY
          AND NOT EXISTS (SELECT 1 FROM vendor_leases l WHERE l.vendor = runs.vendor
                          AND l.run_id = runs.run_id)) AS purged
  FROM runs)
SELECT vendor, COUNT(*) FILTER (WHERE purged) AS purged_runs, COUNT(*) FILTER (WHERE NOT purged) AS kept_runs
FROM flagged GROUP BY vendor"""
