"""Ledger replay and its summaries against the same results stated in SQL."""

from __future__ import annotations

import pytest

from landfall.plans import ledger as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.current_runs, jobs.CURRENT_RUNS_SQL),
    (jobs.current_checkpoints, jobs.CURRENT_CHECKPOINTS_SQL),
    (jobs.current_run_courses, jobs.CURRENT_RUN_COURSES_SQL),
    (jobs.current_run_domains, jobs.CURRENT_RUN_DOMAINS_SQL),
    (jobs.current_ingested_files, jobs.CURRENT_INGESTED_FILES_SQL),
    (jobs.summarize_runs, jobs.RUN_SUMMARY_SQL),
    (jobs.newest_runs, jobs.LATEST_RUNS_SQL),
    (jobs.newest_run_records_by_domain, jobs.LATEST_RUN_RECORDS_BY_DOMAIN_SQL),
    (jobs.newest_run_status, jobs.LATEST_RUN_STATUS_SQL),
    (jobs.outstanding_work, jobs.PENDING_WORK_SQL),
    (jobs.daily_vendor_health, jobs.VENDOR_DAILY_HEALTH_SQL),
    (jobs.purge_expired, jobs.PURGE_EXPIRED_RUNS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_reclaim_stale_runs(spark, data_root, tables):
    import datetime as dt

    from tests import brute

    folder = f"{data_root}/{tables}"
    got = {r.vendor: (r.run_id, r.stale, r.run_failed) for r in jobs.reclaim_stale(spark, folder).collect()}
    events = sorted(brute.rows(folder, "ledger_events"), key=lambda e: e["seq"])
    registered = {e["run_id"] for e in events if e["entity"] == "run" and e["op"] == "register"}
    status = {r: "running" for r in registered}
    for e in events:
        if e["entity"] == "run" and e["op"] == "update" and e["run_id"] in registered:
            status[e["run_id"]] = e["status"]
    as_of = dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc)
    want = {}
    for lease in brute.rows(folder, "vendor_leases"):
        ttl = 14400 if lease["vendor"] in ("harvard_hmm", "harvard_spark") else 3600
        seen = lease["heartbeat_at"] if lease["heartbeat_at"] is not None else lease["acquired_at"]
        try:
            instant = dt.datetime.fromisoformat(seen)
            stale = instant.tzinfo is None or instant < as_of - dt.timedelta(seconds=ttl)
        except (TypeError, ValueError):
            stale = True
        want[lease["vendor"]] = (lease["run_id"], stale, stale and status.get(lease["run_id"]) == "running")
    assert got == want


def test_retention_snapshot(spark, data_root):
    from pyspark.sql import functions as F

    from landfall.operators import ledger as ops

    folder = f"{data_root}/sf0.01"
    events = spark.read.parquet(f"{folder}/ledger_events.parquet")
    plan = jobs.purge_plan(ops.runs(events), spark.read.parquet(f"{folder}/vendor_leases.parquet"),
                           jobs.AS_OF, jobs.RETENTION_DAYS)
    purged = {r.run_id for r in plan.filter("purged").select("run_id").collect()}
    assert purged
    kept = jobs.retained_events(events, plan)
    scoped = kept.filter(F.col("entity").isin("run", "page", "course", "domain"))
    assert not {r.run_id for r in scoped.select("run_id").distinct().collect()} & purged
    files = events.filter(F.col("entity") == "source_file")
    assert kept.filter(F.col("entity") == "source_file").count() == files.count()
    expected = events.filter(~(F.col("entity").isin("run", "page", "course", "domain")
                               & F.col("run_id").isin(*purged))).count()
    assert kept.count() == expected
