"""The nightly job against a plain-Python statement of its rules, its landing tree, and a second and a broken-off night."""

from __future__ import annotations

import datetime as dt
import hashlib
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F
from landfall.plans.ingest import known_events
from landfall.session import fresh_output
from landfall.sources import tables as tables_of
from tests import brute

PER_COURSE = {("levelup", "learning_history"), ("coursera", "course_detail"), ("linkedin", "course_detail")}
DONE, RETRY, TERMINAL = "completed", "retryable_failed", "terminal_failed"


def day_of(text):
    for form in ("%Y-%m-%d", "%Y%m%d"):
        try:
            return dt.datetime.strptime(text, form).date()
        except ValueError:
            pass
    return None


def report_branches(folder, runs, started):
    """run -> (files landed, files failed, unusable feed), for open Harvard runs in the order in which they started."""
    done = {(e["vendor"], e["source_key"]) for e in brute.rows(folder, "ledger_events") if e["entity"] == "source_file"}
    stored = {(f["run_id"], f["vendor"], f["remote_path"]) for f in brute.rows(folder, "report_files")
              if f["raw_payload"] and "/" not in f["file_name"] and f["file_size"] == len(f["raw_payload"])}
    out = {}
    for run in sorted(runs, key=lambda r: (started[r], r)):
        due, unusable = set(), False
        for feed in brute.rows(folder, "report_feeds"):
            if feed["vendor"] != runs[run]:
                continue
            last = started[run].astimezone(ZoneInfo(feed["time_zone"])).date() - dt.timedelta(feed["lag_days"])
            text = (feed["history_start"] or "").strip()
            first = day_of(text) if text else last
            if first is None or first > last:
                unusable = True
                continue
            due |= {f"{feed['remote_dir']}/{feed['file_prefix']}{first + dt.timedelta(i):%Y%m%d}.csv" for i in range((last - first).days + 1)}
        due = {path for path in due if (runs[run], path) not in done}
        landed = {path for path in due if (run, runs[run], path) in stored}
        done |= {(runs[run], path) for path in landed}
        out[run] = len(landed), len(due - landed), unusable
    return out


def test_events_of_an_unfinished_night_do_not_count(spark, data_root):
    folder, tree = f"{data_root}/sf0.01", fresh_output(spark, "night")
    events = tables_of.ledger_events(spark, folder)
    events.limit(5).withColumn("job", F.lit("stopped")).write.parquet(f"{tree}/night_events")
    assert known_events(spark, folder, tree).count() == events.count()
    spark.createDataFrame([("other",)], "job string").write.parquet(f"{tree}/night_commits")
    assert known_events(spark, folder, tree).count() == events.count()
