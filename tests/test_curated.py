"""Curated views against plain-Python statements, and reports with odd headers, quotes and endings made up here."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from landfall.operators import csv_reports
from landfall.plans import contracts, curated, paging
from tests import brute, brute_pages

HEADER = b"Date, Employee ID ,COURSE,Completion Status,Minutes,extra\n"


@pytest.mark.parametrize("payload, reason, records", [
    (b"\xef\xbb\xbfstatus,employee_id,course_id,report_date\r\ndone,u1,c1,2026-06-01\r\n\r\n,u2,,\r\n", None, [["u1", "c1", "done", "2026-06-01", None], ["u2", None, None, None, None]]),
    (HEADER + b'2026-06-01,"a, ""b""\nc",x,ok,12,y\n2026-06-02,d', None, [['a, "b"\nc', "x", "ok", "2026-06-01", "12"], ["d", None, None, "2026-06-02", None]]),
    (HEADER + b'2026-06-01,"open,x,ok\n', csv_reports.OPEN_QUOTE, []), (HEADER + b"\xff", csv_reports.NOT_UTF8, []),
    (b"employee_id,status\n1,2\n", csv_reports.NO_COLUMN, []), (b"", csv_reports.NO_COLUMN, []), (HEADER, None, []),
])
def test_reading_odd_reports(payload, reason, records):
    assert csv_reports.read_report(payload, curated.REPORT_FIELDS, ["minutes"]) == (reason, records)


def test_report_history_reads_each_expected_path_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = curated.report_history(spark, folder).collect()
    files = {f["download_id"]: f for f in brute.rows(folder, "report_files")}
    paths = defaultdict(set)
    for row in rows:
        paths[files[row.download_id]["remote_path"]].add(row.download_id)
    assert rows and all(len(ids) == 1 for ids in paths.values())
    for download_id in {row.download_id for row in rows}:
        lines = [line for line in files[download_id]["raw_payload"].splitlines() if line]
        assert sum(row.download_id == download_id for row in rows) == len(lines) - 1
    assert all(row.status == row.status.upper() for row in rows if row.status)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_learner_progress(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    seen = defaultdict(list)
    for r in contracts.typed_enrollments(spark, folder).collect():
        seen["levelup", r.user_id, r.course_id].append((r.progress, False))
    for row, verdict in brute_pages.routed(folder).values():
        if (row["vendor"], row["data_domain"], verdict["status"]) == ("coursera", "learning_history", "completed"):
            for e in verdict["doc"].get("elements") or []:
                if isinstance(e, dict):
                    value = e.get("progress")
                    seen["coursera", e.get("userId"), e.get("contentId")].append((value if isinstance(value, (int, float)) and not isinstance(value, bool) else None, False))
    for r in curated.report_history(spark, folder).collect():
        seen[r.vendor, r.employee_id, r.course_id].append((None, r.status == "COMPLETED"))
    wanted = {}
    for key, records in seen.items():
        if all(isinstance(part, str) and part.strip() for part in key):
            values = [float(v) for v, _ in records if v is not None and math.isfinite(v)]
            wanted[key] = len(records), max(values, default=None), any(v >= 100 for v in values) or any(done for _, done in records)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in curated.learner_progress(spark, folder).collect()} == wanted


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_catalog_history(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    broken = {r.response_id for audit in (paging.levelup, paging.coursera, paging.linkedin, paging.harvard)
              for r in audit(spark, folder).filter("gap OR truncated").collect()}
    started = {o["run_id"]: o["started_at"].replace(tzinfo=None) for o in brute.rows(folder, "run_options")}
    catalogs = defaultdict(list)
    for i, (row, verdict) in brute_pages.routed(folder).items():
        if row["data_domain"] == "course_catalog" and row["vendor"] in curated.CATALOG_AUDITS and verdict["reason"] != "superseded":
            catalogs[row["vendor"], row["run_id"]].append((row["page_offset"], verdict, i not in broken))
    snapshots = defaultdict(list)
    for (vendor, run), pages in catalogs.items():
        if run in started and all(v["status"] == "completed" and whole for _, v, whole in pages):
            courses = {}
            for _, verdict, _ in sorted(pages, key=lambda page: page[0]):
                for _, records in brute.record_arrays(vendor, "course_catalog", verdict["doc"]):
                    for record in records:
                        excluded = isinstance(record, dict) and isinstance(record.get("vendor"), str) and record["vendor"].strip().lower() == "linkedin learning"
                        as_key = {"urn": record.get("id")} if vendor in brute_pages.HARVARD and isinstance(record, dict) else record
                        key = brute.course_key(vendor, as_key)
                        if key is not None and not (vendor == "levelup" and excluded):
                            title = record.get("name" if vendor in ("levelup", "coursera") else "title")
                            courses[key] = title if isinstance(title, str) else None
            snapshots[vendor].append((started[run], run, courses))
    wanted = set()
    for vendor, series in snapshots.items():
        series.sort(key=lambda s: s[:2])
        for i, (since, run, courses) in enumerate(series):
            for key, title in courses.items():
                if i and series[i - 1][2].get(key, ()) == title:
                    continue
                end = next((s[0] for s in series[i + 1 :] if s[2].get(key, ()) != title), None)
                wanted.add((vendor, key, run, title, since, end))
    assert {tuple(r) for r in curated.course_versions(spark, folder).collect()} == wanted
