"""Response jobs against plain-Python statements of the same rules."""

from __future__ import annotations

import json

import pytest

from landfall.plans import responses as jobs
from tests import brute
from tests.oracle import assert_same

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", FOLDERS)
def test_record_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.response_id: r.records_count for r in jobs.record_counts(spark, folder).collect()}
    assert got == brute.count_records(folder)


@pytest.mark.parametrize("tables", FOLDERS)
def test_exploded_records_match_counts(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = jobs.exploded_records(spark, folder).groupBy("response_id").count().collect()
    expected = {k: v for k, v in brute.count_records(folder).items() if v > 0}
    assert {r.response_id: r["count"] for r in got} == expected


def test_exploded_record_values(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {}
    for r in jobs.exploded_records(spark, folder).selectExpr("response_id", "array_path", "pos", "to_json(record) j").collect():
        got[(r.response_id, r.array_path, r.pos)] = json.loads(r.j)
    expected = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        if parsed:
            for path, arr in brute.record_arrays(r["vendor"], r["data_domain"], doc):
                for i, x in enumerate(arr):
                    expected[(r["response_id"], path, i)] = x
    assert got.keys() == expected.keys()
    bad = [k for k in got if got[k] != expected[k]]
    assert not bad, [(got[k], expected[k]) for k in bad[:2]]


@pytest.mark.parametrize("tables", FOLDERS)
def test_failure_classes(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.response_id: (r.vendor, r.kind, r.retryable) for r in jobs.failure_classes(spark, folder).collect()}
    assert got == brute.classify(folder)


@pytest.mark.parametrize("tables", FOLDERS)
def test_redacted_error_text(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {r.response_id: r.error_text for r in jobs.redacted_error_text(spark, folder).collect()}
    expected = {r["response_id"]: brute.redact_text(r["error_text"])
                for r in brute.rows(folder, "api_responses") if r["error_text"] is not None}
    assert got == expected


def test_course_keys(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {(r.response_id, r.pos): r.course_id for r in jobs.catalog_course_keys(spark, folder).collect()}
    expected = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["data_domain"] != "course_catalog" or r["vendor"] not in ("levelup", "coursera", "linkedin"):
            continue
        if not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        if not parsed:
            continue
        for _, arr in brute.record_arrays(r["vendor"], r["data_domain"], doc):
            for i, rec in enumerate(arr):
                key = brute.course_key(r["vendor"], rec)
                if key is not None:
                    expected[(r["response_id"], i)] = key
    assert got == expected


@pytest.mark.parametrize("tables", FOLDERS)
@pytest.mark.parametrize("job,sql", [
    (jobs.fetch_timeline, jobs.RUN_FETCH_TIMELINE_SQL),
    (jobs.delivery_duplicates, jobs.DUPLICATE_DELIVERIES_SQL),
])
def test_profiles_match_sql(spark, data_root, tables, job, sql):
    folder = f"{data_root}/{tables}"
    assert_same(job(spark, folder), folder, sql) > 0


@pytest.mark.parametrize("tables", FOLDERS)
def test_failure_summary(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    classes = brute.classify(folder)
    groups = {}
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["response_id"] not in classes:
            continue
        vendor, kind, retry = classes[r["response_id"]]
        g = groups.setdefault((vendor, r["data_domain"], kind, retry), [0, set(), None, None])
        g[0] += 1
        g[1].add(r["run_id"])
        g[2] = r["fetched_at"] if g[2] is None else min(g[2], r["fetched_at"])
        g[3] = r["fetched_at"] if g[3] is None else max(g[3], r["fetched_at"])
    want = {k: (v[0], len(v[1]), v[2].replace(tzinfo=None), v[3].replace(tzinfo=None)) for k, v in groups.items()}
    got = {(r.vendor, r.data_domain, r.kind, r.retryable): (r.failures, r.runs, r.first_at.replace(tzinfo=None),
                                                            r.last_at.replace(tzinfo=None))
           for r in jobs.failure_summary(spark, folder).collect()}
    assert got == want
