"""LevelUP contract checks against a plain walk over the same pages."""

from __future__ import annotations

import pytest

from landfall.plans import contracts as jobs
from tests import brute
from tests.levelup_pages import violations


def expected(folder: str, domain: str) -> set[tuple]:
    out = set()
    for r in brute.distinct(brute.rows(folder, "api_responses"), "response_id"):
        if r["vendor"] != "levelup" or r["data_domain"] != domain or not brute.ok(r["http_status"]):
            continue
        doc, parsed = brute.parse(r["body"])
        if parsed:
            out |= {(r["response_id"], p, c) for p, c in violations(domain, doc)}
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("domain,job", [
    ("course_catalog", jobs.course_violations),
    ("learning_history", jobs.enrollment_violations),
])
def test_violations(spark, data_root, tables, domain, job):
    folder = f"{data_root}/{tables}"
    got = {(r.response_id, r.path, r.code) for r in job(spark, folder).collect()}
    want = expected(folder, domain)
    assert got == want, (sorted(got - want)[:5], sorted(want - got)[:5])
