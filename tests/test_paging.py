"""Paging audits: made-up chains with their expected verdicts, and what must hold for every landed page."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from landfall.plans import paging as jobs
from tests.oracle import assert_same

NO, YES = False, True
NEXT_5 = {"paging": {"links": [{"rel": "prev", "href": "?start=0"}, {"rel": "next", "href": "/v2?count=5&start=5"}]}}

#: Per feed: its job, and chains of (position, body, verdict). A verdict lists the job's columns after response_id.
CHAINS = {
    "levelup/course_catalog": (jobs.levelup, [  # is_last, next_offset, gap, truncated
        [(0, {"totalItems": 5, "returnedItems": 2}, (NO, 2, NO, NO)), (2, {"totalItems": 5, "returnedItems": 2}, (NO, 4, NO, NO)),
         (4, {"totalItems": 5, "returnedItems": 1}, (YES, None, NO, NO))],
        [(0, {"totalItems": 9, "returnedItems": 2}, (NO, 2, YES, NO)), (4, {"totalItems": 9, "returnedItems": 2}, (NO, 6, NO, YES))],
        [(0, {"courses": [{}, {}]}, (NO, 2, NO, NO)), (2, {"courses": [{}]}, (YES, None, NO, NO))],
        [(0, {"totalItems": 9, "returnedItems": 0}, (YES, None, NO, NO))],
    ]),
    "skillup/skill_taxonomy": (jobs.skillup_taxonomy, [  # cursor_error, is_last, next_page, gap, truncated
        [(1, {"hasNextPage": True}, (NO, NO, 2, NO, NO)), (2, {"hasNextPage": False}, (NO, YES, None, NO, NO))],
        [(1, {"hasNextPage": True}, (NO, NO, 2, YES, NO)), (3, {"hasNextPage": True}, (NO, NO, 4, NO, YES))],
        [(1, {"hasNextPage": "true"}, (YES, None, None, NO, NO))],
    ]),
    "skillup/skill_inventory": (jobs.skillup_inventory, [  # is_last, next_page, gap, truncated
        [(1, {"pagination": {"hasNextPage": True}, "meta": {"hasNextPage": False}}, (NO, 2, NO, NO)),
         (2, {"metadata": {"pageNumber": 2, "totalPages": 2}}, (YES, None, NO, NO))],
        [(1, {"totalPages": 3}, (NO, 2, NO, YES))],
        [(1, {"items": [{}, {}]}, (NO, 2, NO, NO)), (2, {"items": [{}]}, (YES, None, NO, NO))],
    ]),
    "skillup/assessment_history": (jobs.skillup_assessments, [  # is_last, next_page, gap, truncated
        [(1, {"hasNextPage": True}, (NO, 2, NO, NO)), (2, {"hasNextPage": False, "totalPages": 9}, (YES, None, NO, NO))],
        [(1, {"hasNextPage": True, "totalPages": 1}, (YES, None, NO, NO))],
        [(1, {"totalPages": 2}, (NO, 2, NO, YES))],
        [(1, {"reports": [{}]}, (YES, None, NO, NO))],
    ]),
    "datacamp/learning_history": (jobs.datacamp, [  # cursor_error, is_last, next_page, gap, truncated
        [(1, {"meta": {"numberOfPages": 2}}, (NO, NO, 2, NO, NO)), (2, {"meta": {"numberOfPages": 2}}, (NO, YES, None, NO, NO))],
        [(1, {"meta": {"numberOfPages": True}}, (YES, None, None, NO, NO))],
        [(1, {"meta": {"numberOfPages": -1}}, (YES, None, None, NO, NO))],
        [(1, {}, (YES, None, None, NO, NO))],
    ]),
    "coursera/course_catalog": (jobs.coursera, [  # is_last, cursor_error, next_start, gap, truncated
        [(0, {"paging": {"next": "2"}}, (NO, NO, 2, NO, NO)), (2, {"paging": {"next": 4}}, (NO, NO, 4, NO, NO)),
         (4, {"paging": {"next": "https://api.example/x?limit=2&start=6"}}, (NO, NO, 6, YES, NO)),
         (8, {"paging": {"next": ""}}, (YES, NO, None, NO, NO))],
        [(2, {"paging": {"next": "2"}}, (NO, YES, None, NO, NO))],
        [(0, {"paging": {"next": "?start=1&start=2"}}, (NO, YES, None, NO, NO))],
        [(0, {"paging": {"next": "20\n"}}, (NO, YES, None, NO, NO))],
        [(0, {"paging": {"next": True}}, (NO, YES, None, NO, NO))],
        [(0, {}, (YES, NO, None, NO, NO))],
    ]),
    "linkedin/course_catalog": (jobs.linkedin, [  # start, is_last, cursor_error, next_start, gap, truncated
        [(0, NEXT_5, (0, NO, NO, 5, NO, NO)), (5, {"paging": {"links": []}}, (5, YES, NO, None, NO, NO))],
        [(5, NEXT_5, (5, NO, YES, None, NO, NO))],
        [(0, {"paging": {}}, (0, None, YES, None, NO, NO))],
    ]),
    "harvard_hmm/course_catalog": (jobs.harvard, [  # running_total, is_last, next_offset, gap, truncated
        [(0, {"count": 3, "list": [{}, {}]}, (2, NO, 2, NO, NO)), (2, {"count": 3, "list": [{}]}, (3, YES, None, NO, NO))],
        [(0, {"count": 9, "list": []}, (0, YES, None, NO, NO))],
        [(0, {"list": [{}]}, (1, NO, 2, NO, YES))],
    ]),
}


@pytest.mark.parametrize("feed", CHAINS)
def test_verdicts_of_a_chain(spark, tmp_path, feed):
    """Each chain is a run of its own; every page was also fetched before, with a body that must not count."""
    job, chains = CHAINS[feed]
    vendor, domain = feed.split("/")
    rows, expected = [], {}
    for run, chain in enumerate(chains):
        for position, body, verdict in chain:
            parameters = json.dumps({"start": position, "_limit": 2, "pageSize": 2, "PageSize": 2, "limit": 2})
            for hour, content in enumerate(({"stale": True}, body)):
                rows.append((len(rows), vendor, domain, f"run-{run}", position, parameters, 200,
                             json.dumps(content).encode(), dt.datetime(2025, 1, 1, hour)))
            expected[len(rows) - 1] = verdict
    pages = spark.createDataFrame(rows, "response_id bigint, vendor string, data_domain string, run_id string, page_offset bigint, "
                                        "request_parameters string, http_status int, body binary, fetched_at timestamp")
    pages.selectExpr("*", "cast(null as string) course_id", "cast(null as timestamp) window_start").write.parquet(
        f"{tmp_path}/api_responses.parquet")
    assert {r[0]: tuple(r)[1:] for r in job(spark, str(tmp_path)).collect()} == expected


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("feed", CHAINS)
def test_every_page_has_one_verdict(spark, data_root, tables, feed):
    found = CHAINS[feed][0](spark, f"{data_root}/{tables}").collect()
    assert found and len({r.response_id for r in found}) == len(found)
    assert not [r for r in found if (r.gap or r.truncated) and (r.is_last is not False or r.gap == r.truncated)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_history_page_numbers(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert assert_same(jobs.history_page_numbers(spark, folder), folder, jobs.NUMBER_HISTORY_PAGES_SQL) > 0
