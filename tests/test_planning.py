"""Planning: worked examples of each rule, and what must hold for every row of the tables."""

from __future__ import annotations

import datetime as dt
from urllib.parse import quote

import pytest
from landfall.plans import planning as jobs
from landfall.sources import tables as tables_of
from tests import brute_planning as brute

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("tables", FOLDERS)
def test_windows_cover_the_history(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    ends = {r.run_id: r.started_at for r in tables_of.run_options(spark, folder).collect()}
    runs = {}
    for r in jobs.windows(spark, folder).orderBy("run_id", "window_index").collect():
        runs.setdefault(r.run_id, []).append(r)
    assert runs
    for run_id, found in runs.items():
        assert [r.window_index for r in found] == list(range(1, len(found) + 1))
        assert all(r.window_end == after.window_start and r.duration_days == 14 for r, after in zip(found, found[1:]))
        assert found[-1].window_start < ends[run_id] <= found[-1].window_end
        assert found[-1].window_end - ends[run_id] < dt.timedelta(days=1)


@pytest.mark.parametrize("tables", FOLDERS)
def test_detail_requests_name_their_course(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    paths = jobs.coursera_detail_requests(spark, folder).collect()
    queries = jobs.linkedin_detail_requests(spark, folder).collect()
    assert paths and queries
    assert all((r.path is None) if r.error else quote(r.course_id, safe="") in r.path for r in paths)
    assert all((r.params is None) if r.error else any(r.course_id in v for v in r.params.values()) for r in queries)


@pytest.mark.parametrize("tables", FOLDERS)
def test_selected_classes(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = {tuple(r) for r in jobs.selected_classes(spark, folder).collect()}
    assert got == brute.selected(folder)
    kept = {(r[0], r[2]) for r in got}
    for s in jobs.students_of_selected(spark, folder).collect():
        assert (s.response_id, s.class_id) in kept
