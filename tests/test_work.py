"""Work-state jobs against the same results stated in SQL."""

from __future__ import annotations

import pytest


def test_routes_follow_policy(spark, data_root):
    from landfall.plans import ingest

    folder = f"{data_root}/sf0.01"
    rows = ingest.routes(spark, folder).collect()
    ids = [r.response_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert r.status in ("completed", "retryable_failed", "terminal_failed")
        if r.status == "completed":
            assert r.stored and r.reason is None
        else:
            assert r.reason is not None
        if r.discarded:
            assert r.latest


def test_routes_are_decided_without_the_bodies(spark, data_root):
    from landfall.plans import ingest

    files = ingest.routes(spark, f"{data_root}/sf0.001").inputFiles()
    assert files and not any("api_responses" in name for name in files)
