"""Ingestion roll-ups of the simpler vendors against plain-Python statements of their rules."""

from __future__ import annotations

import pytest
from landfall.plans import ingest
from tests import brute_ingest as brute

DOMAINS = {
    "skillup": ("skill_taxonomy", "skill_inventory", "assessment_history"),
    "datacamp": ("course_catalog_live", "course_catalog_archived", "learning_history"),
}


def _rows(df):
    out = {}
    for r in df.collect():
        values = list(r)[1:]
        values[-1] = tuple(sorted(values[-1].items()))
        out[r.run_id] = tuple(values)
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_three_domain_vendors(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert _rows(ingest.skillup(spark, folder)) == brute.three_domain(
        folder, "skillup", DOMAINS["skillup"], brute.skillup_completes)
    assert _rows(ingest.datacamp(spark, folder)) == brute.three_domain(
        folder, "datacamp", DOMAINS["datacamp"], brute.datacamp_completes)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fams(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert _rows(ingest.fams(spark, folder)) == brute.fams(folder)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_levelup(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    got = _rows(ingest.levelup(spark, folder))
    got = {k: (v[0], v[1], v[2].replace(tzinfo=None) if v[2] else None, *v[3:]) for k, v in got.items()}
    want = {k: (v[0], v[1], v[2].replace(tzinfo=None) if v[2] else None, *v[3:])
            for k, v in brute.levelup(folder).items()}
    assert got == want
