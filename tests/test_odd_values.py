"""One unusual value decides only its own row. All values are made up for these tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.functions.json import canonical_json
from landfall.functions.params import redact_params_text
from landfall.operators import paging
from landfall.plans import ingest, ledger


def test_a_catalog_chain_goes_on_past_a_million_rows(spark):
    """A catalog has no course, so part of its chain key is null."""
    pages = spark.createDataFrame([("r", None, offset) for offset in (998_000, 999_000, 1_000_000, 1_001_000)],
                                  "run_id string, course_id string, page_offset bigint")
    found = paging.next_landed(pages, ["run_id", "course_id"], "page_offset", paging.OFFSET_BUCKET).collect()
    assert {r["page_offset"]: r["next_landed"] for r in found} == {
        998_000: 999_000, 999_000: 1_000_000, 1_000_000: 1_001_000, 1_001_000: None}


def test_unusual_bodies_get_their_own_verdict(spark):
    bodies = [b'{"a": "\\ud800"}', b"[" * 100_000, b'{"a": 1}', b"{", None]
    rows = spark.createDataFrame([(i, body) for i, body in enumerate(bodies)], "i int, body binary")
    found = [r[0] for r in rows.coalesce(1).orderBy("i").select(canonical_json(F.col("body"))).collect()]
    assert found == ['{"a":"�"}', None, '{"a":1}', None, None]
    assert redact_params_text('{"token": "\\ud800", "page": 1}') == ('{"token":"[REDACTED]","page":1}', ["�"])


@pytest.mark.parametrize("vendor, job", [("skillup", ingest.skillup), ("datacamp", ingest.datacamp)])
def test_a_day_with_nothing_to_land(spark, data_root, vendor, job):
    folder = f"{data_root}/sf0.001"
    running = ledger.current_runs(spark, folder).filter((F.col("vendor") == vendor) & (F.col("status") == "running"))
    assert {r.run_id for r in job(spark, folder).collect()} == {r.run_id for r in running.collect()}
