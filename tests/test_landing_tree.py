"""What jobs leave behind: whole runs in the ledger, single pages replaced, and nothing lost after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.operators import landing, ledger
from landfall.plans import ingest
from landfall.streaming import reports as report_stream
from landfall.streaming import responses as response_stream


@pytest.mark.parametrize("job", [ingest.levelup, ingest.datacamp, ingest.linkedin, ingest.fams, ingest.harvard],
                         ids=lambda job: job.__name__)
def test_a_run_is_recorded_and_lands_once(spark, data_root, tmp_path, job):
    folder, target = f"{data_root}/sf0.01", str(tmp_path)
    report = {r.run_id: r for r in job(spark, folder, target).collect()}
    assert report
    events = ingest.known_events(spark, folder, target)
    runs = ledger.runs(events)
    assert {r.run_id: r.status for r in runs.collect() if r.run_id in report} == {k: r.status for k, r in report.items()}
    if job is ingest.levelup:
        summary = ledger.run_summary(runs, ledger.checkpoints(events, runs), ledger.run_courses(events))
        names = ["course_catalog_records", "enrollment_records", "courses_succeeded", "courses_failed", "records_by_domain"]
        assert {r.run_id: [r[n] for n in names] for r in summary.collect() if r.run_id in report} == {
            k: [r[n] for n in names] for k, r in report.items()}
    if job is ingest.harvard:
        landed = sum(r.files_landed for r in report.values())
        assert landed == events.filter(F.col("entity") == "source_file").count() - spark.read.parquet(
            f"{folder}/ledger_events.parquet").filter(F.col("entity") == "source_file").count()
        assert landed == sum(len(r.files) for r in spark.read.json(f"{target}/file_manifests").collect())
    landed = spark.read.parquet(f"{target}/pages").count()
    assert landed == sum(len(r.entries) for r in spark.read.json(f"{target}/manifests").collect())
    paged = {r.run_id for r in events.filter(F.col("entity") == "page").select("run_id").distinct().collect()}
    again = {r.run_id for r in job(spark, folder, target).collect()}
    assert again == report.keys() - paged
    assert spark.read.parquet(f"{target}/pages").count() == landed


def test_one_page_is_replaced(spark, tmp_path):
    schema = "vendor string, data_domain string, ingestion_date string, run_id string, course_id string, page_offset bigint, body binary"
    old = [("v", "d", "2025-01-01", run, None, offset, b"old") for run in ("0012", "b") for offset in (0, 2)]
    landing.write_pages(spark.createDataFrame(old, schema), str(tmp_path / "pages"))
    new = spark.createDataFrame([("v", "d", "2025-01-01", "0012", None, 2, b"new")], schema)
    found = landing.write_pages(new, str(tmp_path / "pages")).collect()
    assert {(r.run_id, r.page_offset): bytes(r.body) for r in found} == {
        ("0012", 0): b"old", ("0012", 2): b"new", ("b", 0): b"old", ("b", 2): b"old"}
    assert len(found) == 4


@pytest.mark.parametrize("stream, module, step, folder_key", [
    (response_stream.land_response_stream, response_stream.landing, "manifest_rows", landing.MANIFEST_FOLDER),
    (report_stream.backfill_report_stream, report_stream, "folder_manifests", report_stream.FOLDER_KEY),
], ids=["responses", "reports"])
def test_a_stopped_stream_catches_up(spark, data_root, tmp_path, monkeypatch, stream, module, step, folder_key):
    """The first run stops between landing and the manifests."""
    def stop(*_):
        raise RuntimeError("stopped for the test")

    folder, out = f"{data_root}/sf0.01", str(tmp_path)
    with monkeypatch.context() as patch:
        patch.setattr(module, step, stop)
        with pytest.raises(Exception, match="stopped for the test"):
            stream(spark, folder, out)
    landed = spark.read.parquet(stream(spark, folder, out))
    folders = landed.select(*folder_key).distinct().count()
    assert folders > 0 and spark.read.json(f"{out}/manifests").count() == folders
