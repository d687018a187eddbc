"""Landed folders hold one file, however many tasks had rows of them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landfall.plans.ingest import replace_partitions
from landfall.session import fresh_output, prepare
from landfall.streaming.responses import land_response_stream


@pytest.fixture
def many_tasks(spark):
    """Keep small shuffle partitions apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


def files_of_runs(pages) -> set[int]:
    found = pages.select("run_id", F.input_file_name().alias("file")).groupBy("run_id").agg(F.count_distinct("file").alias("files"))
    return {row["files"] for row in found.collect()}


def test_replaced_partitions_hold_one_file(spark, many_tasks):
    out = fresh_output(spark, "one-file")
    rows = spark.range(0, 300, 1, 8).select((F.col("id") % 3).cast("string").alias("run_id"), "id")
    replace_partitions(rows, ["run_id"]).parquet(out)
    assert files_of_runs(spark.read.parquet(out)) == {1}


def test_streamed_pages_of_a_run_share_a_file(spark, many_tasks):
    """The responses are made up for this test."""
    prepare(spark)
    folder = fresh_output(spark, "streamed-tables")
    spark.range(0, 120, 1, 1).select(
        F.col("id").alias("response_id"), F.lit("datacamp").alias("vendor"), F.lit("learning_history").alias("data_domain"),
        F.concat(F.lit("run-"), F.col("id") % 2).alias("run_id"), F.lit(None).cast("string").alias("course_id"),
        F.col("id").alias("page_offset"), F.lit("{}").alias("request_parameters"), F.lit(200).alias("http_status"),
        F.lit('{"events": []}').cast("binary").alias("body"), F.timestamp_seconds("id").alias("fetched_at"),
    ).write.parquet(f"{folder}/api_responses.parquet")
    spark.range(0, 2, 1, 1).select(
        F.concat(F.lit("run-"), F.col("id")).alias("run_id"), F.timestamp_seconds(F.lit(86_400)).alias("started_at"), F.lit("UTC").alias("time_zone"),
    ).write.parquet(f"{folder}/run_options.parquet")
    log = land_response_stream(spark, folder, fresh_output(spark, "streamed-pages"))
    pages = spark.read.parquet(log)
    assert pages.count() == 120 and files_of_runs(pages) == {1}


def test_narrow_rows_of_many_folders_are_written_by_several_tasks(spark):
    out = fresh_output(spark, "many-folders")
    rows = spark.range(0, 80, 1, 8).select((F.col("id") % 40).cast("string").alias("run_id"), "id")
    replace_partitions(rows, ["run_id"], narrow=True).parquet(out)
    files = spark.read.parquet(out).inputFiles()
    assert len(files) == 40
    assert len({file.rsplit("/", 1)[1].split("-")[1] for file in files}) > 1
