"""Paging audit jobs, one per continuation rule.

Each job takes the 2xx responses of its feeds whose body is a JSON object,
computes the rule's verdict per page from the parsed body (a projection), keeps
each page key's latest fetch on the narrow verdict rows, and then compares
every page with the next one that landed in its chain.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.operators import paging, records
from landfall.session import prepare
from landfall.sources import tables
from landfall.sources.responses import latest_version, parsed_successes

BASE_COLUMNS = ["response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset", "window_start",
                "fetched_at", "http_status", "request_parameters", "body"]


def _object_pages(spark: SparkSession, folder: str, vendors: Sequence[str], domains: Sequence[str]) -> DataFrame:
    prepare(spark)
    resp = tables.api_responses(spark, folder).filter(
        F.col("vendor").isin(*vendors) & F.col("data_domain").isin(*domains)
    ).select(*BASE_COLUMNS)
    pages = parsed_successes(resp).filter(F.col("doc_kind") == "object")
    return pages.withColumn("p", paging.params(F.col("request_parameters")))


def _verdicts(pages: DataFrame, rule: dict, keep: Sequence[str]) -> DataFrame:
    cols = [F.col(c) for c in keep] + [v.alias(k) for k, v in rule.items()]
    return pages.select(*cols)


def _finish(df: DataFrame, key: Sequence[str], chain: Sequence[str], order: str, width: int,
            error: str | None, columns: Sequence[str]) -> DataFrame:
    latest = latest_version(df, key)
    audited = paging.gaps(paging.next_landed(latest, chain, order, width), "next", error)
    return audited.select(*columns)


def levelup(spark: SparkSession, folder: str) -> DataFrame:
    """Offset paging of both LevelUP domains, per (run, domain, course) chain."""
    pages = _object_pages(spark, folder, ["levelup"], ["course_catalog", "learning_history"])
    offset = F.col("page_offset")
    size = paging.int_param(F.col("p"), "_limit")
    recs = F.coalesce(
        F.size(F.coalesce(paging.as_array(paging.vget(F.col("doc"), "$.courses")),
                          paging.as_array(paging.vget(F.col("doc"), "$.enrollments")))),
        F.lit(0),
    )
    rule = paging.offset_rule(F.col("doc"), offset, size, recs)
    keep = ["response_id", "run_id", "data_domain", "course_id", "page_offset", "fetched_at"]
    v = _verdicts(pages, rule, keep)
    out = _finish(v, ["run_id", "data_domain", "course_id", "page_offset"], ["run_id", "data_domain", "course_id"],
                  "page_offset", paging.OFFSET_BUCKET, None,
                  ["response_id", "is_last", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_offset").select(
        "response_id", "is_last", "next_offset", "gap", "truncated")


def skillup_taxonomy(spark: SparkSession, folder: str) -> DataFrame:
    """Taxonomy paging: a boolean next-page flag alone decides."""
    pages = _object_pages(spark, folder, ["skillup"], ["skill_taxonomy"])
    rule = paging.flag_rule(F.col("doc"), F.col("page_offset"))
    v = _verdicts(pages, rule, ["response_id", "run_id", "page_offset", "fetched_at"])
    out = _finish(v, ["run_id", "page_offset"], ["run_id"], "page_offset", paging.PAGE_BUCKET, "cursor_error",
                  ["response_id", "cursor_error", "is_last", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_page")


def skillup_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Inventory paging with metadata under one of several keys."""
    pages = _object_pages(spark, folder, ["skillup"], ["skill_inventory"])
    size = paging.int_param(F.col("p"), "pageSize")
    rule = paging.metadata_rule(F.col("doc"), F.col("page_offset"), size, records.records_count(F.col("doc")))
    v = _verdicts(pages, rule, ["response_id", "run_id", "page_offset", "fetched_at"])
    out = _finish(v, ["run_id", "page_offset"], ["run_id"], "page_offset", paging.PAGE_BUCKET, None,
                  ["response_id", "is_last", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_page")


def skillup_assessments(spark: SparkSession, folder: str) -> DataFrame:
    """Assessment paging: a false flag or the page total stops even against a true flag."""
    pages = _object_pages(spark, folder, ["skillup"], ["assessment_history"])
    size = paging.int_param(F.col("p"), "PageSize")
    recs = F.coalesce(F.size(paging.as_array(paging.vget(F.col("doc"), "$.reports"))), F.lit(0))
    rule = paging.report_rule(F.col("doc"), F.col("page_offset"), size, recs)
    v = _verdicts(pages, rule, ["response_id", "run_id", "page_offset", "fetched_at"])
    out = _finish(v, ["run_id", "page_offset"], ["run_id"], "page_offset", paging.PAGE_BUCKET, None,
                  ["response_id", "is_last", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_page")


def datacamp(spark: SparkSession, folder: str) -> DataFrame:
    """Learning-event paging by the declared page count."""
    pages = _object_pages(spark, folder, ["datacamp"], ["learning_history"])
    rule = paging.page_count_rule(F.col("doc"), F.col("page_offset"))
    v = _verdicts(pages, rule, ["response_id", "run_id", "page_offset", "fetched_at"])
    out = _finish(v, ["run_id", "page_offset"], ["run_id"], "page_offset", paging.PAGE_BUCKET, "cursor_error",
                  ["response_id", "cursor_error", "is_last", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_page")


def coursera(spark: SparkSession, folder: str) -> DataFrame:
    """Cursor paging of the Coursera catalog and history."""
    pages = _object_pages(spark, folder, ["coursera"], ["course_catalog", "learning_history"])
    rule = paging.cursor_rule(F.col("doc"), F.col("page_offset"))
    v = _verdicts(pages, rule, ["response_id", "run_id", "data_domain", "page_offset", "fetched_at"])
    out = _finish(v, ["run_id", "data_domain", "page_offset"], ["run_id", "data_domain"], "page_offset",
                  paging.OFFSET_BUCKET, "cursor_error",
                  ["response_id", "is_last", "cursor_error", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_start")


def linkedin(spark: SparkSession, folder: str) -> DataFrame:
    """Link paging of the LinkedIn catalog and windowed history, chains per window."""
    pages = _object_pages(spark, folder, ["linkedin"], ["course_catalog", "learning_history"])
    start = paging.int_param(F.col("p"), "start")
    rule = paging.link_rule(F.col("doc"), start)
    v = _verdicts(pages.withColumn("start", start), rule,
                  ["response_id", "run_id", "data_domain", "window_start", "page_offset", "start", "fetched_at"])
    out = _finish(v, ["run_id", "data_domain", "page_offset"], ["run_id", "data_domain", "window_start"], "start",
                  paging.OFFSET_BUCKET, "cursor_error",
                  ["response_id", "start", "is_last", "cursor_error", "next", "gap", "truncated"])
    return out.withColumnRenamed("next", "next_start")


def harvard(spark: SparkSession, folder: str) -> DataFrame:
    """Harvard catalog paging: an empty page or the running total reaching the count stops."""
    pages = _object_pages(spark, folder, ["harvard_hmm", "harvard_spark"], ["course_catalog"])
    doc = F.col("doc")
    base = pages.select(
        "response_id", "run_id", "page_offset", "fetched_at", "doc",
        F.coalesce(F.size(paging.as_array(paging.vget(doc, "$.list"))), F.lit(0)).alias("records"),
        paging.int_param(F.col("p"), "limit").alias("size"),
    )
    latest = latest_version(base, ["run_id", "page_offset"])
    totals = paging.running_total(latest, ["run_id"], "page_offset", "records", paging.OFFSET_BUCKET, "running_total")
    rule = paging.count_rule(F.col("doc"), F.col("page_offset"), F.col("size"), F.col("records"),
                             F.col("running_total"))
    v = totals.select("response_id", "run_id", "page_offset", "running_total",
                      *[c.alias(k) for k, c in rule.items()])
    audited = paging.gaps(paging.next_landed(v, ["run_id"], "page_offset", paging.OFFSET_BUCKET), "next")
    return audited.select("response_id", "running_total", "is_last", F.col("next").alias("next_offset"),
                          "gap", "truncated")


def history_page_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Number LinkedIn history pages 1..n per run across its windows, by window then start.

    Pages are numbered within each window, then shifted by the page count of
    the run's earlier windows, so no task holds a whole run.
    """
    prepare(spark)
    resp = tables.api_responses(spark, folder).filter(
        (F.col("vendor") == "linkedin") & (F.col("data_domain") == "learning_history")
    )
    pairs = resp.select(
        "run_id", "window_start", paging.int_param(paging.params(F.col("request_parameters")), "start").alias("start")
    ).distinct()
    in_window = Window.partitionBy("run_id", "window_start").orderBy(F.col("start").asc_nulls_first())
    numbered = pairs.withColumn("_n", F.row_number().over(in_window))
    sizes = pairs.groupBy("run_id", "window_start").agg(F.count("*").alias("_size"))
    earlier = Window.partitionBy("run_id").orderBy(F.col("window_start").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0))).drop("_size")
    same_window = numbered["run_id"].eqNullSafe(offsets["run_id"]) & numbered["window_start"].eqNullSafe(
        offsets["window_start"])
    joined = numbered.join(offsets, same_window, "left")
    return joined.select(
        numbered["run_id"], numbered["window_start"], "start",
        (F.col("_before") + F.col("_n")).cast("bigint").alias("page_number"),
    )


NUMBER_HISTORY_PAGES_SQL = """
WITH pairs AS (
  SELECT DISTINCT run_id, window_start,
         TRY_CAST(json_extract(request_parameters, '$.start') AS BIGINT) AS start
  FROM api_responses WHERE vendor = 'linkedin' AND data_domain = 'learning_history')
SELECT run_id, window_start, start,
       ROW_NUMBER() OVER (PARTITION BY run_id ORDER BY window_start NULLS FIRST, start NULLS FIRST) AS page_number
FROM pairs
"""
