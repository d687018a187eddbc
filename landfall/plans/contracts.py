"""Contract jobs of the LevelUP feeds: violations, drift, course selection, typed enrollments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.iso import iso_to_instant
from landfall.functions.json import as_array, as_bool, as_int, as_number, as_string
from landfall.operators import contracts, records
from landfall.session import prepare
from landfall.sources import tables
from landfall.sources.responses import latest_version_flag, parsed_successes

EXCLUDED_COURSE_VENDOR = "linkedin learning"


def levelup_pages(spark: SparkSession, folder: str, domain: str) -> DataFrame:
    """Parsed successful LevelUP pages of one domain (copies not yet dropped)."""
    prepare(spark)
    resp = tables.api_responses(spark, folder).filter(
        (F.col("vendor") == "levelup") & (F.col("data_domain") == domain)
    ).select("response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset", "fetched_at",
             "http_status", "body")
    return parsed_successes(resp)


def course_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every course-contract violation of LevelUP catalog pages, by path and code."""
    return contracts.violations(levelup_pages(spark, folder, "course_catalog"), "course_catalog").dropDuplicates()


def enrollment_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrollment-contract violation of LevelUP history pages, by path and code."""
    pages = levelup_pages(spark, folder, "learning_history")
    return contracts.violations(pages, "learning_history").dropDuplicates()


def drift(spark: SparkSession, folder: str) -> DataFrame:
    """Undeclared key paths of valid LevelUP pages of both domains."""
    out = None
    for domain in contracts.CONTRACTS:
        pages = levelup_pages(spark, folder, domain)
        valid = contracts.valid_pages(pages, domain)
        paths = valid.select(
            "response_id", F.explode_outer(contracts.drift_paths(F.col("doc"), domain)).alias("path")
        ).filter(F.col("path").isNotNull())
        out = paths if out is None else out.unionByName(paths)
    return out.dropDuplicates()


def valid_catalog_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records of LevelUP catalog pages that satisfy the course contract."""
    pages = levelup_pages(spark, folder, "course_catalog")
    valid = contracts.valid_pages(pages, "course_catalog")
    return records.explode_records(valid)


def kept_courses(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records left after dropping non-objects and the excluded vendor's courses."""
    recs = valid_catalog_records(spark, folder)
    kept = recs.filter(~records.excluded_vendor(F.col("record"), EXCLUDED_COURSE_VENDOR))
    return kept.select(
        "response_id", "pos", records.course_key(F.col("vendor"), F.col("record")).alias("course_id")
    ).dropDuplicates(["response_id", "pos"])


def typed_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    """Valid LevelUP enrollments as a typed table, from each page key's latest version."""
    pages = levelup_pages(spark, folder, "learning_history")
    valid = contracts.valid_pages(pages, "learning_history")
    latest = valid.withColumn("_latest", latest_version_flag(["run_id", "data_domain", "course_id", "page_offset"])) \
        .filter("_latest")
    recs = latest.select(
        "response_id", F.posexplode(as_array(contracts.lookup(F.col("doc"), "enrollments"))).alias("pos", "r")
    )

    def field(name):
        return contracts.lookup(F.col("r"), name)

    return recs.select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        as_string(field("id")).alias("enrollment_id"),
        as_string(field("courseId")).alias("course_id"),
        as_string(field("userId")).alias("user_id"),
        as_int(field("status")).alias("status"),
        as_number(field("progress")).alias("progress"),
        as_number(field("score")).alias("score"),
        iso_to_instant(as_string(field("dateStarted"))).alias("date_started"),
        iso_to_instant(as_string(field("dateCompleted"))).alias("date_completed"),
        as_bool(field("isActive")).alias("is_active"),
    )
