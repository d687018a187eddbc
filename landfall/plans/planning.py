"""Planning jobs: history windows, detail requests, and the training-data class selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import as_array, as_string, kind, vget
from landfall.functions.iso import yyyymmdd_date
from landfall.operators import planning
from landfall.plans.responses import course_key_rows
from landfall.session import prepare
from landfall.sources import tables
from landfall.sources.responses import parsed_successes


def windows(spark: SparkSession, folder: str) -> DataFrame:
    """Each LinkedIn run's history range split into windows of at most 14 days."""
    prepare(spark)
    options = tables.run_options(spark, folder).filter(F.col("vendor") == "linkedin")
    return planning.history_windows(options)


def _keys_with_options(spark: SparkSession, folder: str, vendor: str) -> DataFrame:
    keys = course_key_rows(spark, folder).filter(F.col("vendor") == vendor)
    options = tables.run_options(spark, folder).select("run_id", "detail_template", "org_id")
    return keys.join(options, "run_id", "left")


def coursera_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The detail request path of every Coursera course key, from its run's path template."""
    rows = _keys_with_options(spark, folder, "coursera")
    rendered = planning.render_path(F.col("detail_template"), F.col("course_id"), F.col("org_id"))
    return rows.select("response_id", "pos", "course_id", rendered["path"].alias("path"),
                       rendered["error"].alias("error"))


def linkedin_detail_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The detail query parameters of every LinkedIn course urn, from its run's query template."""
    rows = _keys_with_options(spark, folder, "linkedin")
    rendered = planning.render_query(F.col("detail_template"), F.col("course_id"))
    return rows.select("response_id", "pos", "course_id", rendered["params"].alias("params"),
                       rendered["error"].alias("error"))


def _fams_lists(spark: SparkSession, folder: str, key: str) -> DataFrame:
    """Objects of one list of the training-data responses, with position, and the run's filters."""
    prepare(spark)
    resp = tables.api_responses(spark, folder).filter(F.col("vendor") == "fams").select(
        "response_id", "vendor", "data_domain", "run_id", "http_status", "body")
    parsed = parsed_successes(resp)
    items = parsed.select(
        "response_id", "run_id",
        F.posexplode_outer(as_array(vget(F.col("doc"), f"$.data.{key}"))).alias("pos", "item"),
    ).filter(F.col("item").isNotNull() & (kind(F.col("item")) == "object"))
    return items.dropDuplicates(["response_id", "pos"])


def selected_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The classes each run asked for, by status, site and start-date filters, or all in full mode."""
    classes = _fams_lists(spark, folder, "classList")
    options = tables.run_options(spark, folder).select(
        "run_id", "filter_mode", "filter_statuses", "filter_sites", "start_date_from", "start_date_to")
    item = F.col("item")
    rows = classes.join(options, "run_id").select(
        "response_id", "run_id", "filter_mode", "filter_statuses", "filter_sites", "start_date_from",
        "start_date_to",
        as_string(vget(item, "$.classId")).alias("class_id"),
        as_string(vget(item, "$.status")).alias("status"),
        as_string(vget(item, "$.site")).alias("site"),
        yyyymmdd_date(as_string(vget(item, "$.actualStartDate"))).alias("actual_start_date"),
    )
    args = [F.col(c) for c in ("filter_mode", "filter_statuses", "filter_sites", "start_date_from", "start_date_to")]
    kept = rows.filter(planning.class_filter_valid(*args)).filter(
        planning.class_passes(*args, F.col("status"), F.col("site"), F.col("actual_start_date")))
    return kept.select("response_id", "run_id", "class_id", "status", "site", "actual_start_date")


def students_of_selected(spark: SparkSession, folder: str) -> DataFrame:
    """The students who belong to a class selected for their response's run."""
    students = _fams_lists(spark, folder, "studentList").select(
        "response_id", F.col("pos").cast("int").alias("pos"),
        as_string(vget(F.col("item"), "$.studentId")).alias("student_id"),
        as_string(vget(F.col("item"), "$.classId")).alias("class_id"),
    )
    kept = selected_classes(spark, folder).select("response_id", "class_id").distinct()
    return students.join(kept, ["response_id", "class_id"], "left_semi").select(
        "response_id", "pos", "student_id", "class_id")
