"""Curated views on what landed: learning histories, learners' progress and the history of course catalogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.iso import iso_date
from landfall.functions.json import as_array, as_number, as_string, vget
from landfall.functions.text import strip_unicode
from landfall.operators import records, reports
from landfall.operators.csv_reports import report_records
from landfall.operators.ledger import WORK_COMPLETED
from landfall.operators.verdicts import HARVARD
from landfall.plans import contracts, paging, routes
from landfall.session import fresh_output, prepare, stored
from landfall.sources import tables
from landfall.sources.responses import parsed_successes

#: The fields of a daily report and the headers each may have.
REPORT_FIELDS = {
    "employee_id": ("employee_id", "employee id"), "course_id": ("course_id", "course"), "status": ("status", "completion status"),
    "report_date": ("report_date", "date"), "minutes": ("minutes",),
}
FINISHED = "COMPLETED"
CATALOG_AUDITS = {"levelup": paging.levelup, "coursera": paging.coursera, "linkedin": paging.linkedin, **dict.fromkeys(HARVARD, paging.harvard)}


def report_history(spark: SparkSession, folder: str) -> DataFrame:
    """One typed row for every record of the expected daily reports, each path read once.

    Of several downloads of a path the first storable one counts, as in landing. Files that can't be read go to
    a quarantine table with the reason.
    """
    prepare(spark)
    downloads = tables.report_files(spark, folder)
    usable = downloads.filter(reports.reject_reason(F.col("raw_payload"), F.col("file_name"), F.col("file_size")).isNull())
    matched = reports.expected_matches(usable.select("download_id", "vendor", "data_domain", "remote_path"), tables.report_feeds(spark, folder))
    first = matched.groupBy("vendor", "data_domain", "remote_path").agg(F.min("download_id").alias("download_id"))
    files = downloads.dropDuplicates(["download_id"]).join(first.select("download_id"), "download_id", "left_semi")
    read = stored(report_records(files, REPORT_FIELDS, optional=["minutes"]), "report-records")
    read.filter("reason IS NOT NULL").select("download_id", "vendor", "reason").write.parquet(fresh_output(spark, "unreadable-reports"))
    day = F.when(F.col("report_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso_date(F.col("report_date")))
    return read.filter("reason IS NULL").select(
        "download_id", "record_no", "vendor", "employee_id", "course_id", F.upper("status").alias("status"), day.alias("report_date"),
        F.when(F.col("minutes").rlike(r"^[0-9]+\z"), F.col("minutes").try_cast("bigint")).alias("minutes"))


def learner_progress(spark: SparkSession, folder: str) -> DataFrame:
    """How far each learner has come in each course, over all vendors whose history names both.

    Every figure is a count, a maximum or an "any", so it doesn't depend on the order of the records, and a later,
    lower value never takes a completion back.
    """
    levelup = contracts.typed_enrollments(spark, folder).select(
        F.lit("levelup").alias("vendor"), F.col("user_id").alias("learner_id"), "course_id", "progress", F.lit(False).alias("finished"))
    history = tables.api_responses(spark, folder).filter((F.col("vendor") == "coursera") & (F.col("data_domain") == "learning_history"))
    done = routes.routed_pages(spark, folder, history).filter(F.col("status") == WORK_COMPLETED).select("response_id")
    elements = parsed_successes(history.dropDuplicates(["response_id"]).join(done, "response_id", "left_semi")).select(
        F.explode(as_array(vget(F.col("doc"), "$.elements"))).alias("r"))
    coursera = elements.select(
        F.lit("coursera").alias("vendor"), as_string(vget(F.col("r"), "$.userId")).alias("learner_id"),
        as_string(vget(F.col("r"), "$.contentId")).alias("course_id"), as_number(vget(F.col("r"), "$.progress")).alias("progress"),
        F.lit(False).alias("finished"))
    harvard = report_history(spark, folder).select(
        "vendor", F.col("employee_id").alias("learner_id"), "course_id", F.lit(None).cast("double").alias("progress"),
        F.coalesce(F.col("status") == FINISHED, F.lit(False)).alias("finished"))
    seen = reduce(DataFrame.unionByName, [levelup, coursera, harvard]).filter(
        (strip_unicode(F.col("learner_id")) != "") & (strip_unicode(F.col("course_id")) != ""))
    finite = F.when(~F.isnan("progress") & (F.abs("progress") < float("inf")), F.col("progress"))
    return seen.groupBy("vendor", "learner_id", "course_id").agg(
        F.count("*").alias("records"), F.max(finite).alias("progress"),
        F.bool_or(F.coalesce(finite >= 100, F.lit(False)) | F.col("finished")).alias("completed"))


def _course(vendor: Column, record: Column) -> Column:
    """struct(course_id, title) of a catalog record."""
    own_key = records.text_key(vget(record, "$.id"), record)
    key = F.when(vendor.isin(*HARVARD), own_key).otherwise(records.course_key(vendor, record))
    title = F.when(vendor.isin("levelup", "coursera"), vget(record, "$.name")).otherwise(vget(record, "$.title"))
    return F.struct(key.alias("course_id"), as_string(title).alias("title"))


def course_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every vendor course with the time it was valid, from successive whole catalogs.

    A run's catalog counts if all its pages completed and its chain has neither gap nor end missing; other runs
    change nothing. A version lasts as long as successive catalogs of the vendor hold the course under one title.
    """
    catalogs = tables.api_responses(spark, folder).filter(
        (F.col("data_domain") == "course_catalog") & F.col("vendor").isin(*CATALOG_AUDITS))
    pages = routes.routed_pages(spark, folder, catalogs)
    broken = [audit(spark, folder).filter("gap OR truncated").select("response_id") for audit in dict.fromkeys(CATALOG_AUDITS.values())]
    flawed = pages.join(reduce(DataFrame.union, broken).distinct().withColumn("broken", F.lit(True)), "response_id", "left")
    decides = ~F.coalesce(F.col("reason") == "superseded", F.lit(False))
    whole = flawed.groupBy("vendor", "run_id").agg(F.bool_and(
        ~decides | (F.coalesce(F.col("status") == WORK_COMPLETED, F.lit(False)) & F.col("broken").isNull())).alias("whole")).filter("whole")
    by_time = Window.partitionBy("vendor").orderBy("started_at", "run_id")
    snapshots = stored(whole.join(tables.run_options(spark, folder).select("run_id", "started_at"), "run_id").select(
        "vendor", "run_id", "started_at", F.row_number().over(by_time).alias("number"), F.lead("started_at").over(by_time).alias("next_at")), "catalog-snapshots")

    used = pages.filter(F.col("status") == WORK_COMPLETED).join(snapshots.select("run_id"), "run_id", "left_semi").select("response_id")
    parsed = parsed_successes(catalogs.dropDuplicates(["response_id"]).join(used, "response_id", "left_semi"))
    held = records.explode_records(parsed.select("response_id", "vendor", "data_domain", "run_id", "page_offset", "doc")).filter(
        (F.col("vendor") != "levelup") | ~records.excluded_vendor(F.col("record"), contracts.EXCLUDED_COURSE_VENDOR))
    courses = held.select("vendor", "run_id", "page_offset", "pos", F.inline(F.array(_course(F.col("vendor"), F.col("record"))))).filter(
        F.col("course_id").isNotNull())
    latest = courses.groupBy("vendor", "run_id", "course_id").agg(
        F.max_by(F.struct("title"), F.struct("page_offset", "pos"))["title"].alias("title"))

    placed = latest.join(snapshots, ["vendor", "run_id"])
    history = Window.partitionBy("vendor", "course_id").orderBy("number")
    goes_on = (F.lag("number").over(history) == F.col("number") - 1) & F.lag("title").over(history).eqNullSafe(F.col("title"))
    series = placed.withColumn("begins", (~F.coalesce(goes_on, F.lit(False))).cast("int")).withColumn("series", F.sum("begins").over(history))
    return series.groupBy("vendor", "course_id", "series").agg(
        F.min_by("run_id", "number").alias("first_run_id"), F.min_by(F.struct("title"), "number")["title"].alias("title"),
        F.min_by("started_at", "number").alias("valid_from"), F.max_by(F.struct("next_at"), "number")["next_at"].alias("valid_to")).drop("series")
