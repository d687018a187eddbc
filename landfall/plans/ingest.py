"""Ingestion jobs: land each open run's responses, record them, and report the run.

An open run is registered in the ledger but has no page events yet; its
fetched responses wait in the response table. Each job decides every page's
outcome by its feed's rules, lands the stored bytes, quarantines the rest,
appends page, course, domain and run events to the ledger, and returns one
summary row per open run.

Output goes to a fresh folder, or to ``target``, a lasting landing tree: what
earlier jobs appended to its ledger then counts too, so a run lands once. All
events of a job are appended in one write at its end. A job that stops before
that leaves its runs open, and the next one lands them again in place.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.json import as_array, as_bool, as_int, kind, vget
from landfall.functions.params import redact_params
from landfall.functions.text import redact_text
from landfall.functions.iso import iso_date
from landfall.operators import contracts, ingest, landing, paging, planning, records
from landfall.operators import ledger as ledger_ops
from landfall.operators import reports as reports_ops
from landfall.operators.ledger import WORK_COMPLETED
from landfall.plans.reports import FOLDER_KEY, folder_manifests, manifest_entries
from landfall.plans.responses import ingestion_dates
from landfall.session import fresh_output, prepare
from landfall.session import stored as written_once
from landfall.sources import tables
from landfall.sources.responses import PAGE_KEY, is_success, latest_version, latest_version_flag, with_document

EXCLUDED_COURSE_VENDOR = "linkedin learning"
COLUMNS = ["response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset", "window_start",
           "request_parameters", "http_status", "error_text", "fetched_at", "body"]
CHAIN = ("run_id", "data_domain", "course_id", "window_start")
JUDGED_COLUMNS = ["response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset", "fetched_at",
                  "stored", "status", "reason"]


def known_events(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The ledger of the tables, with what earlier jobs appended in a landing tree.

    Events of a nightly job count only once the job is committed.
    """
    events = tables.ledger_events(spark, folder)
    if target is None:
        return events
    appended = tables.read_if_present(spark, f"{target}/ledger_append", events.schema)
    known = events if appended is None else events.unionByName(appended)
    commits = tables.read_if_present(spark, f"{target}/night_commits")
    if commits is None:
        return known
    nightly = spark.read.schema(events.schema.add("job", "string")).parquet(f"{target}/night_events")
    return known.unionByName(nightly.join(commits.select("job").distinct(), "job", "left_semi").drop("job"))


def _open_responses(spark: SparkSession, folder: str, vendor: str, domains: Sequence[str] | None = None,
                    all_runs: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    events = known_events(spark, folder, target)
    opened = ingest.open_runs(events).filter(F.col("vendor") == vendor).select("run_id", "vendor")
    resp = tables.api_responses(spark, folder).filter(F.col("vendor") == vendor).select(*COLUMNS)
    if domains is not None:
        resp = resp.filter(F.col("data_domain").isin(*domains))
    if not all_runs:
        resp = resp.join(opened.select("run_id"), "run_id", "left_semi")
    parsed = with_document(resp, source=F.when(is_success(), F.col("body")))
    return parsed, opened


def _with_outcome(pages: DataFrame) -> DataFrame:
    """Add each page's status, and why it isn't completed."""
    decided = pages.withColumn("o", ingest.outcome(F.col("http_status"), F.col("vendor"), F.col("stored"),
                                                   F.col("completes"), F.col("reason")))
    return decided.withColumn("status", F.col("o.status")).withColumn("reason", F.col("o.reason")).drop("o")


def _decide(pages: DataFrame, key: Sequence[str], chain: Sequence[str], order: str = "page_offset",
            route: bool = False) -> DataFrame:
    """Latest fetch per page key, its outcome, and the chain cut after the first failure.

    With ``route``, every response is kept with its own outcome, as a narrow row that ``_route`` can
    set against the others.
    """
    if route:
        names = [F.when(F.lit(name in columns), F.col(name)).alias(f"{of}_{name}")
                 for of, columns, all_names in (("key", key, PAGE_KEY), ("chain", chain, CHAIN)) for name in all_names]
        return _with_outcome(pages).select(*JUDGED_COLUMNS, *names)
    decided = _with_outcome(latest_version(pages.drop("doc"), key))
    decided = decided.withColumn("records_count", F.when(F.col("stored"), F.col("records_count")).otherwise(F.lit(0)))
    return ingest.discard_after_failure(decided, chain, order)


def _route(judged: DataFrame) -> DataFrame:
    """Flag among distinct judged responses those that decide their page (``latest``), and of these the
    ones after their chain's first failure (``discarded``)."""
    flagged = judged.withColumn("latest", latest_version_flag(["vendor", *[f"key_{name}" for name in PAGE_KEY]]))
    kept = ingest.discard_after_failure(flagged.filter("latest"), ["vendor", *[f"chain_{name}" for name in CHAIN]]).select(
        "response_id", F.lit(False).alias("discarded"))
    return flagged.join(kept, "response_id", "left").withColumn("discarded", F.col("latest") & F.col("discarded").isNull())


def replace_partitions(rows: DataFrame, partitions: Sequence[str], narrow: bool = False):
    """A writer that replaces the partitions it touches and leaves the others.

    ``narrow`` rows, such as manifests, hold no bodies: their folders cost more than their bytes.
    """
    gathered = landing.dealt_folders(rows, partitions) if narrow else landing.by_folder(rows, partitions)
    return gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions)


def _land(spark: SparkSession, folder: str, pages: DataFrame, out: str) -> DataFrame:
    """Land stored pages with their manifests and quarantine the others; return the pages."""
    # Every later step reads the narrow columns from there; a cache would keep the bodies in memory too.
    pages = written_once(pages, "decided-pages")
    dated = pages.join(ingestion_dates(tables.run_options(spark, folder)), "run_id", "left")
    stored = dated.filter("stored").withColumn(
        "request_parameters", redact_params(F.col("request_parameters")).getField("parameters"))
    written = landing.write_pages(landing.clustered_by_page(stored.select(
        *landing.PAGE_KEY, "response_id", "window_start", "fetched_at", "request_parameters", "records_count",
        "body")), f"{out}/pages").join(pages.select("run_id").distinct(), "run_id", "left_semi")
    replace_partitions(landing.manifest_rows(written.withColumn("sha256", F.sha2("body", 256))), landing.PAGE_PARTITIONS, narrow=True).json(
        f"{out}/manifests")
    replace_partitions(dated.filter(~F.col("stored")).select(
        "response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset", "http_status", "reason",
        redact_text(F.col("error_text")).alias("error_text"),
    ), ["vendor", "run_id"], narrow=True).parquet(f"{out}/quarantine")
    return pages


def _work_status(failed: Column, terminal: Column) -> Column:
    return F.when(terminal, F.lit(ingest.TERMINAL)).when(failed, F.lit(ingest.RETRYABLE)).otherwise(F.lit(WORK_COMPLETED))


def course_results(pages: DataFrame, courses: DataFrame, domain: str) -> DataFrame:
    """(run_id, course_id, status) of the courses of complete catalogs, by the pages of their own domain."""
    broken = pages.filter((F.col("data_domain") == "course_catalog") & (F.col("status") != WORK_COMPLETED)).select("run_id")
    failed = pages.filter((F.col("data_domain") == domain) & (F.col("status") != WORK_COMPLETED)).groupBy(
        "run_id", "course_id").agg(F.bool_or(F.col("status") == ingest.TERMINAL).alias("terminal"))
    return courses.join(broken, "run_id", "left_anti").join(failed, ["run_id", "course_id"], "left").select(
        "run_id", "course_id", _work_status(F.col("terminal").isNotNull(), F.col("terminal")).alias("status"))


def _close(spark: SparkSession, folder: str, out: str, pages: DataFrame, report: DataFrame,
           courses: DataFrame | None = None, more: Sequence[DataFrame] = ()) -> DataFrame:
    """Append all events of the reported runs to the ledger in one write; return the report.

    ``courses`` holds the result of each course of a run; ``more`` holds further events.
    """
    at = fresh_output(spark, "run_reports")
    report.write.parquet(at)
    report = spark.read.schema(report.schema).parquet(at)
    now, update = F.current_timestamp().alias("changed_at"), F.lit("update").alias("op")
    catalogs = pages.filter(F.col("data_domain") == "course_catalog").groupBy("run_id").agg(
        F.bool_and(F.col("status") == WORK_COMPLETED).alias("catalog_completed"))
    parts = [
        pages.select(
            F.lit("page").alias("entity"), update, "run_id", "vendor", "data_domain",
            F.coalesce(F.col("course_id"), F.lit("")).alias("course_id"), "page_offset", "status", "records_count",
            F.when(F.col("status") != WORK_COMPLETED, redact_text(F.col("reason"))).alias("error_message"),
            F.col("fetched_at").alias("changed_at")),
        ingest.domain_failures(pages).select(
            F.lit("domain").alias("entity"), update, "run_id", "data_domain",
            _work_status(F.col("failed"), F.col("terminal")).alias("status"), now),
        report.join(catalogs, "run_id", "left").select(
            F.lit("run").alias("entity"), update, "run_id", "vendor", "status",
            F.coalesce(F.col("catalog_completed"), F.lit(False)).alias("catalog_completed"), now),
        *more,
    ]
    if courses is not None:
        # Both events of a course come from one row, so that its registration keeps the lower number.
        steps = F.array(F.struct(F.lit("register").alias("op"), F.lit(ledger_ops.WORK_PENDING).alias("status")),
                        F.struct(F.lit("update").alias("op"), F.col("status")))
        parts.append(courses.select("run_id", "course_id", F.inline(steps)).select(
            "*", F.lit("course").alias("entity"), now))
    known = known_events(spark, folder, out)
    last = known.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    events = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    events = events.withColumn("seq", F.lit(last) + 1 + F.monotonically_increasing_id())
    events.select(*[(F.col(f.name) if f.name in events.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                    for f in known.schema]).write.mode("append").parquet(f"{out}/ledger_append")
    return report


def _summary(opened: DataFrame, pages: DataFrame, status: Column, extra: Sequence[Column]) -> DataFrame:
    sums = ingest.records_by_domain(pages)
    return opened.join(sums, "run_id", "left").select(
        "run_id", "vendor", status.alias("status"), *extra,
        F.coalesce(F.col("records_by_domain"), ingest.empty_counts()).alias("records_by_domain"),
    )


def _flags(pages: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Per run, a failed and a terminal flag for each named domain."""
    fails = ingest.domain_failures(pages)
    cols = []
    for d in domains:
        cols += [F.coalesce(F.max(F.when(F.col("data_domain") == d, F.col("failed"))), F.lit(False)).alias(f"{d}_failed"),
                 F.coalesce(F.max(F.when(F.col("data_domain") == d, F.col("terminal"))), F.lit(False)).alias(f"{d}_terminal")]
    return fails.groupBy("run_id").agg(*cols)


# LevelUP -------------------------------------------------------------------

def levelup_pages(spark: SparkSession, folder: str, domains: Sequence[str] = tuple(contracts.CONTRACTS),
                  route: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decided pages of open LevelUP runs (or every run's responses, with ``route``), and the open runs."""
    parsed, opened = _open_responses(spark, folder, "levelup", domains, all_runs=route, target=target)
    parts = []
    for domain in domains:
        array_key = contracts.CONTRACTS[domain][0]
        # An unparseable or missing body fails the envelope check, so one pass decides every row.
        checked = contracts.with_violations(parsed.filter(F.col("data_domain") == domain), domain)
        recs = as_array(contracts.lookup(F.col("doc"), array_key))
        valid = F.coalesce(is_success() & F.col("doc").isNotNull() & (F.size("violations") == 0), F.lit(False))
        keys = F.filter(F.transform(F.coalesce(recs, F.array()), lambda r: F.when(
            ~records.excluded_vendor(r, EXCLUDED_COURSE_VENDOR), records.course_key(F.lit("levelup"), r))),
            lambda k: k.isNotNull())
        parts.append(checked.select(
            *[c for c in parsed.columns if c not in ("doc_kind",)],
            valid.alias("completes"), valid.alias("stored"),
            F.when(valid, F.coalesce(F.size(recs), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("records_count"),
            F.when(is_success() & F.col("doc").isNull(), F.lit("unparseable_body"))
            .when(~valid, F.lit("contract_violation")).alias("reason"),
            F.when(valid & F.lit(domain == "course_catalog"), keys).alias("course_keys"),
        ))
    pages = parts[0]
    for p in parts[1:]:
        pages = pages.unionByName(p)
    key = ["run_id", "data_domain", "course_id", "page_offset"]
    return _decide(pages, key, ["run_id", "data_domain", "course_id"], route=route), opened


def levelup(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open LevelUP run's catalog and per-course history and report the run."""
    pages, opened = levelup_pages(spark, folder, target=target)
    out = target or fresh_output(spark, "ingest_levelup")
    pages = _land(spark, folder, pages, out)
    catalog_failed = pages.filter((F.col("data_domain") == "course_catalog") & (F.col("status") != WORK_COMPLETED)) \
        .select("run_id").distinct().withColumn("catalog_failed", F.lit(True))
    courses = pages.filter((F.col("data_domain") == "course_catalog") & (F.col("status") == WORK_COMPLETED)) \
        .select("run_id", F.explode("course_keys").alias("course_id")).distinct()
    history_failed = pages.filter((F.col("data_domain") == "learning_history") & (F.col("status") != WORK_COMPLETED)) \
        .select("run_id", "course_id").distinct().withColumn("history_failed", F.lit(True))
    per_course = courses.join(history_failed, ["run_id", "course_id"], "left").groupBy("run_id").agg(
        F.count_if(F.col("history_failed").isNull()).alias("ok"), F.count_if(F.col("history_failed")).alias("bad"))
    options = tables.run_options(spark, folder).select("run_id", "started_at")
    base = opened.join(catalog_failed, "run_id", "left").join(per_course, "run_id", "left").join(options, "run_id", "left")
    cat_failed = F.coalesce(F.col("catalog_failed"), F.lit(False))
    bad = F.when(cat_failed, F.lit(0)).otherwise(F.coalesce(F.col("bad"), F.lit(0))).cast("bigint")
    ok = F.when(cat_failed, F.lit(0)).otherwise(F.coalesce(F.col("ok"), F.lit(0))).cast("bigint")
    status = F.when(cat_failed, F.lit("failed")).when(bad > 0, F.lit("partial_failure")).otherwise(F.lit("succeeded"))
    sums = ingest.records_by_domain(pages)
    report = base.join(sums, "run_id", "left").select(
        "run_id", "vendor", status.alias("status"), "started_at",
        F.coalesce(F.col("catalog_records"), F.lit(0)).cast("bigint").alias("course_catalog_records"),
        F.coalesce(F.col("history_records"), F.lit(0)).cast("bigint").alias("enrollment_records"),
        ok.alias("courses_succeeded"), bad.alias("courses_failed"),
        F.coalesce(F.col("records_by_domain"), ingest.empty_counts()).alias("records_by_domain"),
    )
    return _close(spark, folder, out, pages, report, course_results(pages, courses, "learning_history"))


# SkillUP and DataCamp ------------------------------------------------------

SKILLUP_DOMAINS = ("skill_taxonomy", "skill_inventory", "assessment_history")
DATACAMP_DOMAINS = ("course_catalog_live", "course_catalog_archived", "learning_history")


def _three_domain_status(flags: DataFrame, domains: Sequence[str]) -> Column:
    failed = [F.coalesce(F.col(f"{d}_failed"), F.lit(False)) for d in domains]
    terminal = [F.coalesce(F.col(f"{d}_terminal"), F.lit(False)) for d in domains]
    all_failed = failed[0] & failed[1] & failed[2]
    any_failed = failed[0] | failed[1] | failed[2]
    any_terminal = terminal[0] | terminal[1] | terminal[2]
    return (F.when(all_failed & ~any_terminal, F.lit("failed"))
            .when(any_failed, F.lit("partial_failure")).otherwise(F.lit("succeeded")))


def _three_domain_pages(spark: SparkSession, folder: str, vendor: str, completes: Column,
                        route: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    parsed, opened = _open_responses(spark, folder, vendor, all_runs=route, target=target)
    doc = F.col("doc")
    is_obj = F.col("doc_kind") == "object"
    stored = F.coalesce(is_success() & is_obj & completes, F.lit(False))
    pages = parsed.select(
        *[c for c in parsed.columns if c != "doc_kind"],
        stored.alias("completes"), stored.alias("stored"),
        F.when(stored, records.records_count(doc)).otherwise(F.lit(0)).cast("bigint").alias("records_count"),
        F.when(is_success() & doc.isNull(), F.lit("unparseable_body"))
        .when(is_success(), F.lit("invalid_envelope")).alias("reason"),
    )
    return _decide(pages, ["run_id", "data_domain", "page_offset"], ["run_id", "data_domain"], route=route), opened


def _three_domain_job(spark: SparkSession, folder: str, vendor: str, domains: Sequence[str],
                      completes: Column, target: str | None) -> DataFrame:
    decided, opened = _three_domain_pages(spark, folder, vendor, completes, target=target)
    out = target or fresh_output(spark, f"ingest_{vendor}")
    decided = _land(spark, folder, decided, out)
    flags = opened.join(_flags(decided, domains), "run_id", "left")
    report = _summary(flags, decided, _three_domain_status(flags, domains),
                      [F.lit(0).cast("bigint").alias("course_catalog_records"),
                       F.lit(0).cast("bigint").alias("enrollment_records")])
    return _close(spark, folder, out, decided, report)


def _skillup_rule() -> Column:
    doc = F.col("doc")
    domain = F.col("data_domain")
    has_groups = F.size(records.record_groups(doc)) > 0
    completes = (
        F.when(domain == "skill_taxonomy",
               as_array(vget(doc, "$.items")).isNotNull() & as_bool(vget(doc, "$.hasNextPage")).isNotNull())
        .when(domain == "skill_inventory", has_groups)
        .when(domain == "assessment_history", as_array(vget(doc, "$.reports")).isNotNull())
        .otherwise(F.lit(False))
    )
    return completes


def _datacamp_rule() -> Column:
    doc = F.col("doc")
    pages_declared = as_int(vget(doc, "$.meta.numberOfPages"))
    return F.when(F.col("data_domain") == "learning_history",
                  (kind(vget(doc, "$.meta")) == "object") & pages_declared.isNotNull() & (pages_declared >= 0)) \
        .otherwise(F.lit(True))


def skillup(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open SkillUp run's taxonomy, inventory and assessment pages and report the run."""
    return _three_domain_job(spark, folder, "skillup", SKILLUP_DOMAINS, _skillup_rule(), target)


def datacamp(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open DataCamp run's two catalogs and paged learning events and report the run."""
    return _three_domain_job(spark, folder, "datacamp", DATACAMP_DOMAINS, _datacamp_rule(), target)


# Coursera and LinkedIn -----------------------------------------------------

def catalog_vendor_pages(spark: SparkSession, folder: str, vendor: str, domains: Sequence[str] | None = None,
                         route: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decided pages of open Coursera or LinkedIn runs (every run's, with ``route``), and the open runs."""
    parsed, opened = _open_responses(spark, folder, vendor, domains, all_runs=route, target=target)
    doc = F.col("doc")
    is_obj = F.coalesce(is_success() & (F.col("doc_kind") == "object"), F.lit(False))
    paged = F.col("data_domain").isin("course_catalog", "learning_history")
    if vendor == "coursera":
        cursor_error = paging.cursor_rule(doc, F.col("page_offset"))["cursor_error"]
        chain = ["run_id", "data_domain", "course_id"]
    else:
        start = paging.int_param(paging.params(F.col("request_parameters")), "start")
        cursor_error = paging.link_rule(doc, start)["cursor_error"]
        chain = ["run_id", "data_domain", "course_id", "window_start"]
    completes = is_obj & ~(paged & F.coalesce(cursor_error, F.lit(True)))
    elements = as_array(vget(doc, "$.elements"))
    keys = F.filter(F.transform(F.coalesce(elements, F.array()), lambda r: records.course_key(F.lit(vendor), r)),
                    lambda k: k.isNotNull())
    pages = parsed.select(
        *[c for c in parsed.columns if c != "doc_kind"],
        completes.alias("completes"), is_obj.alias("stored"),
        F.coalesce(F.size(elements), F.lit(0)).cast("bigint").alias("records_count"),
        F.when(is_success() & doc.isNull(), F.lit("unparseable_body"))
        .when(is_success() & ~is_obj, F.lit("not_an_object"))
        .when(is_success(), F.lit("cursor_error")).alias("reason"),
        F.when(F.col("data_domain") == "course_catalog", keys).alias("course_keys"),
    )
    return _decide(pages, ["run_id", "data_domain", "course_id", "page_offset"], chain, route=route), opened


def _catalog_job(spark: SparkSession, folder: str, vendor: str, target: str | None) -> DataFrame:
    decided, opened = catalog_vendor_pages(spark, folder, vendor, target=target)
    out = target or fresh_output(spark, f"ingest_{vendor}")
    decided = _land(spark, folder, decided, out)
    flags = opened.join(_flags(decided, ["course_catalog", "learning_history"]), "run_id", "left")
    if vendor == "linkedin":
        options = tables.run_options(spark, folder).select(
            "run_id", planning.history_start(F.col("history_start")).alias("_start"), "started_at")
        rejected = options.select("run_id", (F.col("_start").isNull() | (F.col("_start") > F.col("started_at")))
                                  .alias("start_rejected"))
        flags = flags.join(rejected, "run_id", "left")
        history_failed = F.coalesce(F.col("learning_history_failed"), F.lit(False)) | F.coalesce(
            F.col("start_rejected"), F.lit(False))
    else:
        history_failed = F.coalesce(F.col("learning_history_failed"), F.lit(False))
    catalog_failed = F.coalesce(F.col("course_catalog_failed"), F.lit(False))
    has_catalog = decided.filter(F.col("data_domain") == "course_catalog").select("run_id").distinct() \
        .withColumn("has_catalog", F.lit(True))
    courses = decided.filter((F.col("data_domain") == "course_catalog") & (F.col("status") == WORK_COMPLETED)) \
        .select("run_id", F.explode("course_keys").alias("course_id")).distinct()
    detail_failed = decided.filter((F.col("data_domain") == "course_detail") & (F.col("status") != WORK_COMPLETED)) \
        .select("run_id", "course_id").distinct().withColumn("detail_failed", F.lit(True))
    per_course = courses.join(detail_failed, ["run_id", "course_id"], "left").groupBy("run_id").agg(
        F.count_if(F.col("detail_failed").isNull()).alias("ok"), F.count_if(F.col("detail_failed")).alias("bad"))
    flags = flags.join(has_catalog, "run_id", "left").join(per_course, "run_id", "left")
    catalog_done = ~catalog_failed & F.coalesce(F.col("has_catalog"), F.lit(False))
    ok = F.when(catalog_done, F.coalesce(F.col("ok"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    bad = F.when(catalog_done, F.coalesce(F.col("bad"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    status = (F.when(catalog_failed & history_failed, F.lit("failed"))
              .when(catalog_failed | history_failed | (bad > 0), F.lit("partial_failure"))
              .otherwise(F.lit("succeeded")))
    counted = decided.join(flags.select("run_id", catalog_done.alias("_catalog_done")), "run_id", "left").filter(
        (F.col("data_domain") != "course_detail") | F.col("_catalog_done"))
    sums = ingest.records_by_domain(counted)
    report = flags.join(sums, "run_id", "left").select(
        "run_id", "vendor", status.alias("status"),
        F.coalesce(F.col("catalog_records"), F.lit(0)).cast("bigint").alias("course_catalog_records"),
        F.coalesce(F.col("history_records"), F.lit(0)).cast("bigint").alias("enrollment_records"),
        ok.alias("courses_succeeded"), bad.alias("courses_failed"),
        F.coalesce(F.col("records_by_domain"), ingest.empty_counts()).alias("records_by_domain"),
    )
    return _close(spark, folder, out, decided, report, course_results(decided, courses, "course_detail"))


def coursera(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open Coursera run's catalog, details and history and report the run."""
    return _catalog_job(spark, folder, "coursera", target)


def linkedin(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open LinkedIn run's catalog, details and windowed history and report the run."""
    return _catalog_job(spark, folder, "linkedin", target)


# FAMS ----------------------------------------------------------------------

def fams_pages(spark: SparkSession, folder: str, route: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decided training-data responses of open FAMS runs (every run's, with ``route``)."""
    parsed, opened = _open_responses(spark, folder, "fams", all_runs=route, target=target)
    doc = F.col("doc")
    data = vget(doc, "$.data")
    classes, students = as_array(vget(data, "$.classList")), as_array(vget(data, "$.studentList"))
    valid = ((F.col("doc_kind") == "object") & F.coalesce(as_bool(vget(doc, "$.success")), F.lit(False))
             & (kind(data) == "object") & classes.isNotNull() & students.isNotNull())
    stored = F.coalesce(is_success() & doc.isNotNull(), F.lit(False))
    completes = stored & F.coalesce(valid, F.lit(False))
    pages = parsed.select(
        *[c for c in parsed.columns if c != "doc_kind"],
        completes.alias("completes"), stored.alias("stored"),
        F.when(completes, F.size(classes) + F.size(students)).otherwise(F.lit(0)).cast("bigint").alias("records_count"),
        F.when(is_success() & doc.isNull(), F.lit("unparseable_body"))
        .when(is_success(), F.lit("invalid_training_data")).alias("reason"),
    )
    return _decide(pages, ["run_id"], ["run_id"], route=route), opened


def fams(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open FAMS run's single training-data response and report the run."""
    decided, opened = fams_pages(spark, folder, target=target)
    out = target or fresh_output(spark, "ingest_fams")
    decided = _land(spark, folder, decided, out)
    done = decided.select("run_id", (F.col("status") == WORK_COMPLETED).alias("done"), "records_count")
    rows = opened.join(done, "run_id", "left")
    is_done = F.coalesce(F.col("done"), F.lit(False))
    report = rows.select(
        "run_id", "vendor", F.when(is_done, F.lit("succeeded")).otherwise(F.lit("failed")).alias("status"),
        F.when(is_done, F.col("records_count")).cast("bigint").alias("training_data_records"),
        F.when(is_done, F.create_map(F.lit("training_data"), F.col("records_count").cast("bigint")))
        .otherwise(ingest.empty_counts()).alias("records_by_domain"),
    )
    return _close(spark, folder, out, decided, report)


def open_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decided catalog pages of open LevelUP, Coursera and LinkedIn runs.

    Columns: run_id, vendor, status, course_keys (keys of the page's records,
    LevelUP's excluded vendor already dropped).
    """
    catalog = ["course_catalog"]
    parts = [levelup_pages(spark, folder, catalog)[0]] + [catalog_vendor_pages(spark, folder, v, catalog)[0]
                                                          for v in ("coursera", "linkedin")]
    cols = ["run_id", "vendor", "data_domain", "status", "course_keys"]
    out = None
    for p in parts:
        p = p.filter(F.col("data_domain") == "course_catalog").select(*cols)
        out = p if out is None else out.unionByName(p)
    return out


# Harvard -------------------------------------------------------------------

HARVARD_VENDORS = ("harvard_hmm", "harvard_spark")


def harvard_catalog_pages(spark: SparkSession, folder: str, vendor: str,
                          route: bool = False, target: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Decided catalog pages of one Harvard vendor: an object body is stored; without a
    'list' array it is kept with count 0 and fails."""
    parsed, opened = _open_responses(spark, folder, vendor, ["course_catalog"], all_runs=route, target=target)
    items = as_array(vget(F.col("doc"), "$.list"))
    is_obj = F.coalesce(is_success() & (F.col("doc_kind") == "object"), F.lit(False))
    completes = is_obj & items.isNotNull()
    pages = parsed.select(
        *[c for c in parsed.columns if c != "doc_kind"],
        completes.alias("completes"), is_obj.alias("stored"),
        F.coalesce(F.size(items), F.lit(0)).cast("bigint").alias("records_count"),
        F.when(is_success() & F.col("doc").isNull(), F.lit("unparseable_body"))
        .when(is_success() & ~is_obj, F.lit("not_an_object"))
        .when(is_success(), F.lit("list_not_an_array")).alias("reason"),
    )
    return _decide(pages, ["run_id", "data_domain", "page_offset"], ["run_id", "data_domain"], route=route), opened


ROUTE_COLUMNS = ["response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset",
                 "stored", "status", "reason", "latest", "discarded"]


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """Every response's routing verdict by its feed's policy: stored or not, completed or
    failed retryably or terminally, why, and whether it decides its page or was discarded."""
    parts = [
        levelup_pages(spark, folder, route=True)[0],
        _three_domain_pages(spark, folder, "skillup", _skillup_rule(), route=True)[0],
        _three_domain_pages(spark, folder, "datacamp", _datacamp_rule(), route=True)[0],
        catalog_vendor_pages(spark, folder, "coursera", route=True)[0],
        catalog_vendor_pages(spark, folder, "linkedin", route=True)[0],
        fams_pages(spark, folder, route=True)[0],
    ] + [harvard_catalog_pages(spark, folder, v, route=True)[0] for v in HARVARD_VENDORS]
    # Bodies are parsed once; only narrow rows are sorted and joined.
    judged = written_once(reduce(DataFrame.unionByName, parts), "judged-pages")
    return _route(judged.dropDuplicates(["response_id"])).select(*ROUTE_COLUMNS)


def harvard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Land each open Harvard run's catalog pages and new daily files, and report both branches.

    Catalog: pages decided like every paged feed; a page without a 'list'
    array is kept with count 0 and fails. Daily files: the run's downloads of
    expected files not ingested before land once per path; a download that
    cannot be stored fails the branch, and so does an expected day up to the
    run's start that is neither ingested nor downloaded.
    """
    prepare(spark)
    parts = [harvard_catalog_pages(spark, folder, v, target=target) for v in HARVARD_VENDORS]
    pages = parts[0][0].unionByName(parts[1][0])
    opened = parts[0][1].unionByName(parts[1][1])
    out = target or fresh_output(spark, "ingest_harvard")
    pages = _land(spark, folder, pages, out)
    catalog = pages.groupBy("run_id").agg(F.bool_or(F.col("status") != WORK_COMPLETED).alias("catalog_failed"))

    events = known_events(spark, folder, target)
    feeds = tables.report_feeds(spark, folder)
    ingested = ledger_ops.ingested_files(events).select("vendor", "data_domain",
                                                        F.col("source_key").alias("remote_path"))
    downloads = tables.report_files(spark, folder).join(opened.select("run_id"), "run_id", "left_semi") \
        .dropDuplicates(["download_id"])
    matched = reports_ops.expected_matches(downloads, feeds).withColumn(
        "reason", reports_ops.reject_reason(F.col("raw_payload"), F.col("file_name"), F.col("file_size")))
    fresh = matched.join(ingested, ["vendor", "data_domain", "remote_path"], "left_anti")
    first = Window.partitionBy("vendor", "data_domain", "remote_path").orderBy("download_id")
    landable = fresh.filter(F.col("reason").isNull()).withColumn("_n", F.row_number().over(first)) \
        .filter("_n = 1").drop("_n")
    dated = landable.join(ingestion_dates(tables.run_options(spark, folder)), "run_id", "left")
    replace_partitions(dated, FOLDER_KEY).parquet(f"{out}/files")
    replace_partitions(fresh.filter(F.col("reason").isNotNull()).drop("raw_payload"), ["vendor", "run_id"], narrow=True).parquet(
        f"{out}/file_quarantine")
    landed = spark.read.schema(dated.schema).parquet(f"{out}/files").join(opened.select("run_id"), "run_id", "left_semi")
    replace_partitions(folder_manifests(manifest_entries(landed)), FOLDER_KEY, narrow=True).json(f"{out}/file_manifests")
    per_run_files = landed.groupBy("run_id").agg(F.count("*").alias("files_landed"))
    rejected = fresh.filter(F.col("reason").isNotNull()).groupBy("run_id").agg(F.count("*").alias("files_rejected"))

    starts = tables.run_options(spark, folder).select("run_id", "started_at")
    run_feeds = opened.join(starts, "run_id").join(feeds.drop("data_domain").withColumnRenamed("vendor", "fv"),
                                                   F.col("vendor") == F.col("fv"))
    local_day = F.to_date(F.from_utc_timestamp(F.col("started_at"), F.col("time_zone")))
    first_day = F.when(F.trim(F.coalesce(F.col("history_start"), F.lit(""))) == "",
                       F.date_sub(local_day, F.col("lag_days"))).otherwise(iso_date(F.trim(F.col("history_start"))))
    last_day = F.date_sub(local_day, F.col("lag_days"))
    days = run_feeds.filter(first_day.isNotNull() & (first_day <= last_day)).select(
        "run_id", "vendor", "remote_dir", "file_prefix",
        F.explode(F.sequence(first_day, last_day)).alias("day"))
    expected = days.select("run_id", "vendor", F.concat(
        F.col("remote_dir"), F.lit("/"), F.col("file_prefix"), F.date_format("day", "yyyyMMdd"), F.lit(".csv"))
        .alias("remote_path"))
    seen = ingested.select("vendor", "remote_path").unionByName(downloads.select("vendor", "remote_path")).distinct()
    missing = expected.join(seen, ["vendor", "remote_path"], "left_anti").groupBy("run_id").agg(
        F.count("*").alias("files_missing"))

    rows = (opened.join(catalog, "run_id", "left").join(per_run_files, "run_id", "left")
            .join(rejected, "run_id", "left").join(missing, "run_id", "left"))
    cat_failed = F.coalesce(F.col("catalog_failed"), F.lit(True))
    files_failed = (F.coalesce(F.col("files_rejected"), F.lit(0)) + F.coalesce(F.col("files_missing"), F.lit(0))) > 0
    status = (F.when(cat_failed & files_failed, F.lit("failed"))
              .when(cat_failed | files_failed, F.lit("partial_failure")).otherwise(F.lit("succeeded")))
    sums = ingest.records_by_domain(pages)
    report = rows.join(sums, "run_id", "left").select(
        "run_id", "vendor", status.alias("status"),
        F.when(cat_failed, F.lit("failed")).otherwise(F.lit(WORK_COMPLETED)).alias("catalog_status"),
        F.when(files_failed, F.lit("failed")).otherwise(F.lit(WORK_COMPLETED)).alias("files_status"),
        F.coalesce(F.col("catalog_records"), F.lit(0)).cast("bigint").alias("course_catalog_records"),
        F.coalesce(F.col("files_landed"), F.lit(0)).cast("bigint").alias("files_landed"),
        F.coalesce(F.col("files_rejected"), F.lit(0)).cast("bigint").alias("files_rejected"),
        F.coalesce(F.col("files_missing"), F.lit(0)).cast("bigint").alias("files_missing"),
        F.coalesce(F.col("records_by_domain"), ingest.empty_counts()).alias("records_by_domain"),
    )
    received = landed.select(
        F.lit("source_file").alias("entity"), F.lit("update").alias("op"), "run_id", "vendor", "data_domain",
        F.col("remote_path").alias("source_key"), F.lit(WORK_COMPLETED).alias("status"), F.col("downloaded_at").alias("changed_at"))
    # A missing or damaged file may still arrive, so its domain can be tried again.
    file_domains = report.join(feeds.select("vendor", "data_domain").distinct(), "vendor").select(
        F.lit("domain").alias("entity"), F.lit("update").alias("op"), "run_id", "data_domain",
        _work_status(F.col("files_status") != WORK_COMPLETED, F.lit(False)).alias("status"), F.current_timestamp().alias("changed_at"))
    return _close(spark, folder, out, pages, report, more=[received, file_domains])
