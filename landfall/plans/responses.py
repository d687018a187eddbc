"""Jobs over fetched responses: record counts, records, failures, fetch profiles, redaction.

Every job computes its narrow per-row result first and drops response copies
on that narrow result, so raw bodies never cross a shuffle only to be
deduplicated. Jobs that need a strict JSON verdict parse each body once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import canonical_json, kind, vget, as_array, as_string, as_int
from landfall.functions.params import redact_params
from landfall.functions.text import bearer_values, labelled_values, percent_encode, redact_text
from landfall.operators import failures, records
from landfall.session import prepare
from landfall.sources import tables
from landfall.sources.responses import is_success, parsed_successes

MIN_PARAM_SECRET = 8


def _responses(spark: SparkSession, folder: str) -> DataFrame:
    prepare(spark)
    return tables.api_responses(spark, folder)


def record_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per parseable successful response, by its feed's record-array rule."""
    resp = _responses(spark, folder).select("response_id", "vendor", "data_domain", "http_status", "body")
    counted = parsed_successes(resp).select(
        "response_id", records.records_count(F.col("doc")).alias("records_count")
    )
    return counted.dropDuplicates(["response_id"])


def parsed_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of parseable successful responses, with their response columns."""
    resp = _responses(spark, folder).select(
        "response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset",
        "fetched_at", "http_status", "body",
    )
    return records.explode_records(parsed_successes(resp))


def exploded_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of every parseable successful response, with its array path and position."""
    rows = parsed_records(spark, folder).select("response_id", "array_path", "pos", "record")
    return rows.dropDuplicates(["response_id", "array_path", "pos"])


def failure_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every failed request or unreadable response, labelled retryable or terminal."""
    return _classified(spark, folder).select("response_id", "vendor", "kind", "retryable").dropDuplicates(
        ["response_id"]
    )


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    resp = _responses(spark, folder).select(
        "response_id", "vendor", "data_domain", "run_id", "http_status", "fetched_at", "body"
    )
    ok = is_success()
    # Only successful bodies need a verdict; the others are passed as null and cost nothing.
    parses = canonical_json(F.when(ok, F.col("body"))).isNotNull()
    return failures.classify(resp.withColumn("parses", parses).drop("body"))


def failure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per vendor, domain and class, with the runs they touch and when."""
    failed = _classified(spark, folder).dropDuplicates(["response_id"])
    return failed.groupBy("vendor", "data_domain", "kind", "retryable").agg(
        F.count("*").alias("failures"),
        F.countDistinct("run_id").alias("runs"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )


def fetch_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: first and last fetch, responses, payload bytes and failures."""
    resp = _responses(spark, folder).select(
        "response_id", "run_id", "vendor", "http_status", "fetched_at",
        F.octet_length("body").cast("bigint").alias("bytes"),
    ).dropDuplicates(["response_id"])
    agg = resp.groupBy("run_id").agg(
        F.min("vendor").alias("vendor"),
        F.count("*").alias("responses"),
        F.count_if(~is_success()).alias("failed"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    span = (F.unix_micros("last_fetched_at") - F.unix_micros("first_fetched_at")) / 1e6
    return agg.withColumn("span_seconds", span.cast("double"))


def delivery_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: repeated response rows, and page keys fetched under several response ids."""
    key = ["run_id", "data_domain", "course_id", "page_offset", "window_start"]
    resp = _responses(spark, folder).select(*key, "response_id")
    copies = resp.groupBy(*key, "response_id").agg(F.count("*").alias("copies"))
    per_key = copies.groupBy(*key).agg(
        F.count("*").alias("ids"), F.sum(F.col("copies") - 1).alias("repeats")
    )
    per_run = per_key.groupBy("run_id").agg(
        F.sum("repeats").cast("bigint").alias("repeated_rows"),
        F.count_if(F.col("ids") >= 2).alias("refetched_keys"),
    )
    return per_run.filter((F.col("repeated_rows") > 0) | (F.col("refetched_keys") > 0))


def course_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog records of the course-keyed vendors with their key and run, copies dropped."""
    rows = parsed_records(spark, folder).filter(
        (F.col("data_domain") == "course_catalog") & F.col("vendor").isin(*records.COURSE_KEY_FEEDS)
    )
    keyed = records.extract_course_keys(rows).select(
        "response_id", "pos", "vendor", "run_id", F.col("course_key").alias("course_id")
    )
    return keyed.dropDuplicates(["response_id", "pos"])


def catalog_course_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The course key of every catalog record of the course-keyed vendors."""
    return course_key_rows(spark, folder).select("response_id", "pos", "vendor", "course_id")


def inventory_skills(spark: SparkSession, folder: str) -> DataFrame:
    """One row per employee skill of the skill-inventory pages, with its proficiency."""
    rows = parsed_records(spark, folder).filter(
        (F.col("vendor") == "skillup") & (F.col("data_domain") == "skill_inventory")
    )
    skills = rows.select(
        "response_id", F.col("pos").alias("record_pos"),
        as_string(vget(F.col("record"), "$.employeeId")).alias("employee_id"),
        F.posexplode(as_array(vget(F.col("record"), "$.skills"))).alias("skill_pos", "skill"),
    ).filter(kind(F.col("skill")) == "object")
    flat = skills.select(
        "response_id", "record_pos", F.col("skill_pos").cast("int").alias("skill_pos"), "employee_id",
        as_string(vget(F.col("skill"), "$.skillId")).alias("skill_id"),
        as_int(vget(F.col("skill"), "$.proficiency")).alias("proficiency"),
    )
    return flat.dropDuplicates(["response_id", "record_pos", "skill_pos"])


def redacted_error_text(spark: SparkSession, folder: str, secrets: tuple[str, ...] = ()) -> DataFrame:
    """Failure text with labelled secrets masked and cut to 1,000 characters."""
    resp = _responses(spark, folder).filter(F.col("error_text").isNotNull())
    return resp.select("response_id", redact_text(F.col("error_text"), secrets).alias("error_text")).dropDuplicates(
        ["response_id"]
    )


def redacted_request_params(spark: SparkSession, folder: str) -> DataFrame:
    """Request parameters with secret-looking keys masked, as JSON text."""
    resp = _responses(spark, folder).select("response_id", "request_parameters")
    out = resp.select("response_id", redact_params(F.col("request_parameters")).getField("parameters").alias("parameters"))
    return out.filter(F.col("parameters").isNotNull()).dropDuplicates(["response_id"])


def secret_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets that survive redaction, counted per response and field, never shown."""
    resp = _responses(spark, folder).select("response_id", "error_text", "request_parameters")
    rp = redact_params(F.col("request_parameters"))
    empty = F.array().cast("array<string>")
    param_secrets = F.filter(F.coalesce(rp.getField("masked"), empty), lambda s: F.length(s) >= MIN_PARAM_SECRET)
    text_secrets = F.concat(
        F.coalesce(labelled_values(F.col("error_text")), empty),
        F.coalesce(bearer_values(F.col("error_text")), empty),
    )
    secrets = F.array_distinct(F.concat(param_secrets, text_secrets))
    scored = resp.select(
        "response_id",
        secrets.alias("secrets"),
        redact_text(F.col("error_text")).alias("red_text"),
        rp.getField("parameters").alias("red_params"),
    )

    def leaks(field: str):
        return F.size(F.filter(F.col("secrets"), lambda s: F.coalesce(F.instr(F.col(field), s) > 0, F.lit(False))))

    found = scored.select(
        "response_id",
        F.explode(F.array(
            F.struct(F.lit("error_text").alias("field"), leaks("red_text").alias("leaks")),
            F.struct(F.lit("request_parameters").alias("field"), leaks("red_params").alias("leaks")),
        )).alias("f"),
    ).select("response_id", "f.field", F.col("f.leaks").cast("bigint").alias("leaks"))
    return found.filter(F.col("leaks") > 0).dropDuplicates(["response_id", "field"])


def ingestion_dates(options: DataFrame) -> DataFrame:
    """(run_id, ingestion_date): the run's start date in its configured time zone."""
    return options.select(
        "run_id", F.to_date(F.from_utc_timestamp(F.col("started_at"), F.col("time_zone"))).alias("ingestion_date")
    )


def landing_path(vendor, domain, date, run_id, course_id, offset):
    """Raw-tree path of a page: encoded ids, optional course level, offset padded to 6 digits."""
    course = F.when(course_id.isNotNull(), F.concat(F.lit("course_id="), percent_encode(course_id), F.lit("/")))
    return F.concat(
        vendor, F.lit("/"), domain, F.lit("/ingestion_date="), F.date_format(date, "yyyy-MM-dd"),
        F.lit("/run_id="), percent_encode(run_id), F.lit("/"), F.coalesce(course, F.lit("")),
        F.lit("offset="), F.format_string("%06d", offset), F.lit(".json"),
    )


def landing_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Every response with its ingestion date and the raw-tree path it lands at."""
    resp = _responses(spark, folder).select(
        "response_id", "vendor", "data_domain", "run_id", "course_id", "page_offset"
    ).dropDuplicates(["response_id"])
    dated = resp.join(ingestion_dates(tables.run_options(spark, folder)), "run_id", "left")
    return dated.select(
        "response_id", "ingestion_date",
        landing_path(F.col("vendor"), F.col("data_domain"), F.col("ingestion_date"), F.col("run_id"),
                     F.col("course_id"), F.col("page_offset")).alias("path"),
    )


RUN_FETCH_TIMELINE_SQL = """
WITH d AS (SELECT DISTINCT ON (response_id) * FROM api_responses)
SELECT run_id, MIN(vendor) AS vendor, COUNT(*) AS responses,
       COUNT(*) FILTER (WHERE http_status IS NULL OR http_status NOT BETWEEN 200 AND 299) AS failed,
       CAST(COALESCE(SUM(octet_length(body)), 0) AS BIGINT) AS bytes,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at,
       CAST(epoch_us(MAX(fetched_at)) - epoch_us(MIN(fetched_at)) AS DOUBLE) / 1e6 AS span_seconds
FROM d GROUP BY run_id
"""

DUPLICATE_DELIVERIES_SQL = """
WITH per_run AS (
  SELECT run_id, COUNT(*) - COUNT(DISTINCT response_id) AS repeated_rows FROM api_responses GROUP BY run_id),
keys AS (
  SELECT run_id, data_domain, course_id, page_offset, window_start, COUNT(DISTINCT response_id) AS ids
  FROM api_responses GROUP BY run_id, data_domain, course_id, page_offset, window_start),
refetch AS (SELECT run_id, COUNT(*) FILTER (WHERE ids >= 2) AS refetched_keys FROM keys GROUP BY run_id)
SELECT p.run_id, CAST(p.repeated_rows AS BIGINT) AS repeated_rows, CAST(r.refetched_keys AS BIGINT) AS refetched_keys
FROM per_run p JOIN refetch r ON r.run_id IS NOT DISTINCT FROM p.run_id
WHERE p.repeated_rows > 0 OR r.refetched_keys > 0
"""
