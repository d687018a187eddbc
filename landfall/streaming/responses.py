"""Landing fetched responses continuously, one version per page key.

Each micro-batch keeps its candidates (2xx, non-empty body) whose version
(fetched_at, response_id) is later than the stored version of their page key,
and appends them to the landed-page log, partitioned by vendor, domain,
ingestion date and run. The current page of a key is its latest logged
version, so a repeated delivery lands nothing and a late, older fetch never
replaces a newer one. Manifests of the folders a batch touched are rewritten
after the batch. The stream's checkpoint makes a restart resume without
landing anything twice; re-running a batch appends nothing new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.json import parse_body
from landfall.functions.params import redact_params
from landfall.operators import landing, records
from landfall.plans.responses import ingestion_dates
from landfall.session import fresh_output, prepare
from landfall.sources import tables
from landfall.sources.responses import latest_version
from landfall.streaming.sources import stream_table

#: What a page of the log holds; stated when it is read, so that a run named 0012 stays text.
LOG_SCHEMA = ("vendor string, data_domain string, ingestion_date date, run_id string, course_id string, "
                                "page_offset bigint, response_id bigint, fetched_at timestamp, body binary")


def _newer(batch: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Batch winners whose version beats the stored version of their page key."""
    if stored is None:
        return batch
    current = stored.groupBy(*landing.PAGE_KEY).agg(F.max(F.struct("fetched_at", "response_id")).alias("_cur"))
    cond = None
    for c in landing.PAGE_KEY:
        e = batch[c].eqNullSafe(current[c])
        cond = e if cond is None else cond & e
    joined = batch.join(current, cond, "left").select(batch["*"], current["_cur"])
    return joined.filter(F.col("_cur").isNull() | (F.struct("fetched_at", "response_id") > F.col("_cur"))).drop("_cur")


def land_response_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> str:
    """Run the landing stream until no input is left; return the landed-page log folder."""
    log, manifests = f"{out}/pages", f"{out}/manifests"
    dates = ingestion_dates(tables.run_options(spark, folder))
    stream = stream_table(spark, folder, "api_responses", max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False))
        cands = batch.filter(ok & F.col("body").isNotNull() & (F.octet_length("body") > 0)).join(dates, "run_id", "left")
        best = latest_version(cands.select(*landing.PAGE_KEY, "response_id", "fetched_at", "request_parameters", "body"),
                              landing.PAGE_KEY).withColumn(
            "request_parameters", redact_params(F.col("request_parameters")).getField("parameters"))
        new = _newer(best, tables.read_if_present(spark, log, best.schema)).withColumn("batch_id", F.lit(batch_id))
        landing.by_folder(new, landing.PAGE_PARTITIONS).write.mode("append").partitionBy(*landing.PAGE_PARTITIONS).parquet(log)
        # Read back by batch: a batch that was stopped after landing finds its pages here when it runs again.
        logged = spark.read.schema(new.schema)
        touched = logged.parquet(log).filter(F.col("batch_id") == batch_id).select(*landing.MANIFEST_FOLDER).distinct()
        folder_pages = latest_version(landing.join_null_safe(
            logged.parquet(log), touched, landing.MANIFEST_FOLDER, "left_semi"), landing.PAGE_KEY)
        doc = parse_body(F.col("body"))
        per_page = folder_pages.select(
            *landing.MANIFEST_FOLDER, "page_offset", "fetched_at", "request_parameters",
            F.sha2("body", 256).alias("sha256"),
            F.coalesce(F.when(doc.isNotNull(), records.records_count(doc)), F.lit(0)).cast("bigint").alias("records_count"),
        )
        landing.manifest_rows(per_page).withColumn("batch_id", F.lit(batch_id)).write.mode("append").json(manifests)

    query = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return log


def landed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stored pages after streaming every response: the current version of each page key."""
    prepare(spark)
    log = land_response_stream(spark, folder, fresh_output(spark, "response_stream"))
    pages = tables.read_if_present(spark, log, LOG_SCHEMA)
    current = latest_version(spark.createDataFrame([], LOG_SCHEMA) if pages is None else pages, landing.PAGE_KEY)
    return current.select(
        *landing.PAGE_KEY, "response_id",
        F.octet_length("body").cast("bigint").alias("byte_length"), F.sha2("body", 256).alias("sha256"),
    )
