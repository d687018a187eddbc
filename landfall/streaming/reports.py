"""Backfilling daily report files from a stream of downloads, each file landed once.

Each micro-batch keeps the downloads whose path is a feed's expected daily
file, quarantines the ones that cannot be stored, and lands, per path, the
first storable download not already ingested (by the ledger or an earlier
batch). Late files for old dates land whenever they arrive. Landed files are
appended partitioned by vendor, domain, ingestion date and run, with
source-file ledger events and the manifests of the touched folders. The
checkpoint lets a restart resume; a re-run batch lands nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.operators import ledger, reports
from landfall.operators.landing import join_null_safe
from landfall.plans.reports import FOLDER_KEY, folder_manifests, manifest_entries
from landfall.plans.responses import ingestion_dates
from landfall.session import fresh_output, prepare
from landfall.sources import tables
from landfall.streaming.sources import stream_table

PATH_KEY = ["vendor", "data_domain", "remote_path"]
#: What a landed file holds; stated when it is read, so that a run named 0012 stays text.
LANDED_SCHEMA = ("vendor string, data_domain string, remote_path string, download_id bigint, run_id string, "
                                   "report_date date, file_size bigint, raw_payload binary")


def backfill_report_stream(spark: SparkSession, folder: str, out: str, max_files: int | None = None) -> str:
    """Run the backfill stream until no input is left; return the landed-file folder."""
    landed, quarantine, manifests, appended = (f"{out}/landed", f"{out}/quarantine", f"{out}/manifests",
                                               f"{out}/ledger_append")
    feeds = tables.report_feeds(spark, folder)
    events = tables.ledger_events(spark, folder)
    ingested = ledger.ingested_files(events).select(
        "vendor", "data_domain", F.col("source_key").alias("remote_path"))
    dates = ingestion_dates(tables.run_options(spark, folder))
    base_seq = events.agg(F.coalesce(F.max("seq"), F.lit(0))).first()[0]
    stream = stream_table(spark, folder, "report_files", max_files)

    def land(batch: DataFrame, batch_id: int) -> None:
        downloads = batch.dropDuplicates(["download_id"])
        matched = reports.expected_matches(downloads, feeds).withColumn(
            "reason", reports.reject_reason(F.col("raw_payload"), F.col("file_name"), F.col("file_size")))
        matched = matched.join(dates, "run_id", "left").cache()
        # A batch that runs again after a stop replaces what it had quarantined.
        matched.filter(F.col("reason").isNotNull()).drop("raw_payload").withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine)
        done = ingested
        before = tables.read_if_present(spark, landed, LANDED_SCHEMA)
        if before is not None:
            done = done.unionByName(before.select(*PATH_KEY))
        fresh = matched.filter(F.col("reason").isNull()).join(done, PATH_KEY, "left_anti")
        first = Window.partitionBy(*PATH_KEY).orderBy("download_id")
        new = fresh.withColumn("_n", F.row_number().over(first)).filter("_n = 1").drop("_n", "reason").withColumn(
            "batch_id", F.lit(batch_id))
        new.write.mode("append").partitionBy(*FOLDER_KEY).parquet(landed)
        # Read back by batch: a batch that was stopped after landing finds its files here when it runs again.
        stored = spark.read.schema(new.schema)
        here = stored.parquet(landed).filter(F.col("batch_id") == batch_id)
        earlier = tables.read_if_present(spark, appended)
        last_seq = base_seq if earlier is None else earlier.agg(F.coalesce(F.max("seq"), F.lit(base_seq))).first()[0]
        here.select(
            (F.lit(last_seq) + 1 + F.monotonically_increasing_id()).alias("seq"),
            F.lit("source_file").alias("entity"), F.lit("update").alias("op"), "run_id", "vendor", "data_domain",
            F.col("remote_path").alias("source_key"), F.lit(ledger.WORK_COMPLETED).alias("status"),
            F.col("downloaded_at").alias("changed_at"),
        ).write.mode("append").parquet(appended)
        touched = here.select(*FOLDER_KEY).distinct()
        files = join_null_safe(stored.parquet(landed), touched, FOLDER_KEY, "left_semi").withColumn(
            "reason", F.lit(None).cast("string"))
        folder_manifests(manifest_entries(files)).withColumn("batch_id", F.lit(batch_id)) \
            .write.mode("append").json(manifests)
        matched.unpersist()

    query = (
        stream.writeStream.foreachBatch(land)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return landed


def backfilled_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every expected daily file landed by the backfill stream, once per path."""
    prepare(spark)
    landed = backfill_report_stream(spark, folder, fresh_output(spark, "report_backfill"))
    files = tables.read_if_present(spark, landed, LANDED_SCHEMA)
    files = spark.createDataFrame([], LANDED_SCHEMA) if files is None else files
    return files.select(
        "vendor", "data_domain", "remote_path", "download_id", "run_id", "report_date", "file_size",
        F.sha2("raw_payload", 256).alias("sha256"),
    )


BACKFILL_REPORT_STREAM_SQL = r"""
WITH d AS (SELECT DISTINCT ON (download_id) * FROM report_files),
m AS (
  SELECT DISTINCT ON (d.download_id) d.*,
         try_strptime(substr(d.remote_path, length(f.remote_dir) + length(f.file_prefix) + 2, 8), '%Y%m%d')::DATE
           AS report_date
  FROM d JOIN report_feeds f ON f.vendor = d.vendor
  WHERE regexp_matches(d.remote_path, '^' || regexp_escape(f.remote_dir || '/' || f.file_prefix) || '[0-9]{8}\.csv$')),
ok AS (SELECT * FROM m WHERE report_date IS NOT NULL AND octet_length(raw_payload) > 0
                          AND strpos(file_name, '/') = 0 AND file_size = octet_length(raw_payload)),
fresh AS (SELECT * FROM ok WHERE NOT EXISTS (
  SELECT 1 FROM ledger_events e WHERE e.entity = 'source_file' AND e.vendor = ok.vendor
    AND e.data_domain = ok.data_domain AND e.source_key = ok.remote_path)),
firsts AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY vendor, data_domain, remote_path ORDER BY download_id) AS rn
           FROM fresh)
SELECT vendor, data_domain, remote_path, download_id, run_id, report_date, file_size,
       lower(sha256(raw_payload)) AS sha256
FROM firsts WHERE rn = 1
"""
