"""Landing pages byte for byte, with one version per page key and checksummed manifests.

A page key is (vendor, data_domain, ingestion_date, run_id, course_id,
page_offset). When a key is fetched more than once the latest fetch wins, ties
to the higher response id. Stored bytes are the body exactly; a variant round
trip would reorder keys and respell numbers, so bodies are stored as binary
and hashed, never re-serialised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.responses import latest_version
from landfall.sources.tables import read_if_present

PAGE_KEY = ["vendor", "data_domain", "ingestion_date", "run_id", "course_id", "page_offset"]
PAGE_PARTITIONS = ["vendor", "data_domain", "ingestion_date", "run_id"]
MANIFEST_FOLDER = ["vendor", "data_domain", "ingestion_date", "run_id", "course_id"]


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """A semi or anti join in which null keys are equal, such as the course of a catalog page."""
    return left.join(right, [left[key].eqNullSafe(right[key]) for key in keys], how)


def page_file_name(offset) -> F.Column:
    """'offset=' plus the offset zero-padded to at least 6 digits, plus '.json'."""
    return F.concat(F.lit("offset="), F.format_string("%06d", offset), F.lit(".json"))


def landing_candidates(responses: DataFrame, dates: DataFrame) -> DataFrame:
    """Successful responses with a body, dated by their run, flagged empty or not."""
    ok = F.coalesce(F.col("http_status").between(200, 299), F.lit(False)) & F.col("body").isNotNull()
    return (
        responses.filter(ok)
        .join(dates, "run_id", "left")
        .withColumn("empty", F.octet_length("body") == 0)
    )


def clustered_by_page(df: DataFrame) -> DataFrame:
    """Range-partition rows on the page key.

    The latest-version window then needs no further shuffle, and each landed
    folder is written by a few balanced tasks instead of by every task, even
    when one run or course holds a large share of the pages.
    """
    return df.repartitionByRange(*PAGE_KEY)


def by_folder(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Bring the rows of each folder together before they are written, so that it gets one file and not one of every task.

    Spark balances the tasks by size: small folders share one, a very large folder is dealt out to several.
    """
    return rows.hint("rebalance", *[F.col(name) for name in partitions])


def dealt_folders(rows: DataFrame, partitions: Sequence[str]) -> DataFrame:
    """Bring the narrow rows of each folder together, and give every task about as many folders.

    Balanced by size, they would all fall to one task, which then spends its time on opening a file for each folder.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(tasks, *partitions)


def pages_to_store(candidates: DataFrame) -> DataFrame:
    """One version per page key among the non-empty candidates."""
    return latest_version(clustered_by_page(candidates.filter(~F.col("empty"))), PAGE_KEY).drop("empty")


def write_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write pages partitioned by vendor, domain, ingestion date and run, and read them back.

    A page key that is stored already is replaced. The run's other pages stay: Spark
    replaces whole partitions, so they are written again with the new ones.
    """
    stored = read_if_present(pages.sparkSession, path, pages.schema)
    if stored is not None:
        keys = pages.select(*PAGE_KEY).distinct()
        same_run = join_null_safe(stored, keys.select(*PAGE_PARTITIONS).distinct(), PAGE_PARTITIONS, "left_semi")
        pages = pages.unionByName(join_null_safe(same_run, keys, PAGE_KEY, "left_anti"))
    (
        pages.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*PAGE_PARTITIONS)
        .parquet(path)
    )
    return pages.sparkSession.read.schema(pages.schema).parquet(path)


def manifest_rows(pages: DataFrame) -> DataFrame:
    """One manifest per folder: entries by offset, total records, last fetch time.

    Needs per page: page_offset, records_count, sha256, fetched_at and the
    redacted request parameters.
    """
    entry = F.struct(
        F.col("page_offset").alias("offset"), page_file_name(F.col("page_offset")).alias("file"),
        "records_count", "sha256", "fetched_at", "request_parameters",
    )
    return pages.groupBy(*MANIFEST_FOLDER).agg(
        F.sort_array(F.collect_list(entry)).alias("entries"),
        F.sum("records_count").cast("bigint").alias("records_count"),
        F.max("fetched_at").alias("updated_at"),
    )


def verify_folders(folders: DataFrame, entries: DataFrame, files: DataFrame) -> DataFrame:
    """Problems between manifest entries and page files of the same folders.

    ``folders``: folders holding a manifest; ``entries``: (folder, file_name,
    sha256) from manifests; ``files``: (folder, file_name, sha256) of page files.
    """
    listed = entries.select("folder", "file_name", F.col("sha256").alias("listed_sha"), F.lit(True).alias("in_manifest"))
    present = files.join(folders.select("folder").distinct(), "folder", "left_semi").select(
        "folder", "file_name", F.col("sha256").alias("file_sha"), F.lit(True).alias("on_disk")
    )
    both = listed.join(present, ["folder", "file_name"], "full_outer")
    issue = (
        F.when(F.col("on_disk").isNull(), F.lit("missing"))
        .when(F.col("in_manifest").isNull(), F.lit("unlisted"))
        .when(~F.col("listed_sha").eqNullSafe(F.col("file_sha")), F.lit("checksum"))
    )
    return both.select("folder", "file_name", issue.alias("issue")).filter(F.col("issue").isNotNull())
