"""Reading the input tables.

Every table is one Parquet dataset named after the table inside a folder.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_present(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """Load a Parquet folder that a job may not have written yet.

    A stated schema keeps the types of partition columns, so that a run named 0012 stays text.
    """
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException:
        return None


def api_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One row per fetched page or failed request; copies share a response_id."""
    return read_table(spark, folder, "api_responses")


def ledger_events(spark: SparkSession, folder: str) -> DataFrame:
    """Append-only state changes of runs, pages, courses, domains and files."""
    return read_table(spark, folder, "ledger_events")


def vendor_leases(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vendor_leases")


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Downloaded daily CSV reports; copies share a download_id."""
    return read_table(spark, folder, "report_files")


def report_feeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "report_feeds")


def run_options(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_options")


def bronze_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Files of a landed raw tree: path, modification time, length, content."""
    return read_table(spark, folder, "bronze_objects")
