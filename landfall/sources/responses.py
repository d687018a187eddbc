"""Fetched API responses: success filters, strict parsing and page versions.

A response row may be delivered more than once with the same response_id;
such rows are copies. Jobs compute their narrow per-row result first and drop
copies on that narrow result, so raw bodies do not cross a shuffle just to be
deduplicated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from landfall.functions.json import canonical_json, text_kind

PAGE_KEY = ("run_id", "data_domain", "course_id", "page_offset")


def is_success(status: Column | None = None) -> Column:
    status = F.col("http_status") if status is None else status
    return F.coalesce(status.between(200, 299), F.lit(False))


def successes(responses: DataFrame) -> DataFrame:
    """Responses with a 2xx status and a body.

    A plain range (a null status drops the row) lets the status bounds reach
    the Parquet scan as pushed filters.
    """
    return responses.filter(F.col("http_status").between(200, 299) & F.col("body").isNotNull())


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one task per core.

    Large inputs already arrive in many splits and are left alone; a small
    input held in one file split is spread round-robin before parsing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def with_document(responses: DataFrame, name: str = "doc", source: Column | None = None) -> DataFrame:
    """Add the strictly parsed body as a variant column (null when unparseable)
    and its root kind as ``<name>_kind``, read from the canonical text.

    ``source`` overrides the bytes to parse, e.g. only successful bodies.
    """
    text = f"_{name}_text"
    raw = F.col("body") if source is None else source
    with_text = spread(responses).withColumn(text, canonical_json(raw))
    parsed = F.struct(
        F.from_json(F.col(text), "variant").alias(name), text_kind(F.col(text)).alias(f"{name}_kind")
    )
    # Produced by a generator, the document is computed exactly once: the
    # optimizer cannot inline a generator's output into the many expressions
    # that read it, as it may do with a projected column.
    return with_text.select(*responses.columns, F.inline(F.array(parsed)))


def parsed_successes(responses: DataFrame, name: str = "doc") -> DataFrame:
    """2xx responses whose body parses as JSON, with the parsed document and its root kind."""
    return with_document(successes(responses), name).filter(F.col(name).isNotNull())


def latest_version(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key: the latest fetched_at, ties to the higher response_id.

    Copies of a response_id are identical, so whichever copy survives is the same.
    """
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return df.withColumn("_version", F.row_number().over(w)).filter("_version = 1").drop("_version")


def latest_version_flag(keys: Sequence[str]) -> Column:
    """True on the row that :func:`latest_version` would keep."""
    w = Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())
    return F.row_number().over(w) == 1
