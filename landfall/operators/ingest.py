"""Page outcomes of an ingestion run and their roll-up into run statuses.

For each page key the latest fetch decides. A page completes when it meets
its feed's rule; otherwise it fails retryably or terminally. A failure ends
its own chain: pages after the first failed page of a chain are discarded,
because the fetch loop stops there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators import failures
from landfall.operators.ledger import WORK_COMPLETED

RETRYABLE = "retryable_failed"
TERMINAL = "terminal_failed"


def open_runs(events: DataFrame) -> DataFrame:
    """Runs registered in the ledger that have no page events yet: (run_id, vendor)."""
    registered = events.filter((F.col("entity") == "run") & (F.col("op") == "register")).groupBy("run_id").agg(
        F.min_by("vendor", "seq").alias("vendor"))
    paged = events.filter(F.col("entity") == "page").select("run_id").distinct()
    return registered.join(paged, "run_id", "left_anti")


def outcome(status: Column, vendor: Column, stored: Column, completes: Column, reason: Column) -> Column:
    """struct(status, reason) of one page: completed, or the failure class and why."""
    ok = F.coalesce(status.between(200, 299), F.lit(False))
    kind = F.when(status.isNull(), F.lit("transport")).when(~ok, F.lit("http"))
    retry = failures.is_retryable(vendor, status, kind)
    failed_status = F.when(ok, F.lit(TERMINAL)).when(retry, F.lit(RETRYABLE)).otherwise(F.lit(TERMINAL))
    why = F.when(status.isNull(), F.lit("transport_error")).when(~ok, F.concat(F.lit("http_"), status.cast("string")))
    return F.when(completes, F.struct(F.lit(WORK_COMPLETED).alias("status"), F.lit(None).cast("string").alias("reason"))) \
        .otherwise(F.struct(failed_status.alias("status"), F.coalesce(why, reason).alias("reason")))


def discard_after_failure(pages: DataFrame, chain: Sequence[str], order: str = "page_offset") -> DataFrame:
    """Drop pages that come after the first failed page of their chain.

    The first failed position per chain is a grouped minimum (partial
    aggregation map-side), joined back on the chain key.
    """
    first = pages.filter(F.col("status") != WORK_COMPLETED).groupBy(*chain).agg(F.min(order).alias("_first_failed"))
    cond = None
    for c in chain:
        e = pages[c].eqNullSafe(first[c])
        cond = e if cond is None else cond & e
    joined = pages.join(first, cond, "left").select(pages["*"], first["_first_failed"])
    kept = joined.filter(F.col("_first_failed").isNull() | (F.col(order) <= F.col("_first_failed")))
    return kept.drop("_first_failed")


def domain_failures(pages: DataFrame) -> DataFrame:
    """Per (run_id, data_domain): failed (any failed page) and terminal (any terminal failure)."""
    return pages.groupBy("run_id", "data_domain").agg(
        F.bool_or(F.col("status") != WORK_COMPLETED).alias("failed"),
        F.bool_or(F.col("status") == TERMINAL).alias("terminal"),
    )


def records_by_domain(pages: DataFrame) -> DataFrame:
    """Per run: completed-page record sums per domain, and the named counters."""
    done = pages.filter(F.col("status") == WORK_COMPLETED).groupBy("run_id", "data_domain").agg(
        F.sum("records_count").cast("bigint").alias("records"))
    return done.groupBy("run_id").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("data_domain").isNotNull(),
                                                 F.struct("data_domain", "records")))).alias("records_by_domain"),
        F.sum(F.when(F.col("data_domain") == "course_catalog", F.col("records"))).alias("catalog_records"),
        F.sum(F.when(F.col("data_domain") == "learning_history", F.col("records"))).alias("history_records"),
    )


def empty_counts() -> Column:
    """An empty records-by-domain map."""
    return F.create_map().cast("map<string,bigint>")
