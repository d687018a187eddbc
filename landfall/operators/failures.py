"""Failure classes and status roll-ups of recorded work.

A request fails on a transport error (no status), a non-2xx status, or a 2xx
body that does not parse. Whether a failure is worth retrying depends on the
vendor's policy; the roll-ups turn page outcomes into domain and run statuses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.sources.responses import is_success

# Statuses that are retryable by default: timeouts, throttling, server errors.
RETRYABLE_STATUSES = (408, 429)
# The training-data vendor retries throttling and server errors, not timeouts.
STRICT_RETRY_VENDORS = ("fams",)
STRICT_RETRYABLE_STATUSES = (429,)


def failure_kind(status: Column, parses: Column) -> Column:
    """'transport', 'http' or 'parse' for a failed response; null for a success."""
    return (
        F.when(status.isNull(), F.lit("transport"))
        .when(~is_success(status), F.lit("http"))
        .when(~parses, F.lit("parse"))
    )


def is_retryable(vendor: Column, status: Column, kind: Column) -> Column:
    """The vendor policy: which failures are worth retrying."""
    default = status.isNull() | status.isin(*RETRYABLE_STATUSES) | (status >= 500)
    strict = status.isNull() | status.isin(*STRICT_RETRYABLE_STATUSES) | (status >= 500)
    by_status = F.when(vendor.isin(*STRICT_RETRY_VENDORS), strict).otherwise(default)
    return F.when(kind == "parse", F.lit(False)).otherwise(F.coalesce(by_status, F.lit(False)))


def classify(responses: DataFrame) -> DataFrame:
    """Failed responses with kind and retryable; needs a boolean ``parses`` column."""
    kind = failure_kind(F.col("http_status"), F.col("parses"))
    return (
        responses.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .withColumn("retryable", is_retryable(F.col("vendor"), F.col("http_status"), F.col("kind")))
    )
