"""Bodies reach Python in small batches, so that a worker's memory does not grow with the table."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from landfall.plans import contracts, responses


@F.pandas_udf(LongType())
def batch_bytes(body: pd.Series) -> pd.Series:
    return pd.Series([int(body.map(len).sum())] * len(body))


@pytest.mark.parametrize("job", [
    contracts.enrollment_violations,
    responses.catalog_course_keys,
], ids=lambda job: job.__name__)
def test_bodies_reach_python_in_small_batches(spark, data_root, job):
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    job(spark, f"{data_root}/sf0.001")
    bodies = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 100_000).cast("binary").alias("body"))
    assert bodies.select(batch_bytes("body").alias("size")).agg(F.max("size")).first()[0] < 5_000_000
