"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.session import fresh_output


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result into the shared work folder and read it back, so that its lineage ends there."""
    at = fresh_output(df.sparkSession, name)
    df.write.parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def connected(edges: DataFrame) -> DataFrame:
    """`node` and `label`, the smallest node it is connected with, for every node of `edges` (a, b).

    Each round, every node chooses the one of its neighbours and itself that comes first in an order drawn anew, and goes
    where that one's choice lies. Edges then lead between the nodes arrived at, and those within one are gone. So few edges
    are left after the first round, and all rounds together read little more than that one, however long a chain is.
    """
    left, steps = stored(edges.distinct(), "edges"), []
    while not steps or not left.isEmpty():
        place = F.lit(len(steps))
        chosen = left.union(left.select("b", "a")).groupBy(F.col("a").alias("node")).agg(
            F.min_by("b", F.xxhash64("b", place)).alias("first"), F.min(F.xxhash64("b", place)).alias("place"))
        stays = F.xxhash64("node", place) <= F.col("place")
        near = chosen.select("node", F.when(stays, F.col("node")).otherwise(F.col("first")).alias("label"))
        beyond = near.select(F.col("node").alias("label"), F.col("label").alias("next"))
        steps.append(stored(near.join(beyond, "label").select("node", F.col("next").alias("label")), "steps"))
        for side in ("a", "b"):
            left = left.join(steps[-1].withColumnRenamed("node", side), side).drop(side).withColumnRenamed("label", side)
        left = stored(left.filter("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    ends = steps.pop()
    while steps:
        later = ends.select(F.col("node").alias("label"), F.col("label").alias("end"))
        ends = steps.pop().join(later, "label", "left").select("node", F.coalesce("end", "label").alias("label"))
    ends = stored(ends, "ends")
    smallest = ends.groupBy("label").agg(F.min("node").alias("smallest"))
    return stored(ends.join(smallest, "label").select("node", F.col("smallest").alias("label")), "labels")
