"""Mixing sources to target weights by fitting document lengths to a budget.

Each source gets a target number of words by its weight. No source gives more than
`max_repeats` times its own words; what it can't take goes to the others by weight.
A source's documents are taken as whole rounds, and for the rest documents are counted by
their exact length: a proportional share of each length first, then a bounded knapsack
over the lengths that are left, which meets the remaining budget to the word where the
lengths allow it. Which documents of a length are taken depends only on a seeded hash.

Documents without words, or with a null text, are never taken. A null source counts as a
source of its own, after all others. Rows that repeat are drawn one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.expressions import word_count
from landfall.sources.tables import read_table

#: Documents of one source and length are ranked within so many groups, so that no task ranks them all.
RANK_GROUPS = 4096
#: The knapsack settles the last words of a budget; longer documents fill it down to this.
KNAPSACK_WORDS = 4096


def knapsack(budget: int, available: dict[int, int]) -> dict[int, int]:
    """How many documents of each length come closest to `budget` words without exceeding it."""
    items = []
    for size, count in sorted(available.items()):
        part = 1
        while count > 0 and size * part <= budget:
            items.append((size, min(part, count)))
            count -= part
            part *= 2
    window = (1 << (budget + 1)) - 1
    reached = [1]
    for size, count in items:
        reached.append((reached[-1] | reached[-1] << size * count) & window)
    total, taken = reached[-1].bit_length() - 1, {}
    for (size, count), before in zip(reversed(items), reversed(reached[:-1])):
        if not before >> total & 1:
            taken[size] = taken.get(size, 0) + count
            total -= size * count
    return taken


def fit_lengths(budget: int, available: dict[int, int]) -> dict[int, int]:
    """Counts by length whose words add up to about `budget`, spread over all lengths in proportion."""
    available = {size: count for size, count in available.items() if size}
    whole = sum(size * count for size, count in available.items())
    if not whole:
        return {}
    taken = {size: min(count, count * budget // whole) for size, count in available.items()}
    left = budget - sum(size * count for size, count in taken.items())
    for size in sorted(available, reverse=True):
        more = min(available[size] - taken[size], max(0, left - KNAPSACK_WORDS) // size)
        taken[size] += more
        left -= more * size
    for size, count in knapsack(left, {size: available[size] - taken[size] for size in available}).items():
        taken[size] += count
    return taken


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """One row for each source: its words and its target. The budget rises evenly until sources are full."""
    totals = sizes.groupBy("no_source", "source_key").agg(F.sum("size").alias("source_size"))
    order = Window.partitionBy().orderBy("no_source", "source_key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    room = totals.withColumn("weight", weight).withColumn("room", max_repeats * F.col("source_size").cast("double"))
    filling = Window.partitionBy().orderBy(F.col("room") / F.col("weight"), "no_source", "source_key")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = room.withColumn("level", level)
    common = F.max(F.when(F.col("level") <= F.col("room") / F.col("weight"), F.col("level"))).over(everything)
    return levels.select("no_source", "source_key", "source_size",
                         F.least("room", F.coalesce(common * F.col("weight"), "room")).alias("target"))


def mix(documents: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
        seed: int = 17) -> DataFrame:
    """Each row as `document`, beside `mix`: size, source_size, target and the `copies` to take."""
    keyed = documents.select(
        F.struct("*").alias("document"), word_count(F.col("text")).alias("size"), F.col("source").isNull().alias("no_source"),
        F.coalesce("source", F.lit("")).alias("source_key"), F.xxhash64(F.col("doc_id").cast("string"), F.lit(seed)).alias("draw"))
    keyed = keyed.withColumn("rank_group", F.pmod("draw", F.lit(RANK_GROUPS)).cast("int"))
    by_source, by_size = ["no_source", "source_key"], ["no_source", "source_key", "size"]
    groups = keyed.groupBy(*by_size, "rank_group").count()
    by_length = groups.groupBy(*by_size).agg(F.sum("count").alias("count"))
    targets = source_targets(by_length.withColumn("size", F.col("size") * F.col("count")), weights, share, max_repeats)

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        whole, target = int(lengths["source_size"].iloc[0]), float(lengths["target"].iloc[0])
        rounds = int(target // whole) if whole else 0
        extra = fit_lengths(round(target - rounds * whole), dict(zip(lengths["size"].tolist(), lengths["count"].tolist())))
        return lengths.assign(rounds=rounds, extra=[extra.get(size, 0) for size in lengths["size"].tolist()])

    plan = by_length.join(targets, by_source).groupBy(*by_source).applyInPandas(
        fit, "no_source boolean, source_key string, size bigint, count bigint, source_size bigint, target double, "
             "rounds int, extra bigint")
    earlier = Window.partitionBy(*by_size).orderBy("rank_group").rowsBetween(Window.unboundedPreceding, -1)
    quota = groups.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count").join(
        plan.drop("count"), by_size)
    keys = [*by_size, "rank_group"]
    drawn = keyed.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy("draw", "document.doc_id")))
    chosen = F.col("before") + F.col("nth") <= F.col("extra")
    copies = F.when(F.col("size") == 0, 0).otherwise(F.col("rounds") + chosen.cast("int"))
    return drawn.join(quota, keys).select("document", F.struct(
        "size", "source_size", "target", copies.alias("copies")).alias("mix"))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from every document, beside its source's target."""
    mixed = mix(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("document.doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))
