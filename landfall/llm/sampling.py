"""Bounded samples of labelled texts, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import stored

#: More labels than this can't be fitted on the driver.
MAX_LABELS = 4096


def _drawn(usable: DataFrame, label: str, per_label: int, characters: int) -> DataFrame:
    """Draw rows of (label, hash, length), and add how many characters of each text to `take`.

    Texts of more than `characters` are drawn only for labels that shorter ones do not fill.
    They share room for `per_label` texts of `characters`, and only what exceeds their share is
    cut off. The draw depends on the texts alone, so copies count once and reruns agree.
    """
    is_long = F.col("length") > characters
    different = usable.select(label, is_long.alias("long"), "hash").distinct()
    counts = different.groupBy(label).agg(F.count_if(~F.col("long")), F.count_if("long")).limit(MAX_LABELS + 1).collect()
    if len(counts) > MAX_LABELS:
        raise ValueError(f"more than {MAX_LABELS} different labels")
    if not counts:
        return usable.withColumn("take", F.lit(0))
    short_rates, long_rates, long_sizes = [], [], []
    for name, short, long in counts:
        wanted = min(max(per_label - short, 0), long)
        short_rates += [F.lit(name), F.lit(per_label / max(short, 1))]
        long_rates += [F.lit(name), F.lit(wanted / max(long, 1))]
        long_sizes += [F.lit(name), F.lit(per_label * characters // max(wanted, 1))]
    rate = F.when(is_long, F.element_at(F.create_map(*long_rates), F.col(label))).otherwise(
        F.element_at(F.create_map(*short_rates), F.col(label)))
    chance = F.pmod("hash", F.lit(1 << 30)) / F.lit(float(1 << 30))
    size = F.element_at(F.create_map(*long_sizes), F.col(label)).cast("int")
    return usable.filter(chance < rate).withColumn("take", F.when(is_long, size).otherwise(F.col("length")))


def labelled_sample(labelled: DataFrame, label: str, per_label: int, characters: int) -> DataFrame:
    """About `per_label` different texts (`text`, `label`) for each value of `label`, nulls left out."""
    usable = labelled.filter(F.col(label).isNotNull() & (F.length("text") > 0)).select(
        "text", label, F.xxhash64("text").alias("hash"), F.length("text").alias("length"))
    drawn = _drawn(usable, label, per_label, characters)
    return drawn.select(F.col("text").substr(F.lit(1), F.col("take")).alias("text"), label).distinct()


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_label: int, characters: int) -> DataFrame:
    """The same sample where texts and labels are separate tables that share `doc_id`.

    Only ids, hashes and lengths meet the labels; then the few texts drawn are fetched.
    """
    facts = documents.filter(F.length("text") > 0).select("doc_id", F.xxhash64("text").alias("hash"), F.length("text").alias("length"))
    usable = facts.join(labels.filter(F.col(label).isNotNull()).select("doc_id", label), "doc_id")
    drawn = _drawn(usable, label, per_label, characters).groupBy(label, "hash").agg(F.min("doc_id").alias("doc_id"), F.first("take").alias("take"))
    found = documents.select("doc_id", "text").join(stored(drawn, "drawn-labels"), "doc_id")
    return stored(found.select(F.col("text").substr(F.lit(1), F.col("take")).alias("text"), label), "labelled-texts")
