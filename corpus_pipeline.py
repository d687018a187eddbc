"""From raw documents to a training mix, in five stages.

Every stage reads what the one before it kept, works on all of it and returns documents
again; the result is written to the shared work folder before the next stage begins, so a
lost executor never repeats an earlier stage. The last stage returns the mix: a document
that is taken more than once comes as so many rows, numbered by `copy`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import decontamination, lines, mixing, near_duplicates, quality
from landfall.llm.components import stored
from landfall.llm.expressions import words
from landfall.sources.tables import read_table


def _recounted(documents: DataFrame) -> DataFrame:
    """Bring the length column, if there is one, in line with the changed text."""
    if "n_chars" not in documents.columns:
        return documents
    return documents.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def clean_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove lines that fail a quality rule, and documents that lose too much."""
    return _recounted(quality.clean(documents))


def _first_lines_only(documents: DataFrame, min_documents: int) -> DataFrame:
    """Keep a line that so many documents hold only in the first of them.

    A document that loses lines and is then too short for the quality rules goes as a whole.
    """
    left = lines.drop_repeated(documents, min_documents=min_documents, keep_first=True)
    n_words = F.size(words(F.coalesce("document.text", F.lit(""))))
    enough = (F.col("report.n_dropped") == 0) | (n_words >= quality.QualityRules().min_words)
    return _recounted(left.filter(enough).select("document.*"))


def drop_shared_lines(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep boilerplate, lines that ten or more documents hold, only in the first of them.

    Lines of fewer documents wait until near-duplicates are gone: without them, near copies
    would be reduced to their edited lines and no longer resemble each other.
    """
    return _first_lines_only(documents, min_documents=10)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, and every line that still repeats only once."""
    kept = stored(near_duplicates.keep_one(documents, width=5, percent=80), "distinct-documents")
    return _first_lines_only(kept, min_documents=2)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Remove documents that hold an item of the `benchmark` table."""
    return decontamination.drop_contaminated(documents, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Draw documents until each source comes near its target share of words."""
    mixed = mixing.mix(documents).filter("mix.copies > 0")
    return mixed.select("document.*", F.explode(F.sequence(F.lit(1), F.col("mix.copies"))).alias("copy"))


STAGES = [
    ("quality_rules", clean_lines),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    documents = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name)
    return documents
