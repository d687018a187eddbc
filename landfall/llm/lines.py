"""Removal of lines that many documents share.

A line's key is the line without white space at its ends and with A-Z in lower case. Two
Bloom filters find the suspects cheaply: each batch notes which key hashes it saw once and
which twice, and adding the notes of all batches gives the filter of keys seen at least
twice. Only lines that pass it are shuffled, counted exactly and, if enough documents hold
them, dropped. With `keep_first`, the first document that holds such a line keeps it.

A null or empty text is one empty line, which has no key and stays. Rows that repeat count
as documents of their own; where their ids are equal too, they share their fate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow import SPACES
from landfall.llm.components import stored
from landfall.llm.filters import collect_bits, contains, positions
from landfall.sources.tables import read_table


def line_keys(text: bytes | None) -> list[bytes]:
    return [line.strip(SPACES) for line in (text or b"").lower().split(b"\n")]


def _distinct_hashes(texts: pa.Array) -> np.ndarray:
    """Hashes of the keys of each text, one of a kind within a text."""
    found: list[int] = []
    for text in texts:
        found.extend(map(xxhash.xxh3_64_intdigest, {key for key in line_keys(text.as_py()) if key}))
    return np.array(found, np.uint64)


def _note_seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places, counts = np.unique(positions(_distinct_hashes(batch.column(0))), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.minimum(counts, 2))], ["place", "times"])


def repeated_lines(documents: DataFrame, min_documents: int, keep_first: bool) -> DataFrame:
    """Numbers of the lines to drop, as `dropped`, for each `doc_id` and text hash that has any."""
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    seen = texts.select("text").mapInArrow(_note_seen, "place bigint, times bigint")
    twice = seen.groupBy("place").agg(F.sum("times").alias("times")).filter("times >= 2")
    shared = spark.sparkContext.broadcast(collect_bits(twice, "place"))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, hashes, keys, first = [], [], [], [], []
            for row, text in enumerate(batch.column(2)):
                held: set[bytes] = set()
                for number, key in enumerate(line_keys(text.as_py())):
                    if key:
                        rows.append(row)
                        numbers.append(number)
                        digest = xxhash.xxh3_128_digest(key)
                        keys.append(digest)
                        hashes.append(xxhash.xxh3_64_intdigest(key))
                        first.append(digest not in held)
                        held.add(digest)
            passed = np.flatnonzero(contains(shared.value, positions(np.array(hashes, np.uint64))))
            owner = pa.array(np.array(rows, np.int64)[passed])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.array(numbers, np.int32)[passed]),
                 pa.array([keys[i] for i in passed], pa.binary()), pa.array(np.array(first, bool)[passed])],
                ["doc_id", "text_hash", "line", "key", "first"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(texts.mapInArrow(
        suspects, f"doc_id {kind}, text_hash bigint, line int, key binary, first boolean"), "line-suspects")
    counted = found.groupBy("key").agg(
        F.count_if("first").alias("documents"), F.min(F.struct("doc_id", "text_hash", "line")).alias("home"))
    common = stored(counted.filter(F.col("documents") >= min_documents), "common-lines")
    drops = found.join(common, "key")
    if keep_first:
        drops = drops.filter(~F.struct("doc_id", "text_hash", "line").eqNullSafe(F.col("home")))
    return drops.groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("dropped"))


def drop_repeated(documents: DataFrame, min_documents: int = 10, keep_first: bool = False) -> DataFrame:
    """Each row as `document`, without the lines that at least `min_documents` documents hold.

    `report` tells how many lines there were and how many are gone.
    """
    drops = repeated_lines(documents, min_documents, keep_first)
    rows = documents.select(F.struct("*").alias("document"))
    text = F.col("document.text")
    kept = rows.join(drops, F.col("document.doc_id").eqNullSafe(drops["doc_id"])
                     & (F.xxhash64(text) == drops["text_hash"]), "left")
    staged = kept.select("document", F.struct(
        F.split(F.coalesce(text, F.lit("")), "\n", -1).alias("lines"), "dropped").alias("cut"))
    lines, dropped = F.col("cut.lines"), F.col("cut.dropped")
    stay = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), dropped)
    left = F.array_join(F.transform(stay, lambda i: F.get(lines, i)), "\n")
    return staged.select(
        F.col("document").withField("text", F.when(dropped.isNull(), text).otherwise(left)).alias("document"),
        F.struct(F.size(lines).cast("long").alias("n_lines"),
                 F.coalesce(F.size(dropped), F.lit(0)).cast("long").alias("n_dropped")).alias("report"))


def deduplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents hold."""
    left = drop_repeated(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("document.doc_id", "report.n_lines", "report.n_dropped",
                       F.sha2(F.coalesce("document.text", F.lit("")), 256).alias("kept_sha256"))
