"""Exact Jaccard join of word n-grams, organised as a metric-space join.

Jaccard distance is a metric, but documents that share nothing are all equally far apart,
so pivots drawn at random separate nothing. Regions are therefore seeded by n-grams: two
documents within the threshold must share one of their first n-grams, rarest first. Inside
that, documents are laid out in rings by their size, each one ring wide, and boundary
documents are copied into the next ring.

Every region gets a pivot. Documents that link to it are connected and need no comparison
with each other. Regions that stay in many parts are divided again, as long as that helps and
many comparisons are left for each document: each draws a new pivot, links are added, and its
documents are laid out in cells by their distance to the pivot. By the triangle inequality two
documents that link lie in the same cell or in neighbouring ones, so every document is copied
into the next cell. The pivot, compared with all, leaves. That distance is the number of bits
in which two signatures differ, a metric that never shows more differences than two sets have.

The few documents outside the largest part of a region are then compared with the rest.
Links are always confirmed on whole n-gram sets, so the result is exact.

Documents with equal sets are one node. A text with fewer words than an n-gram is one
n-gram by itself; a text without words, or null, links with nothing. Rows that repeat an id
are one document and stay or go together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow import mix, slices, tokenize, windows
from landfall.llm.components import connected, stored
from landfall.llm.filters import collect_bits, contains
from landfall.sources.tables import read_table

#: The most frequent n-grams come last in every document's order; the list has at most so many.
FREQUENT_LIMIT = 1 << 20
FREQUENT_FROM = 24
#: A signature has so many 64-bit words, doubled until it has a bit for each n-gram, so that it tells long texts apart
#: as well as short ones. Folded to this length again, as a sketch, it travels with every region.
SIGNATURE_WORDS = 16
SKETCH = [f"bits_{part}" for part in range(SIGNATURE_WORDS)]
#: A region with more documents than this outside its largest part is divided again.
CROWDED_FROM = 8
#: Up to so many comparisons for each set of n-grams, the last join costs less than dividing regions again.
COMPARISONS_EACH = 32
ID_BITS = 24


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and the row of each."""
    words = tokenize(texts)
    hashes, first = windows(words, width)
    rows = words.row[first]
    begin = words.first()
    for size in range(1, width):
        short = np.flatnonzero(words.per_row == size)
        value = np.full(len(short), size, np.uint64)
        for offset in range(size):
            value = mix(value * np.uint64(3) + words.hashes[begin[short] + offset])
        hashes, rows = np.concatenate([hashes, value]), np.concatenate([rows, short])
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def frequent_shingles(documents: DataFrame, width: int) -> np.ndarray:
    """Hashes of the n-grams in many documents, by rising frequency. Their order saves work and decides nothing."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_sets(part.column("text"), width)[0] for part in slices(batch, "text")]
            hashes, counts = np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True)
            often = counts > 1
            yield pa.RecordBatch.from_arrays([pa.array(hashes[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    totals = documents.select("text").mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = totals.filter(F.col("n") >= FREQUENT_FROM).orderBy(F.desc("n"), "shingle").limit(FREQUENT_LIMIT).toArrow()
    return top["shingle"].to_numpy().view(np.uint64)[::-1].copy()


def profiles(documents: DataFrame, width: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """For each document: size and key of its set, the first n-grams in the common order, and a bit signature."""
    order = np.argsort(frequent)
    listed = documents.sparkSession.sparkContext.broadcast((frequent[order], order))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, rank = listed.value
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, rows = shingle_sets(part.column("text"), width)
                sizes = np.bincount(rows, minlength=part.num_rows)
                begin = np.concatenate([[0], np.cumsum(sizes)])
                places = np.zeros(len(hashes), np.int64)
                if len(known):
                    spot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                    places = np.where(known[spot] == hashes, rank[spot] + 1, 0)
                ordered = hashes[np.lexsort((hashes, places, rows))]
                prefix = np.where(sizes, sizes + (-percent * sizes) // 100 + 1, 0)
                doublings = np.ceil(np.log2(np.maximum(sizes / (SIGNATURE_WORDS * 64), 1))).astype(np.int64)
                lengths = SIGNATURE_WORDS << doublings
                ends = np.concatenate([[0], np.cumsum(lengths)])
                bits = (mix(hashes) & (lengths[rows] * 64 - 1).astype(np.uint64)).astype(np.int64)
                parity = np.bincount(ends[rows] * 64 + bits, minlength=ends[-1] * 64) & 1
                signature = np.packbits(parity.astype(np.uint8)).view(np.int64)
                sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum([hashes, mix(hashes + np.uint64(1))], 1, np.uint64)], 1)
                keys = (sums[:, begin[1:]] - sums[:, begin[:-1]]).view(np.int64)
                taken = np.arange(len(hashes)) - begin[rows] < prefix[rows]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(sizes), pa.array(keys[0]), pa.array(keys[1]),
                     pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()),
                                              pa.array(ordered[taken].view(np.int64))),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(signature))],
                    ["doc_id", "n_shingles", "key_a", "key_b", "prefix", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_shingles bigint, key_a bigint, key_b bigint, prefix array<bigint>, signature array<bigint>")


def regions(sets: DataFrame, percent: int) -> DataFrame:
    """Which sets meet in which region, a shared n-gram and a ring of sizes, and the region's pivot.

    `home` is false for boundary copies. What comes before the first n-gram that two sets share
    is missing from the other one, so its position sets a `limit` to the other's size. Sets
    whose limit lies below all sizes of a region leave it.

    Each region draws its own pivot, so that documents which meet in many regions are compared
    with many pivots and few of them stay apart.
    """

    def ring(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(100.001 / percent)).cast("int")

    seeds = sets.select("id", "n_shingles", F.posexplode("prefix").alias("at", "seed"))
    shared = seeds.groupBy("seed").count().filter("count > 1").select("seed")
    limit = F.floor((100 + percent) * (F.col("n_shingles") - F.col("at")) / percent) - F.col("n_shingles")
    home = F.struct(ring(F.col("n_shingles")).alias("ring"), F.lit(True).alias("home"))
    copy = F.struct((home["ring"] + 1).alias("ring"), F.lit(False).alias("home"))
    placed = seeds.join(shared, "seed").withColumn("limit", limit).select(
        "id", "seed", "n_shingles", "limit", F.explode(F.when(ring(F.col("limit")) > home["ring"], F.array(home, copy)).otherwise(
            F.array(home))).alias("place"))
    placed = stored(placed.select("id", F.xxhash64("seed", "place.ring").alias("region"), "place.home", "n_shingles", "limit"), "placed")
    smallest = placed.groupBy("region").agg(F.min("n_shingles").alias("smallest"))
    usable = placed.join(smallest, "region").filter("limit >= smallest").select("id", "region", "home", "limit")
    busy = usable.groupBy("region").agg(F.count("*").alias("members"), F.max("home").alias("any"),
                                        F.min_by("id", F.xxhash64("id", "region")).alias("pivot")).filter("members > 1 and any")
    return usable.join(busy.select("region", "pivot"), "region")


def folded(signature: Column, part: Column, length: Column) -> Column:
    """Word `part` of a signature shortened to `length` words: XORed parities of n-grams are parities again."""
    return F.aggregate(F.sequence(part, F.size(signature) - 1, length), F.lit(0).cast("long"),
                       lambda word, i: word.bitwiseXOR(F.get(signature, i)))


def plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose sizes and signatures leave the threshold in reach."""
    narrow = sets.select("id", "n_shingles", "signature")
    sides = pairs.distinct()
    for side in ("a", "b"):
        sides = sides.join(narrow.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                         F.col("signature").alias(f"signature_{side}")), side)
    length = F.least(F.size("signature_a"), F.size("signature_b"))
    short = [F.when(F.size(side) == length, F.col(side)).otherwise(
        F.transform(F.sequence(F.lit(0), length - 1), lambda i: folded(F.col(side), i, length)))
        for side in ("signature_a", "signature_b")]
    differing = F.aggregate(F.zip_with(*short, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda s, x: s + x)
    total = F.col("n_a") + F.col("n_b")
    return sides.filter((100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
                        & (differing * (100 + percent) <= (100 - percent) * total)).select("a", "b")


def confirmed(pairs: DataFrame, documents: DataFrame, width: int) -> DataFrame:
    """The size of intersection and union for each pair of ids, from the whole texts."""
    pairs = stored(pairs, "pairs")
    ids = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    place = F.shiftrightunsigned(F.xxhash64("id"), 64 - ID_BITS)
    wanted = documents.sparkSession.sparkContext.broadcast(collect_bits(ids.select(place.alias("place")), "place", ID_BITS))
    kind = documents.schema["doc_id"].dataType.simpleString()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.filter(pa.array(contains(wanted.value, batch.column("place").to_numpy())))
            for part in slices(held, "text"):
                hashes, rows = shingle_sets(part.column("text"), width)
                ends = np.cumsum(np.bincount(rows, minlength=part.num_rows)) * 8
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.Array.from_buffers(pa.binary(), part.num_rows, [
                        None, pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(hashes)])], ["id", "shingles"])

    texts = documents.select(F.col("doc_id").alias("id"), "text").withColumn("place", place)
    sets = texts.mapInArrow(gather, f"id {kind}, shingles binary").dropDuplicates(["id"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, union = [], []
            for left, right in zip(batch.column("left"), batch.column("right")):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                both = np.sort(np.concatenate([x, y]), kind="stable")
                common.append(int(np.count_nonzero(both[1:] == both[:-1])))
                union.append(len(both) - common[-1])
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(union, pa.int64())],
                                             ["a", "b", "common", "union"])

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, f"a {kind}, b {kind}, common bigint, union bigint")


def differing_bits(left: str, right: str) -> Column:
    """In how many bits two sketches differ, given the prefixes of their columns."""
    return sum((F.bit_count(F.col(left + bits).bitwiseXOR(F.col(right + bits))) for bits in SKETCH), F.lit(0))


def in_parts(members: DataFrame, links: DataFrame) -> DataFrame:
    """The members of all regions that `links` leave in several parts.

    `label` names a member's part, `main` the largest part of its region, and `outside` counts
    the members of all others.
    """
    labels = connected(links).withColumnRenamed("node", "id")
    named = members.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    parts = named.groupBy("region", "label").agg(F.count("*").alias("n"), F.max("home").alias("home"))
    split = parts.groupBy("region").agg(F.max_by("label", "n").alias("main"), (F.sum("n") - F.max("n")).alias("outside"),
                                        F.max("home").alias("any")).filter("outside > 0 and any").drop("any")
    return named.join(split, "region")


def divided(crowded: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of a new pivot and a member that may link to it, and the members in cells around their pivots."""
    pivots = crowded.groupBy("region").agg(
        F.min_by(F.struct("id", "label", "n_shingles", *SKETCH), F.xxhash64("id", "region")).alias("pivot"),
        F.max("n_shingles").alias("largest"))
    far = differing_bits("", "pivot.")
    cell_width = F.floor((100 - percent) * 2 * F.col("largest") / (100 + percent)) + 1
    placed = stored(crowded.join(pivots, "region").filter("id != pivot.id").select(
        "region", "id", "limit", "n_shingles", *SKETCH, F.floor(far / cell_width).alias("cell"), F.col("pivot.id").alias("pivot"),
        ((F.col("label") != F.col("pivot.label"))
         & (far * (100 + percent) <= (100 - percent) * (F.col("n_shingles") + F.col("pivot.n_shingles")))).alias("near")), "cells")
    spokes = placed.filter("near").select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b"))
    copies = F.explode(F.array(F.struct("cell", F.lit(True).alias("home")),
                               F.struct((F.col("cell") + 1).alias("cell"), F.lit(False).alias("home")))).alias("place")
    cells = placed.select("*", copies)
    return spokes, cells.select(F.xxhash64("region", "place.cell").alias("region"), "id", "place.home", "limit", "n_shingles", *SKETCH)


def groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id`, the smallest id reachable by links, for every document.

    Two documents link if their sets of `width`-word n-grams have a Jaccard similarity of at
    least `percent` / 100.
    """
    profiled = stored(profiles(documents, width, percent, frequent_shingles(documents, width)), "profiles")
    key = ["n_shingles", "key_a", "key_b"]
    filled = profiled.filter("n_shingles > 0")
    sets = stored(filled.groupBy(*key).agg(F.min("doc_id").alias("id"), F.first("prefix").alias("prefix"),
                                           F.first("signature").alias("signature")), "sets")
    placed = stored(regions(sets, percent), "regions")

    def measure(pairs: DataFrame) -> DataFrame:
        compared = confirmed(plausible(pairs, sets, percent), documents, width)
        return stored(compared.select("a", "b", (100 * F.col("common") >= percent * F.col("union")).alias("linked")), "measured")

    others = placed.filter("id != pivot")
    measured = measure(others.select(F.least("id", "pivot").alias("a"), F.greatest("id", "pivot").alias("b")))
    sketches = sets.select("id", "n_shingles", *[folded(F.col("signature"), F.lit(part), F.lit(SIGNATURE_WORDS)).alias(bits)
                                                 for part, bits in enumerate(SKETCH)])
    members = stored(in_parts(others.select("region", "id", "home", "limit"), measured.filter("linked").select("a", "b")).join(
        sketches, "id"), "members")
    affordable, before = COMPARISONS_EACH * sets.count(), math.inf
    while True:
        crowded = members.filter(F.col("outside") > CROWDED_FROM)
        comparisons = crowded.agg(F.sum("outside")).first()[0] or 0
        if comparisons <= affordable or comparisons > 0.8 * before:
            break
        before = comparisons
        spokes, cells = divided(crowded, percent)
        measured = measured.union(measure(spokes.join(measured, ["a", "b"], "left_anti")))
        rest = members.filter(F.col("outside") <= CROWDED_FROM).select(cells.columns)
        members = stored(in_parts(rest.union(cells), measured.filter("linked").select("a", "b")), "members")

    left, right = members.filter("label != main").alias("x"), members.alias("y")
    open_pairs = left.join(right, (F.col("x.region") == F.col("y.region")) & (F.col("x.label") != F.col("y.label"))
                           & ((F.col("y.label") == F.col("y.main")) | (F.col("x.id") < F.col("y.id")))
                           & (F.col("x.home") | F.col("y.home"))
                           & (F.col("x.n_shingles") <= F.col("y.limit")) & (F.col("y.n_shingles") <= F.col("x.limit"))
                           & (differing_bits("x.", "y.") * (100 + percent)
                              <= (100 - percent) * (F.col("x.n_shingles") + F.col("y.n_shingles"))))
    open_pairs = open_pairs.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
    measured = measured.union(measure(open_pairs.join(measured, ["a", "b"], "left_anti")))
    final = connected(measured.filter("linked").select("a", "b")).withColumnRenamed("node", "id")
    named = stored(sets.join(final, "id", "left").select(*key, F.coalesce("label", "id").alias("component_id")), "groups")
    return profiled.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents with the smallest id of their group, and those without an id."""
    gone = groups(documents, width, percent).filter("doc_id != component_id").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word n-grams, directly or through others."""
    return groups(read_table(spark, folder, "documents"), width=4, percent=85)
