"""Aligning the tokens of two tokenizers on the same texts.

Tokenizer A is a byte-level BPE, tokenizer B a piece model with byte fallback that puts a
blank before each text; A gets the same blank. So the tokens of both cover the same bytes,
and they can be matched by where they lie:

* Two tokens are linked if their bytes overlap.
* A group is what links hold together. Every token points to the token farthest to the right
  that it overlaps. Following the pointers, doubled in each step, leads every token of a group
  to the same last one, whose place names the group.
* How well known a link is: in how many documents the same two ids are linked. These counts
  are made over the whole corpus, as sums that grow with the distinct pairs of a block of
  documents, not with their links.

Neither tokenizer merges across the words that are cut here, so each distinct word of a block
is encoded once. A text that is null or empty, or that B does not give back byte for byte (it
takes U+2581 for a blank), has no tokens and all its numbers are 0. Long texts are aligned
section by section. Rows that repeat count as documents of their own, an empty table gives an
empty result, and columns besides `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm.arrow import binary_values, slices
from landfall.llm.blocks import as_row, block_numbers, offsets, packed, unpacked
from landfall.llm.components import stored
from landfall.llm.pretokens import character_kinds, cuts, numbered, sections
from landfall.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
BLOCK_BYTES = 1 << 24
#: An id pair is one number: A's id times this, plus B's id.
PAIR = 1 << 32
MEASURES = ("n_a", "n_b", "n_groups", "n_links")


def byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: visible ones for themselves, others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


@dataclass
class TokenTable:
    """For each distinct word: its token ids, on end, and whether their bytes give the word back."""

    counts: np.ndarray
    ids: np.ndarray
    faithful: np.ndarray

    def of(self, words: np.ndarray) -> np.ndarray:
        """The ids of a sequence of words."""
        lists = pa.LargeListArray.from_arrays(pa.array(offsets(self.counts)), pa.array(self.ids))
        return lists.take(pa.array(words)).flatten().to_numpy()


def token_table(words: list[bytes], ids: list[list[int]], token_bytes: list[bytes]) -> TokenTable:
    return TokenTable(np.fromiter(map(len, ids), np.int64, len(ids)), np.array([i for some in ids for i in some], np.int64),
                      np.fromiter((b"".join([token_bytes[i] for i in some]) == word for word, some in zip(words, ids)), bool, len(words)))


class ByteLevel:
    """Tokenizer A, from the text of its JSON file."""

    def __init__(self, description: str) -> None:
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        alphabet = byte_level_alphabet()
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, i in self.tokenizer.get_vocab().items():
            self.token_bytes[i] = bytes(alphabet[c] for c in token) if alphabet.keys() >= set(token) else token.encode()

    def encode(self, words: list[bytes]) -> TokenTable:
        return token_table(words, [self.tokenizer.encode(w.decode(), add_special_tokens=False).ids for w in words], self.token_bytes)


class Pieces:
    """Tokenizer B, from the bytes of its model file."""

    def __init__(self, model: bytes) -> None:
        self.processor = SentencePieceProcessor(model_proto=model)
        names = [self.processor.id_to_piece(i) for i in range(self.processor.vocab_size())]
        self.token_bytes = [bytes([int(name[3:5], 16)]) if self.processor.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(names)]
        self.blank = [self.processor.piece_to_id("▁")]

    def encode(self, words: list[bytes]) -> TokenTable:
        """Each word begins with the blank that the model adds by itself, except to an empty text."""
        ids = self.processor.encode([w[1:].decode() for w in words], num_threads=1)
        return token_table(words, [found or self.blank for found in ids], self.token_bytes)


def blank_cuts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Where runs of blanks begin. No piece of B has a blank after another character."""
    begins = data == 0x20
    begins[1:] &= data[:-1] != 0x20
    begins[text_starts[text_starts < len(data)]] = True
    return np.flatnonzero(begins)


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each token of A, then of B, the index of its group's last token.

    Both lists hold where tokens end; together, each covers the same bytes without a gap.
    """
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    itself = np.arange(len(ends_b)) + len(ends_a)
    target = np.concatenate([over_a + len(ends_a), np.where(ends_a[over_b] > ends_b, over_b, itself)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target
        target = farther


@dataclass
class Aligned:
    """What some texts yield: counts, a digest of the groups, and each text's distinct id pairs with their links."""

    measures: dict[str, np.ndarray]
    digests: list[str]
    text: np.ndarray
    pair: np.ndarray
    links: np.ndarray


def counted(text: np.ndarray, pair: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum the links of equal pairs within each text."""
    order = np.lexsort((pair, text))
    text, pair = text[order], pair[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (pair[1:] != pair[:-1])
    first = np.flatnonzero(new)
    return text[first], pair[first], np.add.reduceat(links[order], first) if len(first) else links[:0]


class Aligner:
    def __init__(self, a: ByteLevel, b: Pieces, kinds: np.ndarray) -> None:
        self.a, self.b, self.kinds = a, b, kinds
        sizes = [np.array([len(token) for token in side.token_bytes]) for side in (a, b)]
        self.sizes_a, self.sizes_b = sizes
        #: Written ids: A's before another of A, A's before B, B's before another of B, B's at a group's end.
        self.written = pa.array([f"{i}{mark}".encode() for side, marks in ((a, ",|"), (b, ",;")) for mark in marks
                                 for i in range(len(side.token_bytes))], pa.large_binary())

    def align(self, texts: pa.Array) -> Aligned:
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        blank = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
        data, bounds = binary_values(pc.binary_join_element_wise(blank, texts, pa.scalar("", pa.large_string())))
        words_a, codes_a, starts_a = numbered(data, bounds, lambda some, begins: cuts(some, begins, self.kinds))
        words_b, codes_b, starts_b = numbered(data, bounds, blank_cuts)
        table_a, table_b = self.a.encode(words_a.to_pylist()), self.b.encode(words_b.to_pylist())

        good = np.ones(len(texts), bool)
        for table, codes, starts in ((table_a, codes_a, starts_a), (table_b, codes_b, starts_b)):
            good[np.searchsorted(bounds, starts[~table.faithful[codes]], side="right") - 1] = False
        measures = {name: np.zeros(len(texts), np.int64) for name in MEASURES}
        digests = {int(i): sha256() for i in np.flatnonzero(good & (np.diff(bounds) > 0))}
        found = [(np.zeros(0, np.int64),) * 3]
        for begin, end in sections(data, bounds):
            sides = []
            for table, codes, starts, sizes in ((table_a, codes_a, starts_a, self.sizes_a), (table_b, codes_b, starts_b, self.sizes_b)):
                some = slice(*np.searchsorted(starts, [begin, end]))
                text = np.searchsorted(bounds, starts[some], side="right") - 1
                held = good[text]
                used = codes[some][held]
                ids = table.of(used)
                sides += [ids, np.cumsum(sizes[ids]), np.repeat(text[held], table.counts[used])]
            if len(sides[0]):
                found.append(self._section(*sides, begin, bounds, measures, digests))
        text, pair, links = counted(*map(np.concatenate, zip(*found)))
        return Aligned(measures, [digests[i].hexdigest() if i in digests else "" for i in range(len(texts))], text, pair, links)

    def _section(self, ids_a: np.ndarray, ends_a: np.ndarray, text_a: np.ndarray, ids_b: np.ndarray, ends_b: np.ndarray, text_b: np.ndarray,
                 begin: int, bounds: np.ndarray, measures: dict[str, np.ndarray], digests: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align whole words of some texts; add to their counts and digests, and return their id pairs."""
        n_texts = len(bounds) - 1
        last = group_ends(ends_a, ends_b)
        is_last = np.zeros(len(last), bool)
        is_last[last] = True
        group = (np.cumsum(is_last) - 1)[last]
        group_a, group_b = group[: len(ids_a)], group[len(ids_a) :]

        pieces = np.union1d(ends_a, ends_b)
        over_a, over_b = np.searchsorted(ends_a, pieces), np.searchsorted(ends_b, pieces)
        text = text_a[over_a]
        for name, of in zip(MEASURES, (text_a, text_b, text_b[is_last[len(ids_a) :]], text)):
            measures[name] += np.bincount(of, minlength=n_texts)

        ends_group_a = np.append(group_a[1:] != group_a[:-1], True)
        ends_group_b = np.append(group_b[1:] != group_b[:-1], True)
        n_groups = int(group[-1]) + 1
        in_a, in_b = offsets(np.bincount(group_a, minlength=n_groups)), offsets(np.bincount(group_b, minlength=n_groups))
        marked = np.empty(len(last), np.int64)
        place_a, place_b = np.arange(len(ids_a)) + in_b[group_a], np.arange(len(ids_b)) + in_a[group_b + 1]
        marked[place_a] = ids_a + ends_group_a * len(self.sizes_a)
        marked[place_b] = ids_b + 2 * len(self.sizes_a) + ends_group_b * len(self.sizes_b)
        written = self.written.take(pa.array(marked))
        edges, line = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2])
        of = np.empty(len(last), np.int64)
        of[place_a], of[place_b] = text_a, text_b
        firsts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        for start, end in zip(firsts.tolist(), np.append(firsts[1:], len(of)).tolist()):
            index = int(of[start])
            if bounds[index] < begin:  # goes on from the section before
                digests[index].update(b";")
            digests[index].update(line[edges[start] : edges[end] - 1])
        return counted(text, ids_a[over_a] * PAIR + ids_b[over_b], np.ones(len(text), np.int64))


def aligned_blocks(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """One row for each block of documents: their measures, and the id pairs linked in them with the documents that hold each."""
    shared = documents.sparkSession.sparkContext.broadcast((byte_level, pieces, character_kinds()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_level, pieces, kinds = shared.value
        aligner, number = Aligner(ByteLevel(byte_level), Pieces(pieces), kinds), block_numbers()
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                result = aligner.align(part.column("text"))
                pairs, codes, holders = np.unique(result.pair, return_inverse=True, return_counts=True)
                lists = [part.column("doc_id"), *result.measures.values(), result.digests, np.bincount(result.text, minlength=part.num_rows), pairs, holders]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(number)]), *map(as_row, lists), pa.array([packed(codes)]), pa.array([packed(result.links)])],
                    ["block", "doc_ids", *MEASURES, "digests", "n_pairs", "pairs", "holders", "codes", "links"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    measures = ", ".join(f"{name} array<bigint>" for name in MEASURES)
    return documents.select("doc_id", "text").mapInArrow(
        run, f"block bigint, doc_ids array<{kind}>, {measures}, digests array<string>, n_pairs array<bigint>, "
             "pairs array<bigint>, holders array<bigint>, codes binary, links binary")


def align(documents: DataFrame, byte_level: str, pieces: bytes) -> DataFrame:
    """For each document, how its tokens of both tokenizers match.

    `byte_level` is the text of tokenizer A's JSON file, `pieces` the content of tokenizer B's model file.
    `n_best` counts the links whose id pair is the most widespread one of its A id, `count_sum` adds up
    in how many documents each link's pair occurs, and `groups_sha256` is the digest of all groups
    written as `a1,a2|b1;a3|b2,b3`, or empty for a text without tokens.
    """
    blocks = stored(aligned_blocks(documents, byte_level, pieces), "aligned-blocks")
    held = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "pair")).select(
        "block", "place", F.col("pair.pairs").alias("pair"), F.col("pair.holders").alias("holders"))
    totals = stored(held.groupBy("pair").agg(F.sum("holders").alias("documents")), "pair-counts")
    token = F.shiftright("pair", 32).alias("token")
    best = totals.groupBy(token).agg(F.max("documents").alias("most"))
    rated = totals.withColumn("token", token).join(best, "token").select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))
    found = held.join(rated, "pair").select(F.col("block").alias("home"), "place", "documents", "is_best")
    columns = ["doc_id", *MEASURES, "n_best", "count_sum", "groups_sha256"]

    def assemble(block: pa.Table, pairs: pa.Table) -> pa.Table:
        known, is_best = np.zeros((2, pairs.num_rows), np.int64)
        place = pairs["place"].to_numpy()
        known[place], is_best[place] = pairs["documents"].to_numpy(), pairs["is_best"].to_numpy()
        codes, links = (unpacked(block[name][0].as_py())[0].astype(np.int64) for name in ("codes", "links"))
        flat = {name: block[name].combine_chunks().flatten() for name in ("doc_ids", *MEASURES, "digests", "n_pairs")}
        edges = offsets(flat["n_pairs"].to_numpy())
        sums = [np.diff(offsets(links * worth[codes])[edges]) for worth in (is_best, known)]
        return pa.table([flat["doc_ids"], *[flat[name] for name in MEASURES], *sums, flat["digests"]], columns)

    kind = documents.schema["doc_id"].dataType
    result = StructType().add("doc_id", kind)
    for name in columns[1:-1]:
        result = result.add(name, "long")
    return blocks.drop("pairs", "holders").groupBy("block").cogroup(found.groupBy("home")).applyInArrow(assemble, result.add("groups_sha256", "string"))


def align_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in every document."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(tokenizers, BYTE_LEVEL), encoding="utf-8") as a, open(os.path.join(tokenizers, PIECES), "rb") as b:
        return align(read_table(spark, folder, "documents"), a.read(), b.read())
