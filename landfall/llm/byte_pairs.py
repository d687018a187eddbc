"""Byte-level BPE encoding and decoding, with every distinct word encoded once for the whole corpus.

A tokenizer of this kind encodes each match of its split pattern separately, so equal words
always get equal tokens. Encoding therefore goes by words:

1. Each task cuts its documents into words and numbers the distinct ones of a block; a
   document becomes the sequence of its words' numbers.
2. The distinct words are dealt out by their hash, so that equal words of all blocks meet in
   one task, which encodes each once.
3. Their tokens return to the blocks and take the places of the numbers.

What moves is the distinct words of each block, not their occurrences, so a very frequent word
weighs no more than a rare one. Decoding joins tokens with the table of token bytes, which is
as large as the vocabulary and so goes to every task.

Null and empty texts have no tokens. Long texts are cut into words section by section; a text
and its tokens must fit in a task's memory. Rows that repeat are encoded like any other, an
empty table gives an empty result, and columns besides `doc_id` and `text` are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pandas.util import hash_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from landfall.llm.arrow import binary_values, text_bytes
from landfall.llm.blocks import as_row, block_numbers, even_slices, offsets, packed, unpacked
from landfall.llm.components import stored
from landfall.llm.pretokens import character_kinds, cuts, numbered
from landfall.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
BLOCK_BYTES = 16 << 20
#: A task remembers the tokens of so many words before it starts anew.
REMEMBERED_WORDS = 1 << 18


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file with one base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def by_bucket(words: pa.Array, counts: np.ndarray, buckets: int) -> tuple[np.ndarray, list[bytes]]:
    """A number for each word, and the packed words of each bucket.

    A word's bucket depends on the word alone. The word at place p of bucket b has number p * buckets + b, and
    the most frequent come first, so that most numbers are small.
    """
    bucket = (hash_array(np.array(words.to_pylist(), object), categorize=False) % np.uint64(buckets)).astype(np.int64)
    order = pc.sort_indices(pa.table({"bucket": bucket, "count": counts, "word": words}),
                            [("bucket", "ascending"), ("count", "descending"), ("word", "ascending")]).to_numpy()
    edges = offsets(np.bincount(bucket, minlength=buckets))
    ordered = words.take(pa.array(order))
    sizes = np.asarray(pc.binary_length(ordered))
    numbers = np.empty(len(order), np.int64)
    numbers[order] = (np.arange(len(order)) - edges[bucket[order]]) * buckets + bucket[order]
    return numbers, [packed(sizes[a:b], b"".join(ordered[a:b].to_pylist())) for a, b in zip(edges, edges[1:])]


def word_blocks(documents: DataFrame, buckets: int) -> DataFrame:
    """One row for each block of documents: its ids, its words' numbers in reading order, and its distinct words by bucket."""
    shared = documents.sparkSession.sparkContext.broadcast(character_kinds())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = block_numbers()
        for batch in batches:
            for part in even_slices(batch, "text", BLOCK_BYTES):
                data, bounds = text_bytes(part.column("text"))
                words, codes, starts = numbered(data, bounds, lambda some, begins: cuts(some, begins, shared.value))
                per_text = np.diff(np.searchsorted(starts, bounds))
                numbers, dealt = by_bucket(words, np.bincount(codes, minlength=len(words)), buckets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([next(number)]), as_row(part.column("doc_id")), as_row(per_text), pa.array([packed(numbers[codes])]), as_row(dealt)],
                    ["block", "doc_ids", "n_words", "codes", "words"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, f"block bigint, doc_ids array<{kind}>, n_words array<bigint>, codes binary, words array<binary>")


def encode_words(dealt: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode the packed words of each row (block, bucket, words); a word that comes again is looked up."""
    shared = dealt.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The words are cut already, so the pattern takes each whole.
        encode = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        known: dict[bytes, bytes] = {}
        for batch in batches:
            counts, tokens = [], []
            for row in batch.column("words"):
                sizes, data = unpacked(row.as_py())
                edges, found = offsets(sizes).tolist(), []
                for start, end in zip(edges, edges[1:]):
                    word = data[start:end]
                    ids = known.get(word)
                    if ids is None:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        ids = known[word] = np.array(encode(word.decode()), np.uint32).tobytes()
                    found.append(ids)
                counts.append(packed(np.fromiter(map(len, found), np.uint32, len(found)) // 4))
                tokens.append(packed(np.frombuffer(b"".join(found), np.uint32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("block"), batch.column("bucket"), pa.array(counts, pa.binary()), pa.array(tokens, pa.binary())],
                ["block", "bucket", "counts", "tokens"])

    return dealt.select("block", "bucket", "words").mapInArrow(run, "block bigint, bucket int, counts binary, tokens binary")


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`doc_id` and `tokens` for every document: its ids as little-endian unsigned 32-bit integers on end.

    `ranks` gives the rank of each token's bytes, as `read_ranks` reads them. Special tokens are not
    used; their strings in a text are ordinary text.
    """
    spark = documents.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = documents.schema["doc_id"].dataType
    blocks = stored(word_blocks(documents, buckets), "word-blocks")
    dealt = blocks.select("block", F.posexplode("words").alias("bucket", "words"))
    found = encode_words(dealt.repartitionById(buckets, "bucket"), ranks)

    def assemble(block: pa.Table, words: pa.Table) -> pa.Table:
        words = words.sort_by("bucket")
        each, tokens = ([np.zeros(0, np.uint32), *[unpacked(row.as_py())[0] for row in words[name]]] for name in ("counts", "tokens"))
        counts, first = np.concatenate(each), offsets([len(some) for some in each])[1:]
        vocabulary = pa.LargeListArray.from_arrays(pa.array(offsets(counts)), pa.array(np.concatenate(tokens)))
        numbers, _ = unpacked(block["codes"][0].as_py())
        codes = first[numbers % buckets] + numbers // buckets
        n_words = np.asarray(block["n_words"].combine_chunks().flatten())
        ends = offsets(counts[codes])[offsets(n_words)] * 4
        ids = np.ascontiguousarray(vocabulary.take(pa.array(codes)).flatten().to_numpy(), "<u4")
        texts = pa.Array.from_buffers(pa.large_binary(), len(n_words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
        return pa.table({"doc_id": block["doc_ids"].combine_chunks().flatten(), "tokens": texts.cast(pa.binary())})

    return blocks.drop("words").groupBy("block").cogroup(found.groupBy("block")).applyInArrow(
        assemble, StructType().add("doc_id", kind).add("tokens", "binary"))


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """`doc_id`, `tokens` and `bytes`, the bytes of all tokens on end, for rows as `encode` returns them."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.full(max(shared.value.values(), default=-1) + 1, None, object)
        table[list(shared.value.values())] = list(shared.value)
        table = pa.array(table, pa.large_binary())
        for batch in batches:
            for part in even_slices(batch, "tokens", BLOCK_BYTES // 4):
                ids, ends = binary_values(part.column("tokens"))
                joined = table.take(pa.array(ids.view("<u4")))
                places = np.frombuffer(joined.buffers()[1], np.int64)[ends // 4]
                texts = pa.Array.from_buffers(pa.large_binary(), part.num_rows, [None, pa.py_buffer(places), joined.buffers()[2]])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("tokens"), texts.cast(pa.binary())],
                                                 ["doc_id", "tokens", "bytes"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "tokens").mapInArrow(run, f"doc_id {kind}, tokens binary, bytes binary")


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens each document has, with digests of the tokens and of the text decoded from them."""
    ranks = read_ranks(default_vocabulary())
    decoded = decode(encode(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))
