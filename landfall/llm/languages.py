"""Language identification by unigram pieces, summed over all segmentations of each word.

Pieces are the entries of a fixed public vocabulary. For every language a probability is
fitted to each piece, by expectation maximisation on a bounded sample of labelled texts.
A word's probability is the sum over all ways to cut it into pieces, found by a forward
pass; a text's language is the one that makes its words likeliest. Every word of a text
counts, and each distinct word of a batch is scored once, for all languages together.

Words are runs of letters. A text that is null or has no letter gets `und` and score 0, as
does every text if no labelled text was given. Labels that are null teach nothing.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow import Words, byte_class, byte_hashes, slices, tokenize
from landfall.llm.sampling import labelled_sample
from landfall.sources.tables import read_table

LETTERS = byte_class([*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: Longer runs of letters are cut into sections of this many bytes; pieces don't cross them.
SECTION = 48
LONGEST_PIECE = 10
FLOOR = 1e-7


def read_pieces(path: str) -> list[bytes]:
    """The letter pieces of a vocabulary file with one base64 piece and its rank on each line."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]).strip().lower() for line in lines}
    letters = set(np.flatnonzero(LETTERS).tolist())
    return sorted(p for p in pieces | {bytes([b]) for b in letters if not 0x41 <= b <= 0x5A}
                  if 0 < len(p) <= LONGEST_PIECE and letters.issuperset(p))


@dataclass
class PieceModel:
    """Sorted piece hashes and, for each piece and language, its probability; the last row is 'no piece'."""

    hashes: np.ndarray
    chances: np.ndarray
    languages: list[str]

    def __post_init__(self) -> None:
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each piece, or that of 'no piece'."""
        found = np.full(len(hashes), len(self.hashes))
        maybe = np.flatnonzero(self.likely[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
        places = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[places] == hashes[maybe]
        found[maybe[same]] = places[same]
        return found


def _sections(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the sections of all words, and the text each belongs to."""
    parts = -(-(words.ends - words.starts) // SECTION)
    owner = np.repeat(np.arange(len(parts)), parts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    starts = words.starts[owner] + nth * SECTION
    return starts, np.minimum(starts + SECTION, words.ends[owner]), words.row[owner]


def forward(model: PieceModel, words: Words, starts: np.ndarray, lengths: np.ndarray) -> tuple[list, dict]:
    """Summed probabilities of all beginnings of each word, longest word first, and the pieces found.

    `lengths` must fall. Entry j of the first result holds the beginnings of j bytes.
    """
    sums = [np.ones((len(starts), len(model.languages)))]
    pieces = {}
    for end in range(1, int(lengths[0]) + 1 if len(lengths) else 1):
        active = int(np.searchsorted(-lengths, -end, side="right"))
        total = np.zeros((active, len(model.languages)))
        for size in range(1, min(end, LONGEST_PIECE) + 1):
            at = starts[:active] + end
            found = model.find(words.span_hashes(at - size, at))
            held = np.flatnonzero(found < len(model.hashes))
            pieces[end, size] = held, found[held]
            total[held] += sums[end - size][held] * model.chances[found[held]]
        sums.append(total)
    return sums, pieces


def word_scores(model: PieceModel, words: Words, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Log-probability of each word in every language."""
    lengths = ends - starts
    order = np.argsort(-lengths, kind="stable")
    scores = np.empty((len(starts), len(model.languages)))
    block = max(256, (1 << 20) // (SECTION * max(1, len(model.languages))))
    for begin in range(0, len(order), block):
        part = order[begin : begin + block]
        sums, _ = forward(model, words, starts[part], lengths[part])
        final = np.empty((len(part), len(model.languages)))
        for length in np.unique(lengths[part]):
            same = np.flatnonzero(lengths[part] == length)
            final[same] = sums[length][same]
        scores[part] = np.log(np.maximum(final, 1e-300))
    return scores


def fit(pieces: list[bytes], texts: list[str], labels: list[str], rounds: int = 4) -> PieceModel:
    """Piece probabilities of every label from its texts."""
    languages = sorted(set(labels))
    hashes = np.unique(byte_hashes(pieces))
    chances = np.zeros((len(hashes) + 1, len(languages)))
    for column, language in enumerate(languages):
        words = tokenize(pa.array([t for t, label in zip(texts, labels) if label == language], pa.string()), LETTERS)
        starts, ends, _ = _sections(words)
        _, first, counts = np.unique(words.span_hashes(starts, ends), return_index=True, return_counts=True)
        starts, lengths = starts[first], (ends - starts)[first]
        order = np.argsort(-lengths, kind="stable")
        starts, lengths, counts = starts[order], lengths[order], counts[order]
        one = PieceModel(hashes, np.full((len(hashes) + 1, 1), 1 / len(hashes)), [language])
        for _ in range(rounds):
            sums, found = forward(one, words, starts, lengths)
            after = [np.zeros(len(starts)) for _ in range(len(sums) + 1)]
            expected = np.zeros(len(hashes) + 1)
            for end in range(len(sums) - 1, 0, -1):
                done = lengths == end
                after[end][done] = counts[done] / np.maximum(sums[end][done[: len(sums[end])], 0], 1e-300)
                for size in range(1, min(end, LONGEST_PIECE) + 1):
                    held, piece = found[end, size]
                    onward = after[end][held] * one.chances[piece, 0]
                    after[end - size][held] += onward
                    expected += np.bincount(piece, onward * sums[end - size][held, 0], len(expected))
            one.chances = ((expected + FLOOR * expected.sum()) / max(expected.sum(), 1e-300)).reshape(-1, 1)
        chances[:, column] = one.chances[:, 0]
    return PieceModel(hashes, chances, languages)


def identify(documents: DataFrame, labelled: DataFrame, vocabulary: str | None = None, texts_per_language: int = 300,
             sample_characters: int = 6000) -> DataFrame:
    """`doc_id`, `lang_pred` and `score` (the language's share of the likelihood) for every document.

    `labelled` holds `text` and `lang`; the model is fitted on about `texts_per_language` texts
    for each language, longer ones than `sample_characters` only where shorter ones are too few.
    """
    spark = documents.sparkSession
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    rows = labelled_sample(labelled, "lang", texts_per_language, sample_characters).toPandas().sort_values(["lang", "text"])
    model = spark.sparkContext.broadcast(fit(read_pieces(path), rows["text"].tolist(), rows["lang"].tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = model.value
        known, known_scores = np.zeros(0, np.uint64), np.zeros((0, len(learned.languages)))
        for batch in batches:
            for part in slices(batch, "text", 1 << 22):
                words = tokenize(part.column("text"), LETTERS)
                starts, ends, row = _sections(words)
                hashes, first, place = np.unique(words.span_hashes(starts, ends), return_index=True, return_inverse=True)
                new = np.flatnonzero(~np.isin(hashes, known, assume_unique=True))
                fresh = word_scores(learned, words, starts[first[new]], ends[first[new]])
                known, known_scores = np.concatenate([known, hashes[new]]), np.concatenate([known_scores, fresh])
                order = np.argsort(known)
                known, known_scores = known[order], known_scores[order]
                each = known_scores[np.searchsorted(known, hashes)][place]
                total = np.stack([np.bincount(row, column, part.num_rows) for column in each.T], 1) if len(
                    learned.languages) else np.zeros((part.num_rows, 0))
                yield _verdicts(part, total, learned.languages)
                if len(known) > 1 << 19:
                    known, known_scores = known[:0], known_scores[:0]

    kind = documents.schema["doc_id"].dataType.simpleString()
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select("doc_id", "text", lettered.alias("lettered")).mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")


def _verdicts(part: pa.RecordBatch, total: np.ndarray, languages: list[str]) -> pa.RecordBatch:
    lettered = np.asarray(part.column("lettered")) if languages else np.zeros(part.num_rows, bool)
    best = total.argmax(1) if languages else np.zeros(part.num_rows, int)
    score = 1 / np.exp(total - total.max(1, keepdims=True)).sum(1) if languages else np.zeros(part.num_rows)
    names = [languages[i] if known else "und" for i, known in zip(best, lettered)]
    return pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(lettered, score, 0.0))],
                                      ["doc_id", "lang_pred", "score"])


def held_out(modulus: int, remainder: int) -> Column:
    """Marks the documents that no model may learn from, by their id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == remainder


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three documents in four."""
    documents = read_table(spark, folder, "documents")
    labelled = documents.filter(~held_out(4, 2)).select("text", "lang")
    found = identify(documents.select("doc_id", "text"), labelled)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
