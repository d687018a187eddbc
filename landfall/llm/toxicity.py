"""Toxicity by a weighted pattern grammar over clauses.

The insults are learned: words, and beginnings of words, that labelled toxic texts hold and
clean ones don't, each with the share of toxic texts among those that hold it. A clause
that holds an insult or a threat is read by small weighted transducers in step: insult,
threat, target, negation and reported speech. Each turns the clause's symbols into weights,
and their product is the strength of a match. So "you are an idiot" weighs more than "he
never called anyone an idiot". A document's score is the chance that one of its matches
is toxic, taken as independent.

Null and empty texts score 0. Without labelled texts only the built-in words count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow import Words, byte_hashes, mix, slices, tokenize
from landfall.llm.languages import LETTERS, held_out
from landfall.llm.sampling import labelled_sample, labelled_texts
from landfall.sources.tables import read_table

INSULTS = "idiot moron stupid scum loser pathetic worthless disgusting".split()
THREATS = "kill hurt destroy beat strangle stab shoot".split()
TARGETS = "you your he she him her they them".split()
NEGATIONS = "not never no isn aren wasn don doesn didn".split()
REPORTING = "said says called quoted wrote reported claimed told".split()

#: Lengths in bytes of the word beginnings that are learned beside whole words.
STEMS = (4, 5, 6)
INSULT, THREAT, TARGET, NEGATION, REPORT, OTHER = range(6)

#: For each transducer: (state, symbol) -> (next state, weight). Pairs not listed keep the state at weight 1.
TRANSDUCERS = {
    "target": {(0, TARGET): (1, 1.0), (1, INSULT): (1, 1.1), (1, THREAT): (1, 1.1)},
    "negation": {(0, NEGATION): (3, 1.0), **{(s, OTHER): (s - 1, 1.0) for s in (1, 2, 3)},
                 **{(s, symbol): (0, 0.75) for s in (1, 2, 3) for symbol in (INSULT, THREAT)}},
    "report": {(0, REPORT): (1, 1.0), (1, INSULT): (1, 0.8), (1, THREAT): (1, 0.8)},
    "threat": {(0, THREAT): (1, 0.0), (1, TARGET): (0, 0.9), (1, THREAT): (1, 0.0)},
}
_BOUNDARY = re.compile(rb"[.!?;:\n]")
#: A feature is learned only if chance puts so many of its texts among the toxic ones this rarely.
SIGNIFICANCE = 0.001

#: How many texts of each label the lexicon is learned from, and how long they may be if there are enough of them.
TEXTS_PER_LABEL = 3000
SAMPLE_CHARACTERS = 6000


@dataclass
class Lexicon:
    """Sorted feature hashes with the strength of each as an insult."""

    keys: np.ndarray
    strengths: np.ndarray

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys))
        places = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[places] == keys, self.strengths[places], 0.0)


def features(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word indexes and feature hashes: whole words, then their beginnings of each length."""
    yield np.arange(len(words.hashes)), words.hashes
    sizes = words.ends - words.starts
    for size in STEMS:
        longer = np.flatnonzero(sizes > size)
        yield longer, mix(words.span_hashes(words.starts[longer], words.starts[longer] + size) + np.uint64(size))


def chance_of_counts(hits: np.ndarray, false: np.ndarray, toxic: int, clean: int) -> np.ndarray:
    """How likely a feature of `hits` toxic and `false` clean texts has so many toxic ones or more by chance.

    This is Fisher's exact test, one-sided, on all `toxic` and `clean` texts.
    """
    logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, toxic + clean + 1)))])

    def ways(count: int, taken: np.ndarray | int) -> np.ndarray:
        return logs[count] - logs[taken] - logs[count - taken]

    held, chance = hits + false, np.zeros(len(hits))
    for fewer in range(int(false.max(initial=0)) + 1):
        some = np.flatnonzero((false >= fewer) & (held - fewer <= toxic))
        chance[some] += np.exp(ways(toxic, held[some] - fewer) + ways(clean, fewer) - ways(toxic + clean, held[some]))
    return chance


def learn(texts: list[str], toxic: list[int]) -> Lexicon:
    """Features that hardly any clean text holds, and more toxic texts than chance explains.

    The bar doesn't rise with the number of toxic texts, so insults of a rare language pass too.
    """
    built_in = np.sort(byte_hashes([word.encode() for word in INSULTS]))
    counts = []
    for label in (1, 0):
        found = []
        for part in slices(pa.record_batch({"text": pa.array([t for t, x in zip(texts, toxic) if x == label], pa.string())}), "text"):
            words = tokenize(part.column("text"), LETTERS)
            for index, keys in features(words):
                order = np.lexsort((keys, words.row[index]))
                keys, row = keys[order], words.row[index][order]
                new = np.ones(len(keys), bool)
                new[1:] = (keys[1:] != keys[:-1]) | (row[1:] != row[:-1])
                found.append(keys[new])
        counts.append(np.unique(np.concatenate(found or [np.zeros(0, np.uint64)]), return_counts=True))
    (keys, hits), (clean_keys, clean_hits) = counts
    false = np.zeros(len(keys), np.int64)
    shared, here, there = np.intersect1d(keys, clean_keys, assume_unique=True, return_indices=True)
    false[here] = clean_hits[there]
    toxic_share, clean_share = hits / max(1, sum(toxic)), false / max(1, len(toxic) - sum(toxic))
    strength = toxic_share / (toxic_share + clean_share) * hits / (hits + 0.5)
    good = np.flatnonzero(clean_share < 0.02 * toxic_share)
    good = good[chance_of_counts(hits[good], false[good], sum(toxic), len(toxic) - sum(toxic)) <= SIGNIFICANCE]
    keys, strength = keys[good], strength[good]
    extra = built_in[~np.isin(built_in, keys)]
    keys, strength = np.concatenate([keys, extra]), np.concatenate([strength, np.full(len(extra), 0.9)])
    order = np.argsort(keys)
    return Lexicon(keys[order], strength[order])


_SYMBOLS = {word.encode(): symbol for symbol, listed in (
    (THREAT, THREATS), (TARGET, TARGETS), (NEGATION, NEGATIONS), (REPORT, REPORTING)) for word in listed}


def clause_strength(symbols: list[tuple[int, float]]) -> float:
    """Run all transducers over a clause of (symbol, strength) and join the strengths of its matches."""
    states = dict.fromkeys(TRANSDUCERS, 0)
    innocent = 1.0
    for symbol, strength in symbols:
        weight, threatened = 1.0, 0.0
        for name, table in TRANSDUCERS.items():
            states[name], step = table.get((states[name], symbol), (states[name], 1.0))
            if name == "threat":
                threatened = step if (symbol == TARGET and step < 1) else 0.0
            else:
                weight *= step
        match = strength * weight if symbol == INSULT else threatened * weight
        innocent *= 1 - min(match, 0.999)
    return 1 - innocent


def _clause(words: Words, at: int) -> tuple[int, int]:
    """First and last word of the clause around a word."""

    def joined(left: int) -> bool:
        return words.row[left] == words.row[left + 1] and not _BOUNDARY.search(
            words.data[words.ends[left] : words.starts[left + 1]].tobytes())

    first = last = at
    while first > 0 and joined(first - 1):
        first -= 1
    while last + 1 < len(words.row) and joined(last):
        last += 1
    return first, last


def score_texts(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    words = tokenize(texts, LETTERS)
    strengths = np.zeros(len(words.hashes))
    for index, keys in features(words):
        strengths[index] = np.maximum(strengths[index], lexicon.lookup(keys))
    threats = np.isin(words.hashes, byte_hashes([word.encode() for word in THREATS]))
    innocent, done = np.ones(len(texts)), -1
    for at in np.flatnonzero((strengths > 0) | threats).tolist():
        if at > done:
            first, done = _clause(words, at)
            innocent[words.row[at]] *= 1 - clause_strength([
                (INSULT, strengths[i]) if strengths[i] else (_SYMBOLS.get(words.word(i).lower(), OTHER), 0.0)
                for i in range(first, done + 1)])
    return 1 - innocent


def score(documents: DataFrame, labelled: DataFrame, texts_per_label: int = TEXTS_PER_LABEL, sample_characters: int = SAMPLE_CHARACTERS) -> DataFrame:
    """`doc_id` and `score` from 0 to 1 for every document.

    `labelled` holds `text` and `toxic`; the lexicon is learned from about `texts_per_label`
    texts for each label, longer ones than `sample_characters` only where shorter ones are too few.
    """
    rows = labelled_sample(labelled, "toxic", texts_per_label, sample_characters).toPandas()
    lexicon = documents.sparkSession.sparkContext.broadcast(learn(rows["text"].tolist(), rows["toxic"].astype(int).tolist()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(score_texts(part.column("text"), lexicon.value))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels of two documents in three."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic").filter(~held_out(3, 1))
    scored = score(documents, labelled_texts(documents, labels, "toxic", TEXTS_PER_LABEL, SAMPLE_CHARACTERS))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
