"""License notices in texts, by exact phrases and by a set-similarity join with templates.

The join finds every block of words that holds at least a given share of a template's
distinct words. Words are ordered by how many documents of the whole corpus hold them.
A block that holds enough of a template must hold one of its rarest words (prefix filter),
so only windows around those are counted. A window is as long as the template may be
stretched (length filter), and a rare word's rank bounds what the block can still reach
(positional filter).

Words are runs of letters, digits and non-ASCII characters with A-Z in lower case. Null
and empty texts have no words and no labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.arrow import ALPHANUMERIC, Words, byte_hashes, slices, tokenize
from landfall.sources.tables import read_table

#: Phrases whose words stand consecutively, and the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Typical sentences of license notices, and the label of each.
TEMPLATES = {
    "licensed under the apache license version 2.0 you may not use this file except in compliance with the license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": "gpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "this work is licensed under a creative commons attribution license": "cc-by",
    "all rights reserved": "reserved",
}


def _hashes(words: Sequence[str]) -> np.ndarray:
    return byte_hashes([word.encode() for word in words])


def _template_words(template: str) -> list[str]:
    return list(dict.fromkeys(template.replace(".", " ").split()))


def document_frequencies(documents: DataFrame, vocabulary: Sequence[str]) -> dict[int, int]:
    """For each hash of a word in `vocabulary`, how many documents hold the word."""
    wanted = np.unique(_hashes(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for part in slices(batch, "text"):
                words = tokenize(part.column("text"), ALPHANUMERIC)
                places = np.minimum(np.searchsorted(wanted, words.hashes), len(wanted) - 1)
                held = np.flatnonzero(wanted[places] == words.hashes)
                pairs = np.unique(words.row[held] * len(wanted) + places[held])
                counts += np.bincount(pairs % len(wanted), minlength=len(wanted))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(wanted))), pa.array(counts)], ["word", "documents"])

    rows = documents.select("text").mapInArrow(run, "word bigint, documents bigint").groupBy("word").sum("documents").collect()
    return {int(wanted[row[0]]): row[1] for row in rows}


class TemplateIndex:
    """Templates with their words in corpus order, rarest first."""

    def __init__(self, templates: Mapping[str, str], frequencies: Mapping[int, int], threshold: float):
        self.entries = []
        for template, label in templates.items():
            tokens = sorted(map(int, _hashes(_template_words(template))), key=lambda h: (frequencies.get(h, 0), h))
            needed = math.ceil(threshold * len(tokens) - 1e-9)
            self.entries.append((label, np.array(tokens, np.uint64), needed, math.ceil(len(tokens) / threshold)))

    def match(self, words: Words) -> Iterator[tuple[int, str, float]]:
        """Row, label and best containment of each template that a block of the row holds."""
        for label, tokens, needed, width in self.entries:
            probes = np.flatnonzero(np.isin(words.hashes, tokens[: len(tokens) - needed + 1]))
            best: dict[int, float] = {}
            for at in probes.tolist():
                row = int(words.row[at])
                if best.get(row) == 1.0:
                    continue
                rank = int(np.flatnonzero(tokens == words.hashes[at])[0])
                if len(tokens) - rank < needed:
                    continue
                start = max(0, at - width + 1)
                near = np.arange(start, min(len(words.hashes), at + width))
                near = near[words.row[near] == row]
                held = near[np.isin(words.hashes[near], tokens)]
                if len(held) < needed:
                    continue
                for first in held[held <= at].tolist():
                    block = held[(held >= first) & (held < first + width)]
                    share = len(np.unique(words.hashes[block])) / len(tokens)
                    if share * len(tokens) >= needed:
                        best[row] = max(best.get(row, 0.0), share)
            for row, share in best.items():
                yield row, label, share


def phrase_starts(words: Words, phrase: str) -> np.ndarray:
    """Indexes of the words at which the phrase begins."""
    parts = _hashes(phrase.split())
    found = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(parts) + 1)] == parts[0])
    for offset, part in enumerate(parts):
        found = found[(words.hashes[found + offset] == part) & (words.row[found + offset] == words.row[found])]
    return found


def scan(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document: phrase places, labels of phrases and of all notices, and the best containment."""
    vocabulary = sorted({word for template in TEMPLATES for word in _template_words(template)})
    index = documents.sparkSession.sparkContext.broadcast(
        TemplateIndex(TEMPLATES, document_frequencies(documents, vocabulary), threshold))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = tokenize(part.column("text"), ALPHANUMERIC)
                first = words.first()
                base = [set() for _ in range(part.num_rows)]
                places = []
                for phrase, label in PHRASES.items():
                    starts = phrase_starts(words, phrase)
                    places.append(starts)
                    for row in np.unique(words.row[starts]).tolist():
                        base[row].add(label)
                labels, scores = [set(found) for found in base], [1.0 if found else 0.0 for found in base]
                for row, label, share in index.value.match(words):
                    labels[row].add(label)
                    scores[row] = max(scores[row], share)
                starts = np.sort(np.concatenate(places))
                rows = words.row[starts]
                count = np.bincount(rows, minlength=part.num_rows)
                none = count == 0
                low, high = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                high[rows] = starts - first[rows]
                low[rows[::-1]] = (starts - first[rows])[::-1]
                joined = [pa.array([",".join(sorted(found)) for found in column], pa.string()) for column in (base, labels)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.per_row), pa.array(count), pa.array(low, mask=none),
                     pa.array(high, mask=none), *joined, pa.array(scores, pa.float64())],
                    ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text")).mapInArrow(
        run, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
             "labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return scan(read_table(spark, folder, "documents"))
