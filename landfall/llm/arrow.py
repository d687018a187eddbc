"""Vectorised reading of text columns inside Arrow-batched Spark tasks.

`tokenize` finds every word of a batch of texts and gives each a 64-bit hash without
making a Python string per word. A word is a run of bytes of one class, so the same code
serves white-space words, letter-and-digit words and any other byte class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_class(members: Iterable[int]) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


NOT_SPACE = byte_class(set(range(256)) - set(SPACES))
ALPHANUMERIC = byte_class([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any part of them serves as a hash."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    if fold_case:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


_VALUES = {fold: _byte_values(fold) for fold in (False, True)}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least `size` of each."""
    global _powers, _inverses
    if len(_powers) < size:
        size = max(size, CHUNK_BYTES + 1)
        for name, base in (("_powers", _BASE), ("_inverses", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.multiply.accumulate(table)
    return _powers, _inverses


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts take about `limit` bytes; a longer text stays whole."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    group = np.cumsum(sizes) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


@dataclass
class Words:
    """Words of some texts in reading order; `starts` and `ends` are byte offsets into `data`."""

    data: np.ndarray
    row: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    per_row: np.ndarray
    bounds: np.ndarray
    prefix_sums: np.ndarray

    def word(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]].tobytes()

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of other byte ranges, comparable with those of the words."""
        return mix((self.prefix_sums[ends] - self.prefix_sums[starts]) * _inverses[starts])

    def first(self) -> np.ndarray:
        """For each row, the index of its first word; one more entry closes the last row."""
        return np.concatenate([[0], np.cumsum(self.per_row)])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts on end, and where each begins and ends; nulls count as empty."""
    return binary_values(pc.fill_null(texts.cast(pa.large_string()), ""))


def binary_values(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values on end, and where each begins and ends; there must be no null."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    if values.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(values) + 1, np.int64)
    data = np.frombuffer(values.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def tokenize(texts: pa.Array, members: np.ndarray = NOT_SPACE, fold_case: bool = True, fold_latin: bool = False) -> Words:
    """All words of the texts; with `fold_case`, A-Z hash like a-z, with `fold_latin` also accented Latin-1 capitals."""
    data, bounds = text_bytes(texts)
    if fold_latin:
        capital = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)) + 1
        data = data.copy()
        data[capital] += 0x20
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = members[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[fold_case][data] * powers[: len(data)], out=sums[1:])
    row = np.searchsorted(bounds, starts, side="right") - 1
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    return Words(data, row, starts, ends, hashes, np.bincount(row, minlength=len(texts)), bounds, sums)


def byte_hashes(items: list[bytes]) -> np.ndarray:
    """Hashes of byte strings in lower case, comparable with those of words."""
    data = np.frombuffer(b"".join(items), np.uint8)
    bounds = np.cumsum([0, *map(len, items)])
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[True][data] * powers[: len(data)], out=sums[1:])
    return mix((sums[bounds[1:]] - sums[bounds[:-1]]) * inverses[bounds[:-1]])


def windows(words: Words, width: int, hashes: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of `width` words inside one text, and the index of its first word.

    `hashes` may replace the words' own, for instance to treat some words as alike.
    """
    hashes = words.hashes if hashes is None else hashes
    count = len(hashes) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    powers, inverses = _power_tables(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[: len(hashes)], out=sums[1:])
    first = np.flatnonzero(words.row[:count] == words.row[width - 1 :])
    return mix((sums[first + width] - sums[first]) * inverses[first]), first
