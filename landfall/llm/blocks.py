"""Numbers packed small, for rows that travel through a shuffle a block of documents at a time.

A block is a run of documents read by one task. Its rows name whatever the documents share
(words, pairs of tokens) once, and the documents refer to them by number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from landfall.llm.arrow import slices


#: Numbers below this take one byte before compression, larger ones four more.
SHORT = 255
_CODEC = pa.Codec("zstd", compression_level=6)


def packed(numbers: np.ndarray, tail: bytes = b"") -> bytes:
    """Whole numbers from 0 to 2**32 - 1, and bytes after them, compressed; the smaller the numbers, the better."""
    numbers = np.asarray(numbers, np.uint32)
    long = numbers[numbers >= SHORT]
    planes = long.view(np.uint8).reshape(-1, 4).T  # bytes of equal weight stand together
    head = np.array([len(numbers), len(long), len(tail)], "<i8").tobytes()
    return head + _CODEC.compress(np.minimum(numbers, SHORT).astype(np.uint8).tobytes() + planes.tobytes() + tail, asbytes=True)


def unpacked(data: bytes) -> tuple[np.ndarray, bytes]:
    count, long, rest = np.frombuffer(data[:24], "<i8").tolist()
    raw = _CODEC.decompress(data[24:], count + 4 * long + rest, asbytes=True)
    numbers = np.frombuffer(raw, np.uint8, count).astype(np.uint32)
    planes = np.frombuffer(raw, np.uint8, 4 * long, count).reshape(4, long)
    numbers[numbers == SHORT] = np.ascontiguousarray(planes.T).view(np.uint32).ravel()
    return numbers, raw[count + 4 * long :]


def even_slices(batch: pa.RecordBatch, column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose values take about the same size, `limit` bytes at most unless one value is longer.

    Memory that a run needed goes back before the next one is cut.
    """
    size = pc.sum(pc.binary_length(batch.column(column))).as_py() or 0
    for part in slices(batch, column, size // max(1, -(-size // limit)) + 1):
        yield part
        pa.default_memory_pool().release_unused()


def block_numbers() -> Iterator[int]:
    """Numbers that no other task gives its blocks. A repeated task may number other blocks so: store them first."""
    context = TaskContext.get()
    first = (context.partitionId() if context else 0) << 36
    while True:
        yield first
        first += 1


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def as_row(values: pa.Array | np.ndarray | list) -> pa.ListArray:
    """A column of one row that holds all values as a list."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values if isinstance(values, pa.Array) else pa.array(values))
