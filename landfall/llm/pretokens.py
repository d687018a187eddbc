"""Cutting texts into the words that a byte-level tokenizer encodes one by one.

The tokenizers meant here never merge bytes across the matches of one split pattern, so each
match can be encoded by itself, once for all its occurrences. `cuts` finds the matches of
whole batches without a regular expression: it looks at the kind of every character and
applies what the pattern says about runs of letters, digits, signs and white space.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
SIGN, LETTER, DIGIT, SPACE = range(4)
SECTION_BYTES = 1 << 18


@cache
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizer library itself sees it."""
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.full(0x110000, SIGN, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (DIGIT, r"\p{N}"), (SPACE, r"\s")):
        matcher = tiktoken.Encoding(pattern, pat_str=pattern + "+", mergeable_ranks={bytes([b]): b for b in range(256)}, special_tokens={})
        kinds[code_points(np.frombuffer(bytes(matcher.encode_ordinary(everything)), np.uint8))] = kind
    return kinds


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)


def _safe_end(data: np.ndarray, start: int, end: int) -> int | None:
    """The last place between two offsets where a blank follows a visible character: no word crosses it."""
    for at in (np.flatnonzero(data[start + 1 : end] == 0x20) + start + 1)[::-1].tolist():
        before = data[max(start, at - 4) : at].tobytes().decode(errors="ignore")
        if before and not before[-1].isspace():
            return at
    return None


def sections(data: np.ndarray, bounds: np.ndarray, limit: int = SECTION_BYTES) -> Iterator[tuple[int, int]]:
    """Byte ranges of about `limit`, cut between texts or words, so that long texts need no more memory than short ones.

    Only a word of more than `limit` bytes makes a longer range.
    """
    start = 0
    while start < len(data):
        reach = start + limit
        if reach >= len(data):
            end = len(data)
        else:
            text_end = int(bounds[np.searchsorted(bounds, reach, side="right") - 1])
            end = text_end if text_end > start else _safe_end(data, start, reach)
            while end is None:
                ahead = min(reach + limit, len(data))
                next_text = int(bounds[np.searchsorted(bounds, reach, side="right")])
                end = _safe_end(data, reach - 1, min(ahead, next_text)) or (next_text if next_text <= ahead else None)
                reach = ahead
        yield start, end
        start = end


def cuts(data: np.ndarray, text_starts: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte offsets where the words of some texts begin; the first is 0 unless there is no byte."""
    if not len(data):
        return np.zeros(0, np.int64)
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    points = code_points(data)
    kind = kinds[points]
    opens = np.zeros(len(points) + 4, bool)
    opens[np.searchsorted(lead, text_starts[text_starts < len(data)])] = True
    opens[0] = opens[len(points)] = True
    begins = opens.copy()
    begins[1 : len(points)] |= kind[1:] != kind[:-1]
    after_space = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~opens[1 : len(points)]) + 1
    begins[after_space - 1] = True
    begins[after_space[points[after_space - 1] == 0x20]] = False
    quotes = np.flatnonzero(begins[: len(points)] & (points == ord("'")))
    padded = np.concatenate([points[:], np.zeros(4, np.uint32)])
    for ending in CONTRACTIONS:
        held = quotes
        for offset, letter in enumerate(ending, 1):
            held = held[(padded[held + offset] == ord(letter)) & ~opens[held + offset]]
        begins[held + 1] = False
        begins[held + len(ending) + 1] = True
    return lead[np.flatnonzero(begins[: len(points)])]


def as_words(data: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """The bytes between successive offsets, without copying them."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def numbered(data: np.ndarray, bounds: np.ndarray, cut: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, and for every word in reading order its number among them and where it begins.

    `bounds` are the texts' edges in `data`; `cut` gets some bytes and where texts begin in them, and says where words begin.
    """
    parts, starts = [], [np.zeros(0, np.int64)]
    for begin, end in sections(data, bounds):
        inside = bounds[np.searchsorted(bounds, begin) : np.searchsorted(bounds, end)]
        found = cut(data[begin:end], inside - begin)
        parts.append(as_words(data[begin:end], found).dictionary_encode())
        starts.append(found + begin)
    if not parts:
        return pa.array([], pa.binary()), np.zeros(0, np.int32), starts[0]
    merged = pa.chunked_array(parts).unify_dictionaries()
    return merged.chunk(0).dictionary, np.concatenate([np.asarray(part.indices) for part in merged.chunks]), np.concatenate(starts)
