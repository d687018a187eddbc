"""URL filtering against a sorted array of 64-bit digests.

A rule is a host and the beginning of a path, such as `example.com/de/`; it fits the host
and all its subdomains. Rules are kept as one file: their sorted xxhash64 digests, then
their full strings. The file is put into the shared work folder, Spark hands it to every
executor, and tasks memory-map it. All candidate rules of a batch of URLs are looked up
with one binary search, and each match is confirmed on the full string, so a digest
collision can't decide. The longest fitting rule wins.

A URL that is null or has no `://` has an empty host and path and fits no rule. The rule
list is an argument, so it doesn't grow with the URLs; its length is checked.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from landfall.session import work_dir
from landfall.sources.tables import read_table

MAX_RULES = 5_000_000


class UrlRule(NamedTuple):
    rule: str
    verdict: str


SITE_RULES = (
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
)


class DigestArray:
    """The rule file: count, sorted digests, string offsets, then `verdict<TAB>rule` strings."""

    def __init__(self, path: str):
        whole = np.memmap(path, np.uint8, "r")
        count = int(whole[:8].view(np.uint64)[0])
        self.digests = whole[8 : 8 + 8 * count].view(np.uint64)
        self.offsets = whole[8 + 8 * count : 16 + 16 * count].view(np.uint64)
        self.strings = whole[16 + 16 * count :]

    @staticmethod
    def encode(rules: Sequence[UrlRule]) -> bytes:
        rows = sorted((xxhash.xxh64_intdigest(r.rule), f"{r.verdict}\t{r.rule}".encode()) for r in dict.fromkeys(rules))
        ends = np.cumsum([0, *(len(text) for _, text in rows)], dtype=np.uint64)
        digests = np.array([digest for digest, _ in rows], np.uint64)
        return b"".join([np.uint64(len(rows)).tobytes(), digests.tobytes(), ends.tobytes(), *(text for _, text in rows)])

    def find(self, candidates: list[str]) -> Iterator[tuple[int, str]]:
        """For each candidate that is a rule: its index and the rule's verdict."""
        wanted = np.fromiter((xxhash.xxh64_intdigest(c) for c in candidates), np.uint64, len(candidates))
        places = np.searchsorted(self.digests, wanted)
        hits = np.flatnonzero(places < len(self.digests))
        for index in hits[self.digests[places[hits]] == wanted[hits]]:
            place = int(places[index])
            while place < len(self.digests) and self.digests[place] == wanted[index]:
                start, end = int(self.offsets[place]), int(self.offsets[place + 1])
                verdict, _, rule = self.strings[start:end].tobytes().decode().partition("\t")
                if rule == candidates[index]:
                    yield int(index), verdict
                    break
                place += 1


def split_url(url: str | None) -> tuple[str, str]:
    """Host with A-Z in lower case, and path without query and fragment."""
    _, found, rest = (url or "").partition("://")
    if not found:
        return "", ""
    rest = rest.partition("#")[0].partition("?")[0]
    host, slash, path = rest.partition("/")
    return host.encode().lower().decode(), slash + path


def _ship(spark: SparkSession, content: bytes) -> str:
    """Write a file to the shared work folder and have Spark copy it to every executor."""
    name = f"url-rules-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{work_dir(spark)}/{name}")
    stream = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    for start in range(0, len(content), 1 << 24):
        stream.write(content[start : start + (1 << 24)])
    stream.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge(urls: DataFrame, key: str, url: str, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """`key`, host, path, the longest fitting rule (or null) and the verdict for every row."""
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules exceed the limit of {MAX_RULES}")
    spark = urls.sparkSession
    file = _ship(spark, DigestArray.encode(rules))
    cut = [r.rule.partition("/") for r in rules]
    host_sizes = {len(host) for host, _, _ in cut}
    path_sizes = {len(slash + path) for _, slash, path in cut}

    def candidates(host: str, path: str) -> Iterator[str]:
        for size in host_sizes:
            if size == len(host) or size < len(host) and host[-size - 1] == "." and size:
                for length in path_sizes:
                    if length <= len(path):
                        yield host[len(host) - size :] + path[:length]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(SparkFiles.get(file))
        for batch in batches:
            parts = [split_url(value) for value in batch.column(1).to_pylist()]
            owners, names = [], []
            for row, (host, path) in enumerate(parts):
                for name in candidates(host, path) if host else ():
                    owners.append(row)
                    names.append(name)
            chosen: list[str | None] = [None] * len(parts)
            verdicts = [default] * len(parts)
            for place, verdict in index.find(names):
                row = owners[place]
                if chosen[row] is None or len(names[place]) > len(chosen[row]):
                    chosen[row], verdicts[row] = names[place], verdict
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([h for h, _ in parts], pa.string()), pa.array([p for _, p in parts], pa.string()),
                 pa.array(chosen, pa.string()), pa.array(verdicts, pa.string())], [key, "host", "path", "rule", "verdict"])

    kind = urls.schema[key].dataType.simpleString()
    return urls.select(key, url).mapInArrow(run, f"{key} {kind}, host string, path string, rule string, verdict string")


def judge_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    return judge(read_table(spark, folder, "pages"), "page_id", "url", SITE_RULES)
