"""Reading daily CSV reports whose headers, line endings and quoting vary from file to file.

A report is one small file a day, held in one row. Its bytes are cut into records at line breaks
outside quotes and the wanted fields are taken by their header's name, in Arrow batches; every
value is then typed by Spark.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

#: Why a file gives no rows.
NOT_UTF8, OPEN_QUOTE, NO_COLUMN = "not_utf8", "open_quote", "missing_column"


def read_report(payload: bytes, names: Mapping[str, Sequence[str]], optional: Sequence[str]) -> tuple[str | None, list[list[str | None]]]:
    """(reason, records): the fields named in ``names`` of each record, or why the file can't be read.

    ``names`` lists the headers that a field may have, in lower case; the first matching column counts. Empty
    lines are no records; fields that are empty or missing are None.
    """
    try:
        text = payload.decode("utf-8-sig")
    except UnicodeDecodeError:
        return NOT_UTF8, []
    if text.count('"') % 2:
        return OPEN_QUOTE, []
    csv.field_size_limit(sys.maxsize)
    records = [record for record in csv.reader(io.StringIO(text, newline="")) if record]
    header = [name.strip().lower() for name in records[0]] if records else []
    places = {field: next((i for i, name in enumerate(header) if name in known), None) for field, known in names.items()}
    if any(place is None and field not in optional for field, place in places.items()):
        return NO_COLUMN, []
    return None, [[record[at] or None if at is not None and at < len(record) else None for at in places.values()] for record in records[1:]]


def report_records(files: DataFrame, names: Mapping[str, Sequence[str]], optional: Sequence[str] = ()) -> DataFrame:
    """download_id, vendor, reason, record_no and the named fields as text.

    A file that can't be read gives one row with the reason and no record number; a file without records gives none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                reason, records = read_report(batch.column("raw_payload")[row].as_py(), names, optional)
                records = records if reason is None else [[None] * len(names)]
                count = len(records)
                numbers = pa.array(range(1, count + 1) if reason is None else [None], pa.int64())
                fields = [pa.array([record[i] for record in records], pa.string()) for i in range(len(names))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column(key)[row].as_py()] * count, kind) for key, kind in (("download_id", pa.int64()), ("vendor", pa.string()))]
                    + [pa.array([reason] * count, pa.string()), numbers, *fields], ["download_id", "vendor", "reason", "record_no", *names])

    columns = ", ".join(f"{name} string" for name in names)
    return files.select("download_id", "vendor", "raw_payload").mapInArrow(
        run, f"download_id bigint, vendor string, reason string, record_no bigint, {columns}")
