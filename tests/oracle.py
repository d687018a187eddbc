"""Compare a Spark result with the same result stated in SQL and run by DuckDB.

Both sides are reduced to plain Python values: instants to epoch microseconds,
maps to sorted pairs, floats rounded, then compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = (
    "api_responses", "ledger_events", "vendor_leases", "report_files", "report_feeds",
    "run_options", "bronze_objects",
)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            v = dict(zip(v["key"], v["value"]))
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.VariantType):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    out = []
    for row in df.select(*cols).collect():
        vals = []
        for f, v in zip(df.schema.fields, row):
            if isinstance(f.dataType, T.VariantType) and v is not None:
                v = json.dumps(json.loads(v), sort_keys=True)
            vals.append(_norm(v))
        out.append(tuple(vals))
    return out


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return names, rows


def assert_same(df: DataFrame, folder: str, sql: str) -> int:
    """Assert the Spark result equals the SQL result as a multiset of rows; return the row count."""
    names, expected = duckdb_rows(folder, sql)
    assert [n.lower() for n in df.columns] == [n.lower() for n in names], (df.columns, names)
    got = spark_rows(df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
    )
    return len(got)
