"""Column functions on small rows built here, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F

from landfall.functions.iso import is_iso_datetime, iso_to_instant
from landfall.functions.text import percent_decode, percent_encode, redact_text


def test_redact_text(spark):
    # Made-up error texts and credentials for the test; none is real.
    rows = [
        ("token abc123 failed; password = hunter22, retry",),
        ("Authorization: Bearer zzz top",),
        ("client_SECRET=s3cr3t;next",),
        (None,),
        ("x" * 1200,),
    ]
    df = spark.createDataFrame(rows, "t string")
    out = [r.r for r in df.select(redact_text(F.col("t"), ["abc123", ""]).alias("r")).collect()]
    assert out[0] == "token [REDACTED] failed; password = [REDACTED], retry"
    assert out[1] == "Authorization: [REDACTED] zzz top"
    assert out[2] == "client_SECRET=[REDACTED];next"
    assert out[3] is None
    assert len(out[4]) == 1000


def test_percent_encoding_round_trip(spark):
    values = ["a b/c", "Dữ Liệu~*+%", "", "plain-id_1.0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(percent_encode(F.col("v")).alias("e")).select(
        "e", percent_decode(F.col("e")).alias("d")).collect()
    assert [r.d for r in rows] == values
    assert rows[0].e == "a%20b%2Fc"
    assert all("+" not in r.e and "*" not in r.e for r in rows)


def test_iso_datetimes(spark):
    cases = {
        "2026-08-24": True, "20260824": True, "2026-08-24T04:00:00Z": True, "2026-08-24 04:00:00.123456+07:00": True,
        "2026-W35-1": True, "2026-02-30": False, "2026": False, "2026-8-1": False, "24:00": False,
        "2026-08-24T25:00": False, "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.ok for r in df.select("t", is_iso_datetime(F.col("t")).alias("ok")).collect()}
    assert got == cases
    zoned = spark.createDataFrame([("2026-08-24T04:00:00+07:00",), ("2026-08-24T04:00:00",)], "t string")
    inst = [r.i for r in zoned.select(iso_to_instant(F.col("t"), require_zone=True).alias("i")).collect()]
    assert inst[1] is None and inst[0].hour == 21
