"""Strict JSON reading of raw response bodies, and variant helpers.

Bodies are bytes as the vendor sent them. The service reads them with strict
JSON rules: UTF-8, one optional leading byte-order mark, ``NaN`` and
``Infinity`` accepted, the last of duplicate keys kept, and nothing but white
space after the value. Spark's own JSON readers are more lenient in some ways
(trailing junk, single quotes) and stricter in others (byte-order mark,
duplicate keys), so one small vectorised helper settles parseability and emits
canonical JSON text; everything after that runs JVM-side on ``VariantType``.

Number kinds follow the strict reader: an integer literal is ``int``; anything
with a fraction or exponent is ``float``. After canonicalisation Spark types
integers as BIGINT and fractional numbers as DECIMAL or DOUBLE.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_BOM = "\ufeff"


def storable(text: str) -> str:
    """The text with each lone surrogate, which UTF-8 cannot hold, as a replacement character."""
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace") if not text.isascii() else text


def canonical_text(raw: bytes | None) -> str | None:
    """Strict-JSON canonical text of one body, or None when it does not parse or nests too deeply."""
    if raw is None:
        return None
    try:
        text = bytes(raw).decode("utf-8")
    except UnicodeDecodeError:
        return None
    if text.startswith(_BOM):
        text = text[1:]
    try:
        value = json.loads(text)
        return storable(json.dumps(value, ensure_ascii=False, separators=(",", ":"), allow_nan=True))
    except (ValueError, RecursionError):
        return None


@F.pandas_udf(StringType())
def canonical_json(body: pd.Series) -> pd.Series:
    """Arrow-batched strict parse of binary bodies into canonical JSON text."""
    return body.map(canonical_text)


def parse_body(body: Column) -> Column:
    """Variant of a binary body under strict JSON rules; SQL null if unparseable.

    A JSON ``null`` body gives a variant null, which is still "parsed".
    """
    return F.from_json(canonical_json(body), "variant")


def text_kind(text: Column) -> Column:
    """JSON kind of canonical JSON text, read from its first character in O(1)."""
    first = F.substring(text, 1, 1)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(first == "{", F.lit("object"))
        .when(first == "[", F.lit("array"))
        .when(first == '"', F.lit("string"))
        .when(first.isin("t", "f"), F.lit("boolean"))
        .when(first == "n", F.lit("null"))
        .when(text.rlike(r"^-?\d+$"), F.lit("int"))
        .otherwise(F.lit("float"))
    )


def parse_text(text: Column) -> Column:
    """Variant of a JSON text column (request parameters, manifests)."""
    return F.from_json(canonical_json(F.encode(text, "UTF-8")), "variant")


def vget(v: Column, path: str) -> Column:
    """Sub-value at a JSON path as a variant; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


#: JSON kind by the type name of a variant. Numbers with a fraction are written out only below 1e16, so a decimal of
#: 19 digits or more without places is a whole number beyond 64 bits.
KINDS = {"": "missing", "VOID": "null", "OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean",
         "BIGINT": "int", **{f"DECIMAL({digits},0)": "int" for digits in range(19, 39)}}


def kind(v: Column) -> Column:
    """JSON kind of a variant: missing, null, object, array, string, boolean, int or float."""
    names = F.create_map(*[F.lit(text) for pair in KINDS.items() for text in pair])
    type_name = F.coalesce(F.substring_index(F.schema_of_variant(v), "<", 1), F.lit(""))
    return F.coalesce(F.try_element_at(names, type_name), F.lit("float"))


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once, however often ``body`` reads it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def as_array(v: Column) -> Column:
    """The elements of a JSON array as array<variant>; null for anything else."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_object(v: Column) -> Column:
    """A JSON object as map<string, variant>; null for anything else."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(v: Column) -> Column:
    return F.coalesce(kind(v) == "object", F.lit(False))


def as_string(v: Column) -> Column:
    """A JSON string's text; null for every other kind."""
    return F.when(kind(v) == "string", F.try_variant_get(v, "$", "string"))


def as_int(v: Column, bool_as_int: bool = False) -> Column:
    """A JSON integer as bigint; booleans count as 1 and 0 only when asked."""
    k = kind(v)
    value = F.when(k == "int", F.try_variant_get(v, "$", "bigint"))
    if bool_as_int:
        value = value.when(k == "boolean", F.try_variant_get(v, "$", "boolean").cast("bigint"))
    return value


def whole_number(v: Column) -> Column:
    """A JSON integer of any size as double, for comparisons; null for every other kind."""
    return F.when(kind(v) == "int", F.try_variant_get(v, "$", "double"))


def as_bool(v: Column) -> Column:
    """A JSON boolean; null for every other kind (the string 'true' included)."""
    return F.when(kind(v) == "boolean", F.try_variant_get(v, "$", "boolean"))


def as_number(v: Column) -> Column:
    """A JSON number (int or float, not boolean) as double."""
    return F.when(kind(v).isin("int", "float"), F.try_variant_get(v, "$", "double"))
