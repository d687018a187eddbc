"""Masking secret-looking keys in request parameters.

Parameters are a JSON object. Every key whose name contains one of the words
below, in any case, gets the string ``[REDACTED]`` whatever its value was.
Objects are handled the same way at every depth; arrays are left unchanged,
including objects inside them. The walk is recursive, so it runs as a small
vectorised helper on the (short) parameter text.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from landfall.functions.json import storable
from landfall.functions.text import MASK

# Words that mark a parameter key as secret.
SECRET_KEY_WORDS = ("authorization", "token", "key", "password", "secret")


def _is_secret_key(name: str) -> bool:
    lowered = name.lower()
    return any(word in lowered for word in SECRET_KEY_WORDS)


def _mask(value, masked: list):
    if not isinstance(value, dict):
        return value
    out = {}
    for k, v in value.items():
        if _is_secret_key(k):
            if isinstance(v, str):
                masked.append(v)
            out[k] = MASK
        else:
            out[k] = _mask(v, masked)
    return out


def redact_params_text(text: str | None) -> tuple[str | None, list[str]]:
    """(redacted JSON text, masked string values) of one parameter object."""
    masked: list[str] = []
    try:
        value = json.loads(text) if text is not None else None
        if not isinstance(value, dict):
            return None, []
        redacted = json.dumps(_mask(value, masked), ensure_ascii=False, separators=(",", ":"), allow_nan=True)
    except (ValueError, RecursionError):
        return None, []
    return storable(redacted), [storable(found) for found in masked]


_RESULT = StructType([
    StructField("parameters", StringType()),
    StructField("masked", ArrayType(StringType())),
])


@F.pandas_udf(_RESULT)
def redact_params(text: pd.Series) -> pd.DataFrame:
    """Struct of the redacted parameter text and the string values it masked.

    ``parameters`` is null when the text is not a JSON object.
    """
    pairs = [redact_params_text(t) for t in text]
    return pd.DataFrame({"parameters": [p for p, _ in pairs], "masked": [m for _, m in pairs]})
