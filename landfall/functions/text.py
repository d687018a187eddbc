"""String jobs: percent-encoding for raw-tree paths and secret redaction.

Redaction rules (the same everywhere text is stored or logged):

* literal secrets given by the caller are replaced first, everywhere;
* a labelled value is masked: one of the labels below, in any case and also
  inside a longer word, then optional white space, ``:`` or ``=``, optional
  white space and a run of characters other than white space, ``,`` and ``;``.
  Label and separator stay; only that first run becomes ``[REDACTED]``, so
  ``Authorization: Bearer abc`` keeps ``abc``;
* the result is cut to 1,000 characters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MASK = "[REDACTED]"
MAX_TEXT = 1000

# Labels whose following value is masked in free text.
SECRET_LABELS = (
    "authorization", "x-api-key", "apikey", "api_key", "api-key",
    "privatekey", "private_key", "private-key", "password", "secret",
)
# Case-insensitive, Unicode white space; group 1 label, group 2 separator, group 3 value.
LABELLED_VALUE = r"(?iU)(" + "|".join(l.replace("-", r"\-") for l in SECRET_LABELS) + r")(\s*[:=]\s*)([^\s,;]+)"
# A bearer credential: the run of non-blank characters after 'Bearer '.
BEARER_VALUE = r"(?iU)bearer ([^\s]+)"


def percent_encode(col: Column) -> Column:
    """Encode every character except ASCII letters, digits, '-', '_', '.', '~' as %XX of UTF-8.

    Spark's ``url_encode`` is form encoding (space as '+', '*' kept, '~'
    encoded); three replacements turn it into strict percent-encoding.
    """
    encoded = F.url_encode(col)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes as UTF-8; a '+' stays a plus. Malformed escapes give null."""
    return F.try_url_decode(F.replace(col, F.lit("+"), F.lit("%2B")))


def redact_text(col: Column, secrets: Sequence[str] = ()) -> Column:
    """Apply the redaction rules to a text column."""
    out = col
    for secret in secrets:
        if secret:
            out = F.replace(out, F.lit(secret), F.lit(MASK))
    out = F.regexp_replace(out, LABELLED_VALUE, "$1$2" + MASK.replace("[", r"\[").replace("]", r"\]"))
    return F.substring(out, 1, MAX_TEXT)


def labelled_values(col: Column) -> Column:
    """Every value the label rule masks, left to right, as array<string>."""
    return F.regexp_extract_all(col, F.lit(LABELLED_VALUE), F.lit(3))


def bearer_values(col: Column) -> Column:
    """Every run of non-blank characters right after 'Bearer ' (any case)."""
    return F.regexp_extract_all(col, F.lit(BEARER_VALUE), F.lit(1))


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")
