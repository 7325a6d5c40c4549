"""Hash keys for Data Vault tables.

A single business key hashes as the lower-case hex MD5 of its text.  Several
values hash as the MD5 of their concatenation, each value written as its
length in characters, a colon and its text, and a NULL as ``~``.  The length
prefix keeps ``(1, 23)`` and ``(12, 3)`` apart, and the NULL token keeps a
NULL apart from an empty string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "~"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_key(value: Column | str) -> Column:
    """MD5 of one value's text (UTF-8); NULL stays NULL."""
    return F.md5(_as_column(value).cast("string"))


def encode_part(value: Column | str) -> Column:
    """One value as ``<length>:<text>``, or the NULL token."""
    text = _as_column(value).cast("string")
    return F.when(text.isNull(), F.lit(NULL_TOKEN)).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text))


def md5_values(*values: Column | str) -> Column:
    """MD5 over several values with the length-prefixed encoding."""
    return F.md5(F.concat(*[encode_part(v) for v in values]))
