"""Stable 64-bit surrogate keys.

A key is the first eight bytes of the MD5 digest of the key columns' text, read as an
unsigned little-endian integer. Columns are cast to text, NULL becomes '', and several
columns are joined with '|'. NULL and '' hash alike, and the delimiter is not escaped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.schemas import KEY_TYPE

KEY_DELIMITER = "|"


def _as_text(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def surrogate_key(*cols: str | Column) -> Column:
    """Surrogate key of one or more columns, as ``decimal(20,0)``."""
    if not cols:
        raise ValueError("surrogate_key needs at least one column")
    text = _as_text(cols[0]) if len(cols) == 1 else F.concat_ws(KEY_DELIMITER, *[_as_text(c) for c in cols])
    digest = F.md5(text)
    # Bytes 0..7 are hex pairs 1..8; little-endian puts byte 7 first.
    little_endian = F.concat(*[F.substring(digest, 2 * i + 1, 2) for i in range(7, -1, -1)])
    return F.conv(little_endian, 16, 10).cast(KEY_TYPE)
