"""Layout-independent pseudo-random numbers derived from row keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(salt: str, seed: int, *keys: str | Column) -> Column:
    """Map a key to [0, 1): the first 8 hex digits of MD5('salt:seed:key') / 2^32.

    A composite key is joined with ``:``; a null part counts as empty text.
    The value depends only on the key, so samples and splits built on it do
    not change with partitioning, file layout or row order.
    """
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit("")) for k in keys]
    text = F.concat_ws(":", F.lit(salt), F.lit(str(seed)), *parts)
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)
