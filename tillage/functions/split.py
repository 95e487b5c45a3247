"""Deterministic hash split, independent of row order and partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def holdout_flag(key, seed: int = 123, fraction: float = 0.2) -> Column:
    """True when the row is held out: the first 8 hex digits of
    ``md5('<seed>:<key>')``, read as an integer, are below ``fraction * 2**32``.

    ``key`` is rendered as text first (dates as ``yyyy-mm-dd``, integers in
    decimal), so the split of a row never depends on where it is processed."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(fraction * 2.0 ** 32)
