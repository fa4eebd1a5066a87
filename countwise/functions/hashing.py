"""Deterministic assignment of rows to slots, stable under task retries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_slot(key: Column | str, n_slots: Column | int) -> Column:
    """Slot of ``key``: the first 8 hex digits of the lower-case MD5 of its decimal text, as an unsigned integer, modulo ``n_slots``."""
    c = F.col(key) if isinstance(key, str) else key
    n = F.lit(n_slots) if isinstance(n_slots, int) else n_slots
    head = F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, n.cast("bigint")).cast("int")
