"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def hour_of(ts: Column | str) -> Column:
    """``ts`` truncated to the hour in UTC, whatever ``spark.sql.session.timeZone`` says."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(c) / F.lit(_HOUR_US)).cast("bigint") * _HOUR_US)


def day_of(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever ``spark.sql.session.timeZone`` says."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_DAY_US)).cast("int"))
