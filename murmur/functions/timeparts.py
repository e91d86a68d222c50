"""UTC calendar buckets computed from epoch arithmetic.

These expressions do not depend on the session time zone: hours, quarter
hours and days are cut on the UTC clock whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def floor_seconds(ts: Column | str, step: int) -> Column:
    """Start of the ``step``-second bucket holding ``ts``, as a TIMESTAMP."""
    secs = F.unix_seconds(_c(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(step)))


def utc_hour(ts: Column | str) -> Column:
    return floor_seconds(ts, 3600)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_c(ts)) / F.lit(86400)).cast("int"))


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` on the UTC clock, fraction dropped."""
    secs = F.unix_seconds(_c(ts))
    day_secs = F.pmod(secs, F.lit(86400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(utc_date(ts), "yyyy-MM-dd"),
        (day_secs / 3600).cast("int"),
        (F.pmod(day_secs, F.lit(3600)) / 60).cast("int"),
        F.pmod(day_secs, F.lit(60)).cast("int"),
    )
