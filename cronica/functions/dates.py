"""Date expressions for publication dates written in several layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MONTH_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

MICROS_PER_DAY = 86_400_000_000


def parse_publication_date(col: Column) -> Column:
    """The date of ``dd/MM/yyyy``, ``d/M/yyyy`` or an ISO text starting ``yyyy-MM-dd``.

    Impossible dates (31/02) and any other text give NULL; nothing throws under ANSI mode.
    An ISO timestamp is read from its first ten characters, so its offset never moves the day.
    """
    slashed = F.when(col.rlike(DAY_MONTH_YEAR), F.try_to_date(col, "d/M/yyyy"))
    iso = F.when(col.rlike(ISO_PREFIX), F.try_to_date(F.substring(col, 1, 10), "yyyy-MM-dd"))
    return F.coalesce(slashed, iso)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
