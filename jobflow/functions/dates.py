"""Days: the processing date of a run and the UTC day of a timestamp."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_date(value: str | dt.date | None = None) -> Column:
    """The given run date as a date literal, or the session's current date.

    Jobs take the date as an argument so that reruns and backfills give the
    same result as the original run.
    """
    if value is None:
        return F.current_date()
    return F.lit(str(value)).cast("date")


def utc_day(ts: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
