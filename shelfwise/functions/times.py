"""Time expressions. They assume a UTC session (see ``session.pin_utc``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def in_year(ts: Column, as_of: datetime, years_back: int = 0) -> Column:
    """True when ``ts`` falls in the calendar year of ``as_of`` minus ``years_back``.

    "Year to date" is the whole calendar year: there is no upper bound at as_of.
    """
    return F.year(ts) == F.lit(as_of.year - years_back)


def render_timestamp(ts: Column) -> Column:
    """Export time text: ``yyyy-MM-dd HH:mm:ss``, ``.fraction`` without trailing
    zeros when non-zero, then ``+00``. NULL stays NULL."""
    return F.concat(ts.cast("string"), F.lit("+00"))


_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def ts_lit(moment: datetime) -> Column:
    """An exact timestamp literal for any year.

    ``lit(datetime)`` travels through ``java.sql.Timestamp``, whose calendar
    is Julian before 1582, so a bound such as the year 1000 would move by
    days. Epoch microseconds do not; the optimizer folds this into a constant,
    so it still reaches Parquet filters.
    """
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    delta = moment - _EPOCH
    micros = (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    return F.timestamp_micros(F.lit(micros))
