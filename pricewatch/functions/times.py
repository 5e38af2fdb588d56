"""Capture times: parsing extractor text and cutting to the whole second."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from pricewatch.functions.ordering import micros

# 'YYYY-MM-DD HH:MM:SS' or 'YYYY-MM-DDTHH:MM:SS', optionally with fractions.
CAPTURE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_capture_time(text: Column | str) -> Column:
    """Zone-free timestamp from capture-time text, fractions cut off.

    Other forms, NULL and impossible dates give NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    whole_seconds = F.regexp_replace(F.substring(col, 1, 19), "T", " ")
    return F.when(col.rlike(CAPTURE_TIME_PATTERN), whole_seconds.try_cast("timestamp_ntz"))


def whole_second(ts: Column | str) -> Column:
    """Cut (never round) a zone-free timestamp to the whole second."""
    col = F.col(ts) if isinstance(ts, str) else ts
    # Subtract the sub-second part as an interval: zone-free, unlike date_trunc,
    # which goes through the session time zone.
    fraction = (F.pmod(micros(col), F.lit(1_000_000)) / F.lit(1_000_000)).cast("decimal(18,6)")
    return col - F.make_dt_interval(secs=fraction)


def ntz_literal(value: dt.datetime | dt.date) -> Column:
    """A zone-free timestamp literal.

    A Python datetime literal is converted through the driver's and the
    session's time zones; going through text keeps the wall-clock value exact
    whatever zones the cluster runs in.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
