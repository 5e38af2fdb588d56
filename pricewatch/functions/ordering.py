"""Single-value ordering keys for "first/last row by (time, id)" aggregates.

``max_by``/``min_by`` with a struct key force a sort-based aggregate. Packing
``(created_at, id)`` into one ``decimal(38,0)`` keeps the same order and lets
Spark use a hash aggregate with map-side partial results.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

# 2 * 10**19 exceeds the width of the whole bigint range, so the id can never
# carry into the time part; year 9999 in microseconds times this stays below 10**38.
_ID_SPAN = "20000000000000000000"


def micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-free timestamp, without any zone shift.

    The difference of two zone-free timestamps is a day-to-second interval and
    involves no time zone; its fields are added up. (``timestamp_diff`` would
    first convert through the session zone, where a daylight-saving gap maps two
    different wall-clock times to one instant.)
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    span = col - F.expr(_EPOCH)

    def part(unit: str) -> Column:
        return F.extract(F.lit(unit), span)

    return (
        part("DAY").cast("long") * F.lit(86_400_000_000)
        + part("HOUR").cast("long") * F.lit(3_600_000_000)
        + part("MINUTE").cast("long") * F.lit(60_000_000)
        + (part("SECOND") * F.lit(1_000_000)).cast("long")
    )


def time_id_key(ts: str | Column = "created_at", row_id: str | Column = "id") -> Column:
    """A decimal that orders rows exactly as ``(ts, row_id)`` ascending."""
    rid = F.col(row_id) if isinstance(row_id, str) else row_id
    span = F.lit(_ID_SPAN).cast("decimal(38,0)")
    return micros(ts).cast("decimal(38,0)") * span + rid.cast("decimal(38,0)")
