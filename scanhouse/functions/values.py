"""Value coercions from raw JSON text to warehouse types.

Raw values arrive as the text the export wrote: a JSON number's spelling or a
string's content. All coercions use try_cast, so a bad value becomes NULL and the
caller decides whether that NULL is a rejection; nothing here raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
# Wide enough to hold any int and its fraction before truncation toward zero.
WIDE_DECIMAL = "decimal(38,18)"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_money(raw: Column) -> Column:
    """Text or number to decimal(10,2), rounded half away from zero; NULL when it cannot be."""
    return raw.try_cast(MONEY)


def to_int_truncated(raw: Column) -> Column:
    """Text or number to int, truncated toward zero; NULL when non-numeric or out of range."""
    return raw.try_cast(WIDE_DECIMAL).try_cast("int")


def to_flag(raw: Column) -> Column:
    """JSON true or the text 'true' in any case gives true; anything else, absent included, false."""
    return F.coalesce(F.lower(raw) == F.lit("true"), F.lit(False))


def epoch_millis_to_ts(ms: Column) -> Column:
    """Epoch milliseconds (UTC) to timestamp_ntz, zone-free; 0 and NULL give NULL."""
    return F.when(
        ms.isNotNull() & (ms != 0),
        F.timestamp_add("MILLISECOND", ms, F.expr(_EPOCH_NTZ)),
    )


def month_start(ts: Column) -> Column:
    """First instant of the calendar month, as timestamp_ntz."""
    return F.trunc(ts.cast("date"), "month").cast("timestamp_ntz")


def month_start_date(ts: Column) -> Column:
    """First day of the calendar month, as a date."""
    return F.trunc(ts.cast("date"), "month")


def shift_months(ts: Column, months: int) -> Column:
    """Add calendar months, keeping the time of day and clamping the day to the month's end."""
    return ts + F.make_ym_interval(F.lit(0), F.lit(months))


def day_gap(later: Column, earlier: Column) -> Column:
    """Whole calendar days between two timestamps, ignoring the time of day."""
    return F.datediff(later.cast("date"), earlier.cast("date"))
