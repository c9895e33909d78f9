"""Time conversions with an explicit zone, independent of the session zone.

Archive days and report days are local calendar days in a named zone
(``Asia/Shanghai`` by default).  All conversions go through TIMESTAMP_NTZ wall
clocks so the session time zone never leaks into a result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from iotlake.functions.jsonpaths import integer_digits

DEFAULT_TZ = "Asia/Shanghai"
ERROR_DAY = "error"
# Largest magnitude of epoch milliseconds that a Spark timestamp can hold.
_MAX_MILLIS = 9_223_372_036_854_775


def local_wall_clock(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """A TIMESTAMP instant as the TIMESTAMP_NTZ wall clock of zone ``tz``."""
    micros = F.unix_micros(instant)
    day = F.lit(86_400_000_000)
    since = F.make_dt_interval(F.floor(micros / day).cast("int"), F.lit(0), F.lit(0),
                               (F.pmod(micros, day).cast("decimal(18,6)") / 1_000_000).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(instant: Column, tz: str = DEFAULT_TZ) -> Column:
    """The local calendar date of a TIMESTAMP instant in zone ``tz``."""
    return F.to_date(local_wall_clock(instant, tz))


def millis_to_instant(ms: Column) -> Column:
    """Epoch milliseconds to a TIMESTAMP; NULL outside the representable range."""
    return F.when(F.abs(ms) <= F.lit(_MAX_MILLIS), F.timestamp_millis(ms))


def millis_local_date(ms: Column, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of epoch milliseconds."""
    return local_date(millis_to_instant(ms), tz)


def day_text(wall_clock: Column) -> Column:
    """A TIMESTAMP_NTZ wall clock as ``yyyyMMdd``; years past 9999 keep all
    digits, after a plus sign."""
    year = F.year(wall_clock).cast("string")
    return F.concat(
        F.when(F.length(year) > 4, F.concat(F.lit("+"), year)).otherwise(F.lpad(year, 4, "0")),
        F.lpad(F.month(wall_clock).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(wall_clock).cast("string"), 2, "0"),
    )


def event_day(ms: Column, tz: str = DEFAULT_TZ, unit: str = "ms") -> Column:
    """Archive day ``yyyyMMdd`` of an epoch BIGINT, or ``'error'``.

    ``unit='ms'`` reads every value as milliseconds with no unit check.
    ``unit='auto'`` reads a value whose decimal text (minus sign included) has
    13 characters as milliseconds and one of 10 characters as seconds; any
    other value is ``'error'``.  A NULL input is ``'error'``.
    """
    if unit == "ms":
        millis = ms
    elif unit == "auto":
        digits = integer_digits(ms)
        millis = F.when(digits == 13, ms).when(digits == 10, ms * 1000)
    else:
        raise ValueError(f"unknown unit {unit!r}; use 'ms' or 'auto'")
    wall = local_wall_clock(millis_to_instant(millis), tz)
    return F.coalesce(day_text(wall), F.lit(ERROR_DAY))


def mixed_epoch_millis(value: Column) -> Column:
    """Epoch BIGINT with the mixed-unit rule (13 characters ms, 10 seconds) to ms."""
    digits = integer_digits(value)
    return F.when(digits == 13, value).when(digits == 10, value * 1000)


def arrival_day(tz: str = DEFAULT_TZ, clock: Column | None = None) -> Column:
    """Day ``yyyyMMdd`` of the processing clock; ``clock`` replaces it in tests."""
    instant = F.current_timestamp() if clock is None else clock
    return day_text(local_wall_clock(instant, tz))


def parse_local(text: Column | str, tz: str = DEFAULT_TZ,
                fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Local wall-clock text in zone ``tz`` to a TIMESTAMP instant."""
    text = F.lit(text) if isinstance(text, str) else text
    utc_wall = F.convert_timezone(F.lit(tz), F.lit("UTC"), F.to_timestamp_ntz(text, F.lit(fmt)))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc_wall))


def format_local(instant: Column, tz: str = DEFAULT_TZ,
                 fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A TIMESTAMP instant as local text in zone ``tz`` (sub-second part dropped)."""
    return F.date_format(local_wall_clock(instant, tz), fmt)
