"""Column expressions shared by the warehouse jobs.

All are native Spark expressions, so they stay inside whole-stage code
generation and are evaluated where the data lives.
"""

from __future__ import annotations

import datetime as dt
import functools
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.schemas import MONEY


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, NULL included, are unchanged."""
    c = col(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def round_half_even_int(c: str | Column) -> Column:
    """Narrow a double to INT by rounding ties to even, as the warehouse databases do.

    The cast raises on values outside the INT range (ANSI mode) instead of wrapping.
    """
    return F.bround(nan_to_null(c), 0).cast(T.IntegerType())


def to_decimal(c: str | Column, dtype: T.DecimalType) -> Column:
    """Narrow a double to a decimal, rounding half away from zero; NaN becomes NULL."""
    return nan_to_null(c).cast(dtype)


def trip_date(ts: str | Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return col(ts).cast("date")


def day_of_week(ts: str | Column) -> Column:
    """Weekday with Sunday as 0 and Saturday as 6."""
    return F.dayofweek(col(ts)) - 1


def calendar_parts(ts: str | Column, prefix: str = "trip_", quarter: bool = True) -> list[Column]:
    """Date, year, quarter, month, day, hour and weekday of a timestamp, as named columns."""
    ts = col(ts)
    parts = [
        trip_date(ts).alias(f"{prefix}date"),
        F.year(ts).alias(f"{prefix}year"),
    ]
    if quarter:
        parts.append(F.quarter(ts).alias(f"{prefix}quarter"))
    parts += [
        F.month(ts).alias(f"{prefix}month"),
        F.dayofmonth(ts).alias(f"{prefix}day"),
        F.hour(ts).alias(f"{prefix}hour"),
        day_of_week(ts).alias(f"{prefix}dow"),
    ]
    return parts


def duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minute boundaries crossed from pickup to drop-off, as a BIGINT.

    10:00:59 to 10:01:01 is 1.  Built from calendar fields rather than epoch
    seconds, so the session time zone and daylight-saving shifts play no part.
    Negative when drop-off is earlier; NULL when either is NULL.
    """
    a, b = col(pickup), col(dropoff)
    days = F.datediff(b.cast("date"), a.cast("date")).cast("long")
    return days * 1440 + (F.hour(b) - F.hour(a)).cast("long") * 60 + (F.minute(b) - F.minute(a)).cast("long")


def hour_key(year: str | Column, month: str | Column, day: str | Column, hour: str | Column) -> Column:
    """The number YYYYMMDDHH as a BIGINT (2023-01-05 14h is 2023010514)."""
    return (
        col(year).cast("long") * 1000000
        + col(month).cast("long") * 10000
        + col(day).cast("long") * 100
        + col(hour).cast("long")
    )


SURCHARGE_PARTS = ["extra", "mta_tax", "improvement_surcharge", "congestion_surcharge", "airport_fee"]
SURCHARGE_PARTS_WITH_TOLLS = ["extra", "mta_tax", "tolls_amount", "improvement_surcharge", "congestion_surcharge", "airport_fee"]


def total_surcharges(cols: list[str] | None = None) -> Column:
    """Extra, MTA tax, improvement, congestion and airport fee, each NULL taken as 0; no tolls.

    Inputs are two-decimal money; the sum is exact and narrowed to DECIMAL(10,2).
    """
    parts = [F.coalesce(F.col(c), F.lit(0).cast(MONEY)) for c in (cols or SURCHARGE_PARTS)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total.cast(MONEY)


def total_surcharges_with_tolls(cols: list[str] | None = None) -> Column:
    """The five surcharges plus tolls, as doubles; any NULL part makes the total NULL."""
    parts = [F.col(c) for c in (cols or SURCHARGE_PARTS_WITH_TOLLS)]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


# Text rules of the CSV deliveries; \z is the very end, where $ also matches before a final line break.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
DECIMAL_WITH_EXPONENT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
ISO_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"
US_TIMESTAMP = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) ([AaPp][Mm])\z"


def trim_blanks(c: str | Column) -> Column:
    """Strip leading and trailing spaces and tabs."""
    return F.btrim(col(c), F.lit(" \t"))


def is_nan_text(trimmed: Column) -> Column:
    return F.lower(trimmed) == F.lit("nan")


def text_value(c: str | Column) -> Column:
    """Trimmed text, with empty, blank and any spelling of NaN as NULL."""
    t = trim_blanks(c)
    return F.when((t != "") & ~is_nan_text(t), t)


def parse_number(text: Column, pattern: str = PLAIN_DECIMAL) -> Column:
    """A double from cleaned text that matches ``pattern``; NULL otherwise."""
    return F.when(text.rlike(pattern), text.try_cast("double"))


def parse_timestamp(text: Column) -> Column:
    """A zone-less timestamp from yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm:ss or MM/dd/yyyy hh:mm:ss AM|PM.

    Any other shape, or an impossible date or time, gives NULL.
    """
    iso = F.when(text.rlike(ISO_TIMESTAMP), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
    hh = F.regexp_extract(text, US_TIMESTAMP, 4).try_cast("int")
    pm = F.upper(F.regexp_extract(text, US_TIMESTAMP, 7)) == "PM"
    hour24 = F.when((hh >= 1) & (hh <= 12), F.pmod(hh, F.lit(12)) + F.when(pm, 12).otherwise(0))
    us_text = F.format_string(
        "%s-%s-%s %02d:%s:%s",
        F.regexp_extract(text, US_TIMESTAMP, 3),
        F.regexp_extract(text, US_TIMESTAMP, 1),
        F.regexp_extract(text, US_TIMESTAMP, 2),
        hour24,
        F.regexp_extract(text, US_TIMESTAMP, 5),
        F.regexp_extract(text, US_TIMESTAMP, 6),
    )
    us = F.when(text.rlike(US_TIMESTAMP) & hour24.isNotNull(), us_text.try_cast("timestamp_ntz"))
    return F.coalesce(iso, us)


def within_days(when: Column, days: list[dt.date], kind: str = "timestamp_ntz") -> Column:
    """Whether a timestamp, or a value of another ``kind`` such as date, lies on one of the days; runs of days become ranges, which the Parquet scan can skip files by."""
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and runs[-1][1] == day:
            runs[-1][1] += dt.timedelta(days=1)
        else:
            runs.append([day, day + dt.timedelta(days=1)])
    midnight = lambda day: F.lit(str(day)).cast(kind)
    return functools.reduce(operator.or_, [(when >= midnight(a)) & (when < midnight(b)) for a, b in runs], F.lit(False))


def plain_double(c: str | Column) -> Column:
    """A double as text with its fewest digits: without an exponent from 0.0001 up to below 10^16, else like 5e-05 or 1e+16."""
    text = col(c).cast("string")
    # Few values have an exponent; a lambda keeps their long expression out of the generated code.
    return F.when(text.contains("E"), F.transform(F.array(text), _without_exponent)[0]).otherwise(text)


def _without_exponent(text: Column) -> Column:
    sign = F.regexp_extract(text, "^-", 0)
    digits = F.regexp_replace(F.regexp_replace(text, "E.*$|[.-]", ""), "0+$", "")
    power = F.regexp_extract(text, "E(.*)$", 1).try_cast("int")
    rest = lambda start: F.substr(digits, start)
    whole = F.concat(F.rpad(digits, power + 1, F.lit("0")), F.lit("."), F.when(F.length(digits) > power + 1, rest(power + 2)).otherwise("0"))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    fraction = F.when(F.length(digits) > 1, F.concat(F.lit("."), rest(F.lit(2)))).otherwise("")
    far = F.concat(F.substr(digits, F.lit(1), F.lit(1)), fraction, F.format_string("e%+03d", power))
    return F.concat(sign, F.when(power.between(0, 15), whole).when(power.between(-4, -1), small).otherwise(far))
