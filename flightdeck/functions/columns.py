"""Scalar column expressions.

Each function returns a ``Column`` made only of built-in expressions. None of
them raises on bad input: unparsable text becomes NULL, which the reports then
treat with SQL's three-valued logic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(col: str | Column) -> Column:
    """A double from decimal text with white space around it allowed. Other
    text gives NULL, also what a cast would take for a number: ``NaN``,
    ``Infinity`` or a type suffix as in ``5d``."""
    trimmed = F.regexp_replace(_col(col), r"^\s+|\s+$", "")
    return F.when(trimmed.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"), trimmed.try_cast("double"))


def scheduled_hour(col: str | Column = "scheduled_departure_time") -> Column:
    """The first two digits of an ``HHMM`` clock, with hour 24 as 0; NULL
    unless the clock is exactly four digits."""
    hour = _col(col).substr(1, 2).cast("int")
    return F.when(_col(col).rlike(r"^[0-9]{4}\z"), F.when(hour == 24, 0).otherwise(hour))


def arrival_delay_minutes(col: str | Column = "arrival_delay") -> Column:
    """The text ``arrival_delay`` as a double: surrounding white space is
    trimmed, and empty or non-numeric text gives NULL."""
    return number_from_text(col)


def is_delayed(
    departure: str | Column = "departure_delay", arrival: Column | None = None
) -> Column:
    """True when the flight left late or arrived late, by more than zero
    minutes. A NULL side is not late, so a row with both sides unknown is not
    delayed; the result is never NULL."""
    arr = arrival_delay_minutes() if arrival is None else arrival
    return F.coalesce(_col(departure) > 0, F.lit(False)) | F.coalesce(arr > 0, F.lit(False))


def percent_half_up(part: str, total: str) -> Column:
    """``100 * part / total`` rounded half up to two decimals from the exact
    ratio of two non-negative integer count columns, as a double.

    Doubles would round 100 * 97 / 160 = 60.625 down; the integer form
    ``(part * 20000 + total) div (2 * total)`` gives the exact hundredths."""
    hundredths = F.expr(
        f"(CAST(`{part}` AS DECIMAL(38,0)) * 20000 + `{total}`) div (2 * CAST(`{total}` AS DECIMAL(38,0)))"
    )
    return F.when(F.col(total) > 0, hundredths.cast("double") / 100.0)


def ratio(part: str | Column, total: str | Column) -> Column:
    """``part / total`` as a double, NULL when the total is zero."""
    return F.when(_col(total) != 0, _col(part).cast("double") / _col(total).cast("double"))


def flight_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The flight's calendar date from its year, month and day numbers; NULL
    when they do not form a date.

    ``make_date`` is only reached once the numbers are known to be in range
    (the day checked against the month's last day), so it never fails under
    ANSI mode, and no text is built and parsed per row."""
    y, m, d = F.col(year), F.col(month), F.col(day)
    first_of_month = F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))
    in_month = d.between(1, 31) & (d <= F.dayofmonth(F.last_day(first_of_month)))
    return F.when(in_month, F.make_date(y, m, d))


def clock_minutes(col: str | Column) -> Column:
    """Minutes after midnight of an ``HHMM`` text: ``HH * 60 + MM``; ``2400``
    gives 1440. Anything other than exactly four digits gives NULL."""
    c = _col(col)
    four = c.rlike(r"^[0-9]{4}\z")
    return F.when(
        four, c.substr(1, 2).cast("int") * 60 + c.substr(3, 2).cast("int")
    )


def number_clock_minutes(col: str | Column) -> Column:
    """Minutes after midnight of an ``HHMM`` clock written as a number
    (``5`` is 00:05). Negative values and values above 9999 give NULL."""
    c = _col(col)
    return F.when((c >= 0) & (c <= 9999), F.floor(c / 100).cast("int") * 60 + (c % 100))


def valid_clock_text(col: str | Column) -> Column:
    """True for an ``HHMM`` text with HH 00-23 and MM 00-59, or ``2400``."""
    c = _col(col)
    return c.rlike(r"^([01][0-9]|2[0-3])[0-5][0-9]\z") | (c == "2400")


def valid_clock_number(col: str | Column) -> Column:
    """True for an ``HHMM`` number from 0 to 2359 whose last two digits are
    below 60, or 2400."""
    c = _col(col)
    return ((c >= 0) & (c <= 2359) & (c % 100 < 60)) | (c == 2400)


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in miles on a sphere of radius 3958.8 miles."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return 2 * EARTH_RADIUS_MILES * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
