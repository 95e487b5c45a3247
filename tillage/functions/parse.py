"""Parsing of text columns into numbers, dates and timestamps.

All parsers are built from native Spark SQL functions, so they stay inside
whole-stage code generation and behave the same with ANSI mode on or off.
The lenient parsers return NULL for text that does not convert; the strict
ones raise, naming the offending text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent notation, optional sign.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
WHOLE_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# The characters such a number can start with.
NUMBER_STARTS = list("0123456789+-.")

# Two-digit years below this pivot are 20yy, the rest 19yy.
TWO_DIGIT_YEAR_PIVOT = 69


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around numbers (ASCII white space characters).
WHITESPACE = " \t\n\r\f\u000b"


def strip(c) -> Column:
    """Remove leading and trailing white space."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def to_number(c) -> Column:
    """Text that, trimmed, is a decimal number becomes a double; anything
    else (``317,500``, ``POA``, ``n/a``, ``three``) and NULL give NULL."""
    t = strip(c)
    # a cheap first-character test spares the regex on ordinary text
    first = F.substring(t, 1, 1)
    return F.when(first.isin(*NUMBER_STARTS) & t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def is_given(c, missing=("", "NA", "n/a")) -> Column:
    """True for text that, trimmed, doesn't stand for a missing value."""
    return F.coalesce(~strip(c).isin(*missing), F.lit(False))


def to_whole(c) -> Column:
    """A decimal number without fraction (``3``, ``3.0``, ``3e2``) as a bigint; other text,
    numbers out of range and NULL give NULL."""
    t = strip(c)
    digits = F.when(t.rlike(WHOLE_PATTERN), F.substring_index(t, ".", 1).try_cast("bigint"))
    number = to_number(c)
    # Doubles hold no long fractions, so they decide only where the text has an exponent, or for ".0".
    other = F.when((number == F.rint(number)) & (t.rlike("[eE]") | (number == 0)), number.try_cast("bigint"))
    return F.coalesce(digits, other)


def midnight_date(c) -> Column:
    """``yyyy-mm-dd 00:00`` text to a date; NULL when it does not parse."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} 00:00$"), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def to_interest(c) -> Column:
    """Search-interest text: ``<1`` reads as 0, otherwise as :func:`to_number`."""
    t = strip(c)
    return F.when(t == "<1", F.lit(0.0)).otherwise(to_number(t))


def dmy_date(c) -> Column:
    """``dd/mm/yyyy`` text (leading zeros optional) to a date; NULL when it
    does not parse."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(c, "d/M/yyyy"))


def dmy_date_strict(c) -> Column:
    """As :func:`dmy_date`, but non-null text that does not parse fails the job."""
    c = _col(c)
    d = dmy_date(c)
    return F.when(c.isNotNull() & d.isNull(),
                  F.raise_error(F.concat(F.lit("not a d/m/yyyy date: "), c))).otherwise(d)


_DMY_HM = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def dmy_timestamp(c) -> Column:
    """``dd/mm/yyyy HH:MM`` text (day, month and hour may lack a leading zero)
    to a timestamp without zone; NULL when it does not parse.

    The date part goes through Spark's date parser (impossible dates give
    NULL); hours and minutes are added as an interval, so no session time zone
    is involved."""
    c = _col(c)
    day = F.try_to_date(F.substring_index(c, " ", 1), "d/M/yyyy")
    clock = F.substring_index(c, " ", -1)
    hour = F.substring_index(clock, ":", 1).cast("int")
    minute = F.substring_index(clock, ":", -1).cast("int")
    ok = c.rlike(_DMY_HM) & (hour < 24) & (minute < 60)
    return F.when(ok, day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute))


_DAY_MON_YY = r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}$"


def day_mon_yy(c) -> Column:
    """``dd-MON-yy`` text (month name in any case) to a date.  Years 00-68 are
    20yy and 69-99 are 19yy.  NULL or unparseable text gives NULL.

    The two-digit year is widened by the pivot rule first, then Spark's date
    parser reads ``d-MMM-yyyy`` (English month abbreviations)."""
    c = _col(c)
    yy = F.substring(c, -2, 2).cast("int")
    year = F.when(yy < TWO_DIGIT_YEAR_PIVOT, yy + 2000).otherwise(yy + 1900)
    text = F.concat(F.initcap(F.lower(F.substring_index(c, "-", 2))), F.lit("-"), year.cast("string"))
    return F.when(c.rlike(_DAY_MON_YY), F.try_to_date(text, "d-MMM-yyyy"))


def weekday(c) -> Column:
    """Day of week, Monday = 0 to Sunday = 6."""
    return F.weekday(_col(c))
