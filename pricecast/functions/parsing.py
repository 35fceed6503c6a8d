"""Strict parsing of the text fields found in price files and headline feeds.

Feeds deliver dates and times as text with junk mixed in, so every parser returns NULL
for text it does not accept instead of failing the job (Spark 4 runs with ANSI mode on).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally a space or T and HH:mm:ss[.fraction], then optionally Z or
# an offset +HH:mm / -HH:mm.  Outer blanks are removed before matching.
TIMESTAMP_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[ T](\d{2}):(\d{2}):(\d{2}(?:\.\d+)?))?"
    r"(Z|[+-]\d{2}:\d{2})?$"
)

# A trading day is exactly four-digit year, two-digit month and two-digit day.
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters Java's regex class \s treats as blanks.
BLANKS = " \t\n\x0b\f\r"


def strip_blanks(c: Column | str) -> Column:
    """Remove leading and trailing blanks (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(BLANKS))


# After the shape check, one strict parse with optional sections reads every accepted
# form; text without a zone gets "Z" appended so that it reads as UTC.
TIMESTAMP_FORMAT = "yyyy-MM-dd[[ ]['T']HH:mm:ss[.SSSSSSSSS]]XXX"


def parse_timestamp(c: Column | str) -> Column:
    """Parse a publication time text into an instant; NULL when the text is not accepted.

    Text without a zone is read as UTC.  Impossible dates or times (2019-02-30,
    25:00:00, a 60th second) give NULL, as do offsets beyond +-18:00.  Fractions of a
    second are kept to the microsecond.  The session time zone plays no part.

    The expression stays small (one regex match, one datetime parse) because Spark
    may copy it into pushed-down filters; a large one would leave generated code.
    """
    text = strip_blanks(c)
    zoned = text.endswith("Z") | ((F.length(text) >= 16) & F.substring(text, -6, 1).isin("+", "-"))
    # fraction digits past the ninth cannot change the microsecond; the pattern reads nine
    trimmed = F.when(F.length(text) > 29, F.regexp_replace(text, r"(\.\d{9})\d+", "$1")).otherwise(text)
    canonical = F.when(zoned, trimmed).otherwise(F.concat(trimmed, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), F.try_to_timestamp(canonical, F.lit(TIMESTAMP_FORMAT)))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros, day = F.unix_micros(_col(ts)), F.lit(MICROS_PER_DAY)
    # whole numbers throughout: a quotient in floating point rounds up late on far-off days
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, day), day).cast("int"))


def parse_price_date(c: Column | str) -> Column:
    """Parse a trading-day text strictly as yyyy-MM-dd; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def ticker_from_file_name(c: Column | str) -> Column:
    """A price file's ticker: its name up to the first dot (ABC.B.csv gives ABC)."""
    return F.substring_index(_col(c), ".", 1)


def usable(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    v = _col(c)
    return F.when(~F.isnan(v), v)
