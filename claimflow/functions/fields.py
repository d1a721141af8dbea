"""Claim field rules as Spark column expressions.

All rules are ANSI-safe: malformed text becomes NULL through ``try_cast``
and pattern guards instead of raising, so one bad claim never fails a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.schemas import VALID_CLAIM_TYPES


def first_present(*cols: Column) -> Column:
    """The first value that is present and not null (the alias rule).

    The choice happens on the raw text, before any parsing, so a malformed
    snake_case value never falls back to a good PascalCase one.
    """
    return F.coalesce(*cols)


def standardise_claim_type(raw: Column) -> Column:
    """Upper-case a raw claim type; anything outside the valid four is UNKNOWN.

    Nothing is trimmed: ``' medical'`` becomes UNKNOWN, as does NULL.
    """
    upper = F.upper(raw)
    return F.when(upper.isin(VALID_CLAIM_TYPES), upper).otherwise(F.lit("UNKNOWN"))


def standardise_network_status(raw: Column) -> Column:
    """Default a missing status to UNKNOWN and upper-case the rest, unvalidated."""
    return F.upper(F.coalesce(raw, F.lit("UNKNOWN")))


# year-month-day with a 4-digit year and 1- or 2-digit month and day,
# optionally followed by 'T' or a space and anything (time and zone ignored).
_DATE_PREFIX = r"(?s)^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})([T ].*)?\z"


def parse_service_date(raw: Column) -> Column:
    """Read a service date without a format pattern; NULL when it is not one.

    Surrounding spaces are trimmed; ``2026-3-1`` is 2026-03-01 while
    ``03/01/2026``, ``20260301``, ``2026-03`` and ``2026-02-30`` are NULL.
    """
    text = F.trim(raw)
    ymd = F.regexp_extract(text, _DATE_PREFIX, 1)
    return F.when(text.rlike(_DATE_PREFIX), ymd.try_cast("date"))


# A plain or exponent decimal number, e.g. 12, -0.5, .5, 1e3, 1.25E-2.
_DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def cast_amount(raw: Column) -> Column:
    """Cast billed-amount text to decimal(12,2), rounding half away from zero.

    NULL for NULL, '', thousands separators, currency signs, words and for
    values whose rounded magnitude reaches 10^10 (overflow).
    """
    text = F.trim(raw)
    return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("decimal(12,2)"))


def is_decimal_text(raw: Column) -> Column:
    """True when trimmed text is a plain or exponent decimal number."""
    return F.trim(raw).rlike(_DECIMAL_NUMBER)


def source_attribution(provider: Column, hospital: Column) -> Column:
    """The envelope's source: the clearinghouse field first, then the hospital."""
    return F.coalesce(provider, hospital)


# A billed amount sent as a JSON number: its key, then the number itself.
_AMOUNT_NUMBER = (
    r'("(?:total_billed_amount_usd|BilledAmount)"\s*:\s*)'
    r"(-?(?:0|[1-9][0-9]*)(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])"
)


def quote_amounts(json_text: Column) -> Column:
    """Put billed amounts that are JSON numbers in quotes.

    Spark's JSON reader respells numbers (``1250.00`` becomes ``1250.0``) but
    leaves strings alone, so this keeps an amount as it was sent.  Quotes
    inside a JSON string are escaped, so no text value can match.
    """
    return F.regexp_replace(json_text, _AMOUNT_NUMBER, '$1"$2"')


_ZONE = r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)"
_DATE_AND_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?"


def utc_timestamp(text: Column) -> Column:
    """Read ISO-8601 text with a date and a time as an instant, whatever the session time zone.

    Text without a zone is taken to be UTC; anything else gives NULL.
    """
    # Spark wants the seconds that ISO-8601 lets one leave out.
    t = F.regexp_replace(F.trim(text), "^(.{10}[T ][0-9]{2}:[0-9]{2})(?!:)", "$1:00")
    zoned = F.when(t.rlike(_DATE_AND_TIME + _ZONE + r"\z"), t).when(t.rlike(_DATE_AND_TIME + r"\z"), F.concat(t, F.lit("Z")))
    return zoned.try_cast("timestamp")


def utc_day_start(ts: Column) -> Column:
    """00:00 UTC of the day that holds a timestamp."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(86_400_000_000)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))


def iso_weekday(ts: Column) -> Column:
    """ISO weekday of a timestamp in UTC: 1 Monday to 7 Sunday."""
    return (F.weekday(utc_date(ts)) + 1).cast("int")
