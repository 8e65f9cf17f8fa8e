"""Text renderings of message fields.

Every function returns a built-in Spark expression so it stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str

#: Java regular expression for white space around keys and tags
#: (Unicode white space, so a no-break space counts as well).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(value: ColumnLike) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utf8_text(value: ColumnLike) -> Column:
    """Bytes read as UTF-8 text.

    Invalid sequences become U+FFFD, so what is stored is always valid
    UTF-8, as a raw table of message text expects.  Null stays null and
    zero bytes give the empty string.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def utc_wallclock(ts: ColumnLike) -> Column:
    """The UTC wall clock of a timestamp, as a timestamp without time zone.

    Counted from the epoch, so the session's time zone and its daylight-saving
    gaps have no part in it.
    """
    seconds = (F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def utc_text(ts: ColumnLike) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in UTC, then a dot and the fraction without
    trailing zeros when the fraction is not zero (Spark's cast format)."""
    return utc_wallclock(ts).cast("string")


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.to_date(utc_wallclock(ts))


def job_id_text(ts: ColumnLike) -> Column:
    """Job identifier: the start time in UTC as ``yyyyMMddHHmmss``."""
    return F.regexp_replace(F.substring(utc_text(ts), 1, 19), "[^0-9]", "")


def offset_number(text: ColumnLike) -> Column:
    """Decimal offset text as a 64-bit number; text that is not a number is null."""
    return _col(text).try_cast("bigint")


def utc_instant(text: ColumnLike) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f]`` text written in UTC; null when it does not parse."""
    return F.concat(_col(text), F.lit("Z")).try_cast("timestamp")


def strip_space(text: ColumnLike) -> Column:
    """Remove surrounding white space (tabs and Unicode spaces included)."""
    return F.regexp_replace(_col(text), _EDGE_SPACE, "")


def normal_form(text: ColumnLike) -> Column:
    """Comparison form of a key, tag or name: stripped, then lower case."""
    return F.lower(strip_space(text))


def is_blank(text: ColumnLike) -> Column:
    """True when the text is null or only white space."""
    return _col(text).isNull() | (strip_space(text) == F.lit(""))
