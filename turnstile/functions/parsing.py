"""Parsing of raw export values: instants, dates and locale-formatted numbers.

Exports mix several time styles in one column. Each value is matched against
the accepted styles, rewritten to one canonical ISO text with an explicit
offset, and cast with ``try_cast``; so no result depends on the session time
zone, and impossible dates (30 February, hour 25) become null instead of
failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date-time with a space or 'T', optional fraction, then 'Z', an offset or nothing (UTC).
ISO_INSTANT = r"^[ \t\n\x0b\f\r]*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?(?:Z|[+-]\d{2}:\d{2})?[ \t\n\x0b\f\r]*\z"
# Month-first M/d/yyyy H:mm, read as UTC.
MONTH_FIRST_INSTANT = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})$"
MONTH_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (tabs and newlines included)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_instant(c) -> Column:
    """Parse a raw purchase or publish time into a TIMESTAMP instant, null when unreadable.

    The expression is kept short, as filters and local dates built on it repeat it: long ones leave Spark's compiled code.
    Texts with a zone, the usual ones, are cast as they are, since the cast skips white space around them; trimming costs more than the rest.
    """
    raw, s = _col(c), strip_ws(c)
    zoned = raw.contains("Z") | raw.contains("+") | (F.substring_index(raw, "-", 3) != raw)
    text = (F.when(raw.rlike(ISO_INSTANT), F.when(zoned, raw).otherwise(F.concat(s, F.lit("+00:00"))))
            .when(s.rlike(MONTH_FIRST_INSTANT), F.regexp_replace(s, MONTH_FIRST_INSTANT, "$3-$1-$2 $4:$5:00+00:00")))
    return text.try_cast("timestamp")


def parse_date_text(c) -> Column:
    """Parse a trimmed ``yyyy-MM-dd`` or ``M/d/yyyy`` date text, null when unreadable."""
    s = strip_ws(c)
    month_first = F.concat(
        F.regexp_extract(s, MONTH_FIRST_DATE, 3), F.lit("-"),
        F.lpad(F.regexp_extract(s, MONTH_FIRST_DATE, 1), 2, "0"), F.lit("-"),
        F.lpad(F.regexp_extract(s, MONTH_FIRST_DATE, 2), 2, "0"))
    text = F.when(s.rlike(ISO_DATE), s).when(s.rlike(MONTH_FIRST_DATE), month_first)
    return text.try_cast("date")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / MICROS_PER_DAY).cast("int"))


def local_date(ts, tz) -> Column:
    """Calendar date of an instant in the time zone ``tz``: a zone name, or a Column of names."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return utc_date(F.from_utc_timestamp(_col(ts), zone))


def parse_locale_number(c) -> Column:
    """Read a Dutch-formatted count: '1.250' is 1250, '2,0' is 2; unreadable or null is 0.

    Every '.' is a thousands separator and ',' the decimal mark; everything but
    digits, '.' and '-' is then dropped, and the rest must be one number. Plain whole numbers need none of this.
    """
    raw = _col(c)
    s = F.regexp_replace(_col(c), r"[ \u00a0.]", "")
    s = F.regexp_replace(F.translate(s, ",", "."), r"[^0-9.\-]", "")
    valid = s.rlike(r"^-?(\d+\.?\d*|\.\d+)$")
    return F.coalesce(F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast("double")).when(valid, s.try_cast("double")), F.lit(0.0))


def parse_digits(c) -> Column:
    """A count stored as digit text as BIGINT; null when missing or not all digits."""
    s = _col(c)
    return F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))


def year_before_suffix(c, suffix: str = ".csv") -> Column:
    """The four-digit year just before ``suffix`` in a file name, as INT."""
    return F.regexp_extract(_col(c), r"(\d{4})" + suffix.replace(".", r"\.") + "$", 1).try_cast("int")
