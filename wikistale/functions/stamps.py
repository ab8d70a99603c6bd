"""Touched stamps: validation, parsing and the two staleness scores.

Wiki stamps are 14-digit ``yyyyMMddHHmmss`` strings in UTC.  Real data also
holds nulls, all-zero stamps, ``yyyy-MM-dd HH:mm:ss`` text and stamps cut to
eight digits, so every expression here is null-safe and never raises under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STAMP_FORMAT = "yyyyMMddHHmmss"
_FOURTEEN_DIGITS = r"^[0-9]{14}\z"
_DECIMAL_NUMBER = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_stamp(stamp: Column | str) -> Column:
    """True when the stamp is exactly 14 ASCII digits forming a real date-time.

    Null stamps give false, never null.
    """
    s = _col(stamp)
    return F.coalesce(
        s.rlike(_FOURTEEN_DIGITS) & F.try_to_timestamp(s, F.lit(STAMP_FORMAT)).isNotNull(),
        F.lit(False),
    )


def stamp_to_timestamp(stamp: Column | str) -> Column:
    """The stamp as a zone-less UTC wall-clock timestamp, null when invalid."""
    s = _col(stamp)
    return F.when(
        is_valid_stamp(s),
        F.try_make_timestamp_ntz(
            years=F.substring(s, 1, 4).cast("int"),
            months=F.substring(s, 5, 2).cast("int"),
            days=F.substring(s, 7, 2).cast("int"),
            hours=F.substring(s, 9, 2).cast("int"),
            mins=F.substring(s, 11, 2).cast("int"),
            secs=F.substring(s, 13, 2).cast("decimal(8,6)"),
        ),
    )


def stamp_epoch_seconds(stamp: Column | str) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC for a valid stamp, else null.

    Computed from the calendar fields, so it does not depend on the session
    time zone.
    """
    s = _col(stamp)
    day = F.make_date(
        F.substring(s, 1, 4).cast("int"),
        F.substring(s, 5, 2).cast("int"),
        F.substring(s, 7, 2).cast("int"),
    )
    seconds = (
        F.unix_date(day).cast("bigint") * 86400
        + F.substring(s, 9, 2).cast("bigint") * 3600
        + F.substring(s, 11, 2).cast("bigint") * 60
        + F.substring(s, 13, 2).cast("bigint")
    )
    return F.when(is_valid_stamp(s), seconds)


def stamp_as_number(stamp: Column | str) -> Column:
    """The stamp read as a decimal number (not as a time), null otherwise."""
    s = _col(stamp)
    return F.when(s.rlike(_DECIMAL_NUMBER), s.try_cast("double"))


def digit_score(src_stamp: Column | str, dst_stamp: Column | str) -> Column:
    """Source stamp minus target stamp, both read as numbers.

    This is the historical staleness score: one second across New Year
    weighs more than a whole year within it.
    """
    return stamp_as_number(src_stamp) - stamp_as_number(dst_stamp)


def seconds_score(src_stamp: Column | str, dst_stamp: Column | str) -> Column:
    """Elapsed seconds from the target's time to the source's (negative when older)."""
    return (stamp_epoch_seconds(src_stamp) - stamp_epoch_seconds(dst_stamp)).cast("double")


SCORES = {"digits": digit_score, "seconds": seconds_score}


def score_function(metric: str):
    try:
        return SCORES[metric]
    except KeyError:
        raise ValueError(f"unknown staleness metric {metric!r}; use one of {sorted(SCORES)}") from None
