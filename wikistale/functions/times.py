"""Conversions between zone-less wall-clock timestamps (UTC) and instants.

Logs store UTC wall-clock values as ``timestamp_ntz``.  Watermarks and
stream windows need instants (``timestamp``).  These conversions use only
calendar fields and epoch arithmetic, so they do not depend on the session
time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = datetime(1970, 1, 1)


def ntz_epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a UTC wall-clock ``timestamp_ntz``."""
    return (
        F.unix_date(F.to_date(ts)).cast("bigint") * 86400
        + F.hour(ts).cast("bigint") * 3600
        + F.minute(ts).cast("bigint") * 60
        + F.second(ts).cast("bigint")
    )


def ntz_to_instant(ts: Column) -> Column:
    """The instant of a UTC wall-clock value (``timestamp``)."""
    return F.timestamp_seconds(ntz_epoch_seconds(ts))


def instant_to_ntz(ts: Column) -> Column:
    """The UTC wall-clock value (``timestamp_ntz``) of an instant."""
    return F.timestamp_add("SECOND", F.unix_seconds(ts), F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))
