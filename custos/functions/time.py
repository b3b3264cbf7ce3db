"""Time expressions for audit records.

Audit events carry their event time as epoch milliseconds and their delivery
date inside the file path (``.../date=YYYY-MM-DD/...``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from custos.functions.text import ColumnOrName, _col


def epoch_ms_to_timestamp(c: ColumnOrName) -> Column:
    """Epoch milliseconds to a TIMESTAMP instant (UTC), kept to the millisecond."""
    return F.timestamp_millis(_col(c))


def epoch_ms_to_utc_date(c: ColumnOrName) -> Column:
    """The UTC calendar date of an epoch-millisecond instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(_col(c) / F.lit(86_400_000)).cast("int"))


def epoch_ms_to_local(c: ColumnOrName, zone: str) -> Column:
    """Epoch milliseconds to the wall-clock time in ``zone``, as TIMESTAMP_NTZ.

    Daylight-saving transitions follow the zone's rules (Java time-zone data).
    """
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _utc_ntz(_col(c)))


def _utc_ntz(c: Column) -> Column:
    # The instant as a UTC wall-clock TIMESTAMP_NTZ, exact to the millisecond and
    # independent of the session time zone: epoch + c milliseconds.
    seconds = (c.cast("decimal(20,0)") / F.lit(1000)).cast("decimal(18,6)")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=seconds)


def date_from_path(c: ColumnOrName) -> Column:
    """The ``date=YYYY-MM-DD`` component of a delivery path, as DATE (NULL if absent)."""
    text = F.regexp_extract(_col(c), r"date=(\d{4}-\d{2}-\d{2})", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))
