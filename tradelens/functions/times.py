"""Stored wall-clock times as instants, whatever the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(stored: Column) -> Column:
    """The instant of a ``timestamp_ntz`` read as UTC."""
    return F.concat(stored.cast("string"), F.lit("Z")).cast("timestamp")


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall-clock time of an instant, to the second, as a ``timestamp_ntz``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(secs=F.unix_seconds(instant).cast("decimal(18,6)"))
