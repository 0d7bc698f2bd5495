"""Local-time features of pickup instants.

Pickup times are ``timestamp_ntz`` values holding UTC. Every expression here
works on ``timestamp_ntz`` only, so no result depends on the session time
zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter weekday names, indexed by Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ["Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat"]

# Fixed offset of the source's local time behind UTC, in hours.
FIXED_OFFSET_HOURS = -4

# Civil time zone of the trips, for the zone-aware option.
TRIP_ZONE = "America/New_York"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def shift_hours(ts: str | Column, hours: int = FIXED_OFFSET_HOURS) -> Column:
    """Add a fixed number of hours (negative to go back) to a timestamp_ntz."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(hours))


def to_zone(ts: str | Column, zone: str = TRIP_ZONE) -> Column:
    """Civil time in ``zone`` of a UTC instant held as timestamp_ntz (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts))


def day_of_week(local: str | Column) -> Column:
    """English three-letter weekday ('Mon' ... 'Sun') of a local timestamp_ntz."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    t = _col(local)
    return F.when(t.isNotNull(), F.element_at(names, F.dayofweek(t)))


def hour_of_day(local: str | Column) -> Column:
    """Hour 0-23 of a local timestamp_ntz."""
    return F.hour(_col(local)).cast("int")


def am_or_pm(hour: str | Column) -> Column:
    """'am' before noon, 'pm' from noon on; null for a null hour."""
    h = _col(hour)
    return F.when(h < 12, F.lit("am")).when(h >= 12, F.lit("pm"))


def ntz_micros(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a timestamp_ntz, from its calendar fields.

    Spark's timestamp differences pass through the session time zone, where
    some wall times do not exist; calendar fields of a timestamp_ntz never do.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = (F.date_part(F.lit("SECOND"), t) * 1_000_000).cast("bigint")
    return days * 86_400_000_000 + F.hour(t).cast("bigint") * 3_600_000_000 + F.minute(t).cast("bigint") * 60_000_000 + secs


def offset_hours(utc: str | Column, local: str | Column) -> Column:
    """Whole hours from a UTC instant to its civil time (-5 or -4 in New York)."""
    return ((ntz_micros(local) - ntz_micros(utc)) / 3_600_000_000).cast("int")


def with_time_parts(df, ts: str = "pickup_datetime", zone: str | None = None):
    """Add ``local_time``, ``day_of_week``, ``hour`` and ``am_or_pm`` columns.

    With ``zone=None`` local time is the fixed four-hour shift; otherwise the
    civil time of ``zone`` (and ``offset_hours`` is added too).
    """
    if zone is None:
        out = df.withColumn("local_time", shift_hours(ts))
    else:
        out = df.withColumn("local_time", to_zone(ts, zone)).withColumn(
            "offset_hours", offset_hours(ts, "local_time")
        )
    return (
        out.withColumn("day_of_week", day_of_week("local_time"))
        .withColumn("hour", hour_of_day("local_time"))
        .withColumn("am_or_pm", am_or_pm("hour"))
    )
