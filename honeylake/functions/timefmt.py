"""Time parsing, bucketing, rendering and activity-span labels (all UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from honeylake.schemas import INCIDENT_TIME_FORMAT, REPORT_TIME_FORMAT


def parse_incident_time(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss (UTC)' as a timestamp; NULL for any other form."""
    return F.try_to_timestamp(text, F.lit(INCIDENT_TIME_FORMAT))


def render(ts: Column) -> Column:
    """A timestamp as 'yyyy-MM-dd HH:mm:ss' text (NULL stays NULL)."""
    return F.date_format(ts, REPORT_TIME_FORMAT)


def hour_start(ts: Column) -> Column:
    return F.date_trunc("hour", ts)


def activity_duration(first: Column, last: Column) -> Column:
    """Length of an activity span as a label.

    Counts second, minute, hour and UTC-midnight boundaries crossed between
    the whole-second first and last times: under one second '0ms', then
    seconds, minutes, hours, else days. 10:59:50 to 11:01:05 is '2m'.
    """
    f = F.unix_seconds(first)
    last_s = F.unix_seconds(last)
    d_sec = last_s - f
    d_min = F.floor(last_s / 60) - F.floor(f / 60)
    d_hour = F.floor(last_s / 3600) - F.floor(f / 3600)
    d_day = F.floor(last_s / 86400) - F.floor(f / 86400)
    label = (F.when(d_sec < 1, F.lit("0ms"))
             .when(d_sec < 60, F.concat(d_sec.cast("string"), F.lit("s")))
             .when(d_min < 60, F.concat(d_min.cast("string"), F.lit("m")))
             .when(d_hour < 24, F.concat(d_hour.cast("string"), F.lit("h")))
             .otherwise(F.concat(d_day.cast("string"), F.lit("d"))))
    return F.when(first.isNotNull() & last.isNotNull(), label)
