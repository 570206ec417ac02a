"""Helpers for ``yyyy-MM`` month labels and month start dates, all independent of the session time zone."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schemas import DATE, TIMESTAMP

MONTH_LABEL_PATTERN = r"(?!0000)[0-9]{4}-(?:0[1-9]|1[0-2])"
# The monthly close runs at this hour on the first day of the following month.
CLOSING_HOUR = 2


def is_month_label(label: Column) -> Column:
    """Return whether ``label`` is a valid month in exactly ``yyyy-MM`` format."""
    return label.rlike(rf"\A{MONTH_LABEL_PATTERN}\z")


def month_to_date(label: Column) -> Column:
    """Convert a ``yyyy-MM`` label to the first day of that month, or null if the label is invalid."""
    return F.when(is_month_label(label), label.try_cast(DATE))


def month_key(moment: Column) -> Column:
    """Format a date or timestamp as a ``yyyy-MM`` label."""
    return F.date_format(moment.cast(DATE), "yyyy-MM")


def month_number(moment: Column) -> Column:
    """Return a sequential month index, for month differences and window range frames."""
    return F.year(moment) * 12 + F.month(moment)


def scheduled_close_time(month: Column) -> Column:
    """Return the timestamp of the scheduled close for ``month``."""
    return F.add_months(month, 1).cast(TIMESTAMP) + F.make_dt_interval(
        hours=F.lit(CLOSING_HOUR)
    )


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time zone-aware timestamp to the UTC ``TIMESTAMP_NTZ`` used by all tables."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_literal(datetime(1970, 1, 1))
    )


def date_literal(day: date) -> Column:
    return F.lit(day.isoformat()).cast(DATE)


def timestamp_literal(moment: datetime) -> Column:
    """Return a UTC ``TIMESTAMP_NTZ`` literal. A naive ``moment`` is assumed to be in UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return F.lit(moment.isoformat()).cast(TIMESTAMP)


def previous_month_label(day: date) -> str:
    """Return the label of the calendar month before the one containing ``day``."""
    return (day.replace(day=1) - timedelta(days=1)).isoformat()[:7]


def checked_month(label: str) -> str:
    """Return ``label`` unchanged, or raise ``ValueError`` if it is not a valid ``yyyy-MM`` month."""
    if not re.fullmatch(MONTH_LABEL_PATTERN, label):
        raise ValueError(f"Expected a month as yyyy-MM, got {label!r}")
    return label
