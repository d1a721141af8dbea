"""Defaults for run parameters, derived from the data when not given."""

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUN_HOURS = (0, 4, 8, 12, 16, 20)  # the intake runs every four hours, UTC
RUN_MINUTE = 30  # and stamps its rows at half past the run hour


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def latest_landed_date(files: DataFrame) -> _dt.date | None:
    """The most recent landed date present: the day a daily run would process."""
    return files.agg(F.max("landed_date")).first()[0]


def day_stamp(landed_date) -> _dt.datetime:
    """The stamp of the run that closes a landed date: next day, 00:30 UTC.

    Distinct for every date and increasing with it.
    """
    d = as_date(landed_date) + _dt.timedelta(days=1)
    return _dt.datetime(d.year, d.month, d.day, 0, RUN_MINUTE, tzinfo=_dt.timezone.utc)


def next_run_stamp(after: _dt.datetime | None) -> _dt.datetime:
    """The first four-hourly run stamp strictly after ``after`` (UTC)."""
    if after is None:
        return _dt.datetime(1970, 1, 1, 0, RUN_MINUTE, tzinfo=_dt.timezone.utc)
    if after.tzinfo is None:
        after = after.replace(tzinfo=_dt.timezone.utc)
    after = after.astimezone(_dt.timezone.utc)
    day = _dt.datetime(after.year, after.month, after.day, tzinfo=_dt.timezone.utc)
    for d in (0, 1):
        for h in RUN_HOURS:
            cand = day + _dt.timedelta(days=d, hours=h, minutes=RUN_MINUTE)
            if cand > after:
                return cand
    raise AssertionError("unreachable")


def max_timestamp(*frames_and_columns) -> _dt.datetime | None:
    """Greatest value over (frame, column) pairs, each a one-row aggregate."""
    best = None
    for df, column in frames_and_columns:
        micros = df.agg(F.max(F.unix_micros(F.col(column)))).first()[0]
        if micros is not None and (best is None or micros > best):
            best = micros
    if best is None:
        return None
    return _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc) + _dt.timedelta(microseconds=best)
