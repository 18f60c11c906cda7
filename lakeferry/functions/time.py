"""Registration time and calendar helpers."""

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def registration_time(run_ts: _dt.datetime | None = None) -> _dt.datetime:
    """One naive local registration time per run.

    An injected ``run_ts`` is returned unchanged (any zone is dropped without
    conversion), so a rerun stamps the same value; otherwise the local wall
    clock is read once, at the start of the run.
    """
    if run_ts is None:
        return _dt.datetime.now()
    return run_ts.replace(tzinfo=None)


def ntz_literal(ts: _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, free of the session time zone."""
    return F.lit(ts.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))
