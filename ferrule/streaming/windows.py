"""Event-time windows aligned to the Unix epoch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_time(c: str | Column) -> Column:
    """An event-time column usable by watermarks (``timestamp``, not ``timestamp_ntz``).

    Wall-clock values are read in the session's time zone.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("timestamp")


def tumbling(ts: str | Column, seconds: int) -> Column:
    """``[start, start + seconds)`` windows starting on multiples of ``seconds``."""
    return F.window(ts, f"{seconds} seconds")


def sliding_ending_on_ticks(ts: str | Column, length: int, slide: int) -> Column:
    """``length``-second windows whose ends fall on multiples of ``slide`` seconds.

    Spark starts sliding windows at ``startTime + k * slide``; an offset of
    ``(-length) mod slide`` moves the window ends onto the epoch-aligned ticks.
    """
    offset = (-length) % slide
    return F.window(ts, f"{length} seconds", f"{slide} seconds", f"{offset} seconds")


def epoch_millis(c: str | Column) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_millis(col)
