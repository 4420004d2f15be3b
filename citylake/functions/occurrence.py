"""Occurrence timestamps from a date text and a 24-hour ``HHMM`` time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from citylake.functions.parsing import yyyy_mm_dd


def _at(date: Column, hh: Column, mm: Column, ok: Column) -> Column:
    midnight = date.cast("timestamp_ntz")
    return F.when(ok, midnight + F.make_dt_interval(F.lit(0), hh, mm, F.lit(0)))


def occurrence_time(date_text, time_text) -> Column:
    """Zone-free occurrence timestamp.

    The time, trimmed, must be 1 to 4 digits; it is left-padded to ``HHMM``
    (``845`` is 08:45, ``5`` is 00:05). A NULL time is midnight. Hours above 23,
    minutes above 59, longer text or a date that is not yyyy-MM-dd give NULL.
    """
    d = yyyy_mm_dd(date_text)
    t = F.trim(F.col(time_text) if isinstance(time_text, str) else time_text)
    padded = F.lpad(t, 4, "0")
    hh = F.substring(padded, 1, 2).try_cast("int")
    mm = F.substring(padded, 3, 2).try_cast("int")
    ok_time = t.rlike(r"^[0-9]{1,4}\z") & (hh <= 23) & (mm <= 59)
    return F.when(t.isNull(), _at(d, F.lit(0), F.lit(0), F.lit(True))).otherwise(
        _at(d, hh, mm, F.coalesce(ok_time, F.lit(False)))
    )


def legacy_occurrence_time(date_text, time_text) -> Column:
    """The earlier slicing rule, kept for parity checks with old silver data.

    Hours are the first two characters and minutes the third and fourth, with
    no padding, so ``130`` reads as 13:00 and ``845`` is invalid.
    """
    d = yyyy_mm_dd(date_text)
    t = F.col(time_text) if isinstance(time_text, str) else time_text
    hs, ms = F.substring(t, 1, 2), F.substring(t, 3, 2)
    hh, mm = hs.try_cast("int"), ms.try_cast("int")
    ok_time = hs.rlike(r"^[0-9]{1,2}\z") & ms.rlike(r"^[0-9]{1,2}\z") & (hh <= 23) & (mm <= 59)
    return F.when(t.isNull(), _at(d, F.lit(0), F.lit(0), F.lit(True))).otherwise(
        _at(d, hh, mm, F.coalesce(ok_time, F.lit(False)))
    )
