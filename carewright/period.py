"""Measurement periods, as the measures ask for them.

A period is closed, at millisecond precision, in UTC: the default is calendar 2019, from
2019-01-01 00:00:00.000 to 2019-12-31 23:59:59.999.  A :class:`MeasurementPeriod` enters plans as
literals, so Catalyst folds them and pushes the comparisons down.  :class:`PeriodOfPatient` reads the
bounds from every row's patient key instead, so one plan serves any number of periods
(see :mod:`carewright.periods_view`).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

ONE_MS = dt.timedelta(milliseconds=1)


def ts_lit(t: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{t.strftime('%Y-%m-%d %H:%M:%S')}.{t.microsecond // 1000:03d}'")


def date_lit(d: dt.date) -> Column:
    return F.expr(f"DATE '{d.isoformat()}'")


class Period:
    """Tests and dates that follow from a period's two bounds."""

    def start_lit(self) -> Column:
        raise NotImplementedError

    def end_lit(self) -> Column:
        raise NotImplementedError

    def first_day(self) -> Column:
        return self.start_lit().cast("date")

    def last_day(self) -> Column:
        return self.end_lit().cast("date")

    def years_before_end(self, years: int) -> Column:
        """The end shifted back by calendar years; Feb 29 falls back to Feb 28."""
        return F.timestamp_add("YEAR", F.lit(-years), self.end_lit())

    def year_before_first_day(self) -> Column:
        return F.add_months(self.first_day(), -12)

    def days_between(self, day_col: Column) -> Column:
        """The day lies in the period's calendar days (null-safe: null is false)."""
        return F.coalesce(day_col.between(self.first_day(), self.last_day()), F.lit(False))

    def contains_days(self, interval: Column) -> Column:
        """Both local days of the interval lie within the period's days (``during day of``)."""
        return self.days_between(interval["start_day"]) & self.days_between(interval["end_day"])

    def overlaps(self, interval: Column) -> Column:
        """The closed interval shares an instant with the period; a null bound is unbounded,
        a null interval never overlaps."""
        starts_ok = interval["start_utc"].isNull() | (interval["start_utc"] <= self.end_lit())
        ends_ok = interval["end_utc"].isNull() | (interval["end_utc"] >= self.start_lit())
        return F.coalesce(interval.isNotNull() & starts_ok & ends_ok, F.lit(False))


@dataclass(frozen=True)
class MeasurementPeriod(Period):
    start: dt.datetime
    end: dt.datetime

    @classmethod
    def calendar_year(cls, year: int = 2019) -> "MeasurementPeriod":
        return cls(dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1) - ONE_MS)

    def start_lit(self) -> Column:
        return ts_lit(self.start)

    def end_lit(self) -> Column:
        return ts_lit(self.end)


class PeriodOfPatient(Period):
    """The period that a row's ``patient_id`` names, next to the patient."""

    def start_lit(self) -> Column:
        return F.col("patient_id.mp_start")

    def end_lit(self) -> Column:
        return F.col("patient_id.mp_end")


DEFAULT_PERIOD = MeasurementPeriod.calendar_year(2019)
