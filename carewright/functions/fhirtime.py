"""FHIR date and time values as closed millisecond intervals.

A FHIR ``date``/``dateTime``/``instant`` may be partial (``2019``, ``2019-05``, ``2019-05-04``)
or carry a UTC offset.  Each value becomes an *interval* struct::

    struct<start_utc, end_utc: timestamp_ntz, start_day, end_day: date>

``start_utc``/``end_utc`` are UTC wall-clock instants at millisecond precision, closed at both
ends: a partial value spans its first to last millisecond, a full dateTime has equal bounds.
``start_day``/``end_day`` are calendar days in the value's own offset, which the day-precision
comparisons of the measures use.  A value without an offset is read as UTC.  Sub-millisecond
digits are dropped.  Unreadable text gives a null interval.

Everything is built from JVM-side built-ins (regular expressions, casts, timestamp arithmetic),
so no text leaves the JVM, and it is independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# year, month, day, hour, minute, second, fraction, offset
_PATTERN = (
    r"^(\d{4})(?:-(\d{2})(?:-(\d{2})(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?"
    r"(Z|[+-]\d{2}:\d{2})?)?)?)?$"
)

INTERVAL_FIELDS = ("start_utc", "end_utc", "start_day", "end_day")
_MS_PER_DAY_MINUS_ONE = 86_399_999


def _group(s: Column, i: int) -> Column:
    return F.nullif(F.regexp_extract(s, _PATTERN, i), F.lit(""))


def null_interval() -> Column:
    return F.lit(None).cast(
        "struct<start_utc:timestamp_ntz,end_utc:timestamp_ntz,start_day:date,end_day:date>"
    )


def make_interval(start_utc: Column, end_utc: Column, start_day: Column, end_day: Column) -> Column:
    return F.struct(
        start_utc.cast("timestamp_ntz").alias("start_utc"),
        end_utc.cast("timestamp_ntz").alias("end_utc"),
        start_day.cast("date").alias("start_day"),
        end_day.cast("date").alias("end_day"),
    )


def _end_of_day(day: Column) -> Column:
    return F.timestamp_add("MILLISECOND", F.lit(_MS_PER_DAY_MINUS_ONE), day.cast("timestamp_ntz"))


def let(value: Column, body) -> Column:
    """Bind ``value`` once and evaluate ``body(value)``: keeps shared sub-expressions from being
    copied into every place that uses them."""
    return F.transform(F.array(value), body)[0]


_PARTS = ("year", "month", "day", "hour", "minute", "second", "frac", "offset")


def _finish_point(q: Column) -> Column:
    start_day = F.to_date(q["t"])
    end_day = (
        F.when(q["has_time"] | q["day"].isNotNull(), start_day)
        .when(q["month"].isNotNull(), F.last_day(start_day))
        .otherwise(F.date_sub(F.add_months(start_day, 12), 1))
    )
    local_end = F.when(q["has_time"], q["t"]).otherwise(_end_of_day(end_day))
    neg = -q["off"]
    return F.when(q["t"].isNull(), null_interval()).otherwise(
        make_interval(F.timestamp_add("MINUTE", neg, q["t"]), F.timestamp_add("MINUTE", neg, local_end), start_day, end_day)
    )


def _point_from_parts(p: Column) -> Column:
    has_time = p["hour"].isNotNull()
    millis = F.rpad(F.substring(F.coalesce(p["frac"], F.lit("")), 1, 3), 3, "0")
    text = F.concat(
        p["year"], F.lit("-"), F.coalesce(p["month"], F.lit("01")), F.lit("-"), F.coalesce(p["day"], F.lit("01")),
        F.lit(" "), F.coalesce(p["hour"], F.lit("00")), F.lit(":"), F.coalesce(p["minute"], F.lit("00")),
        F.lit(":"), F.coalesce(p["second"], F.lit("00")), F.lit("."), millis,
    )
    off = p["offset"]
    offset_minutes = F.when(off.isNull() | (off == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(off, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(off, 2, 2).cast("int") * 60 + F.substring(off, 5, 2).cast("int"))
    )
    q = F.struct(
        text.try_cast("timestamp_ntz").alias("t"),
        offset_minutes.alias("off"),
        has_time.alias("has_time"),
        p["month"].alias("month"),
        p["day"].alias("day"),
    )
    return let(q, _finish_point)


def point(value: Column) -> Column:
    """Interval of one FHIR date/dateTime/instant string (null if absent or unreadable)."""
    s = F.trim(value)
    parts = F.struct(*[_group(s, i).alias(n) for i, n in enumerate(_PARTS, start=1)])
    return let(parts, _point_from_parts)


def present_point(value: Column) -> Column:
    """Like ``point``, but a value that is present and unreadable gives an interval without bounds."""
    unknown = make_interval(*[F.lit(None)] * len(INTERVAL_FIELDS))
    return F.when(value.isNotNull(), F.coalesce(point(value), unknown))


def period(p: Column) -> Column:
    """Interval of a FHIR Period struct<start, end>: start's first and end's last millisecond.

    A missing bound stays null (unbounded); a missing Period gives a null interval.
    """
    both = F.struct(point(p["start"]).alias("lo"), point(p["end"]).alias("hi"))
    joined = let(
        both,
        lambda b: make_interval(b["lo"]["start_utc"], b["hi"]["end_utc"], b["lo"]["start_day"], b["hi"]["end_day"]),
    )
    return F.when(p.isNotNull(), joined).otherwise(null_interval())


def _add_units(day: Column, amount: Column, unit: Column) -> Column:
    """``day`` plus a whole calendar quantity (years, months, weeks or days)."""
    n = F.floor(amount).cast("int")
    u = F.lower(F.trim(unit))
    return (
        F.when(u.isin("a", "year", "years", "yr"), F.add_months(day, n * 12))
        .when(u.isin("mo", "month", "months"), F.add_months(day, n))
        .when(u.isin("wk", "week", "weeks"), F.date_add(day, n * 7))
        .when(u.isin("d", "day", "days"), F.date_add(day, n))
        .when(u.isNull(), F.add_months(day, n * 12))
    )


def age_interval(quantity: Column, birth_date: Column) -> Column:
    """Age ``a`` as ``[birth + a, birth + a + 1 year - 1 ms]``, whatever its unit, from the birth date's first day."""
    return range_interval(quantity, quantity, birth_date)


def range_interval(low: Column, high: Column, birth_date: Column) -> Column:
    """Range of ages as ``[birth + low, birth + high + 1 year - 1 ms]``, whatever their units."""
    days = F.struct(
        _add_units(birth_date, low["value"], F.coalesce(low["unit"], low["code"])).alias("lo"),
        F.date_sub(F.add_months(_add_units(birth_date, high["value"], F.coalesce(high["unit"], high["code"])), 12), 1).alias("hi"),
    )

    def body(d: Column) -> Column:
        ok = d["lo"].isNotNull() & d["hi"].isNotNull()
        return F.when(ok, make_interval(d["lo"].cast("timestamp_ntz"), _end_of_day(d["hi"]), d["lo"], d["hi"])).otherwise(
            null_interval()
        )

    return F.when(birth_date.isNotNull() & low.isNotNull() & high.isNotNull(), let(days, body)).otherwise(null_interval())


def choice(kinds_and_values: list[tuple[str, Column, Column]]) -> Column:
    """First present alternative of a choice element as ``struct<kind, interval>``.

    ``kinds_and_values`` lists ``(kind, presence, interval)`` in priority order.
    """
    kind = F.lit(None).cast("string")
    ivl = null_interval()
    for name, present, interval in reversed(kinds_and_values):
        kind = F.when(present, F.lit(name)).otherwise(kind)
        ivl = F.when(present, interval).otherwise(ivl)
    return F.struct(kind.alias("kind"), ivl.alias("interval"))


def whole_years(birth: Column, as_of: Column) -> Column:
    """Whole calendar years from ``birth`` to ``as_of`` (anniversary must be reached)."""
    return F.timestamp_diff("YEAR", birth, as_of).cast("int")


def whole_months(birth: Column, as_of: Column) -> Column:
    return F.timestamp_diff("MONTH", birth, as_of).cast("int")
