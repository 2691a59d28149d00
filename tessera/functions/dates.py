"""Date and time expressions: day-first parsing, month buckets, calendars."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions.text import WHITESPACE_CLASS, stripped_text

_DATE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
_TIMESTAMP = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
_PADDED_TIMESTAMP = rf"^{WHITESPACE_CLASS}*{_TIMESTAMP[1:-1]}{WHITESPACE_CLASS}*$"

# Full month and weekday names for the calendar dimension, per language.
MONTH_NAMES = {
    "en": ["January", "February", "March", "April", "May", "June", "July",
           "August", "September", "October", "November", "December"],
    "pt": ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
           "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"],
}
# Weekday names from Monday (ISO weekday 1) to Sunday (7).
WEEKDAY_NAMES = {
    "en": ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"],
    "pt": ["Segunda-feira", "Terça-feira", "Quarta-feira", "Quinta-feira", "Sexta-feira",
           "Sábado", "Domingo"],
}


def parse_day_first_date(c: Column | str, stripped: bool = False) -> Column:
    """'d/M/yyyy' text to a date; impossible or other forms give NULL.

    The matched text is rewritten in ISO order and cast, which rejects
    impossible dates such as 31/02.
    """
    s = stripped_text(c, stripped)
    return F.when(s.rlike(_DATE), F.regexp_replace(s, _DATE, "$3-$2-$1").try_cast("date"))


def parse_day_first_timestamp(c: Column | str, stripped: bool = False) -> Column:
    """'d/M/yyyy H:mm:ss' text to a timestamp without time zone.

    The value is taken as written, with no zone shift. A date without a
    time, ISO order or an impossible date or time gives NULL.
    """
    s = stripped_text(c, stripped)
    iso = F.regexp_replace(s, _TIMESTAMP, "$3-$2-$1 $4:$5:$6")
    return F.when(s.rlike(_TIMESTAMP), iso.try_cast("timestamp_ntz"))


def is_day_first_timestamp(c: Column | str) -> Column:
    """Whether ``parse_day_first_timestamp`` gives a value."""
    text = F.col(c) if isinstance(c, str) else c
    iso = F.regexp_replace(text, _PADDED_TIMESTAMP, "$3-$2-$1 $4:$5:$6")
    return F.coalesce(text.rlike(_PADDED_TIMESTAMP) & iso.try_cast("timestamp_ntz").isNotNull(), F.lit(False))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(c.cast("date"), "month")


def timestamp_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.expr(f"TIMESTAMP_NTZ '{value:%Y-%m-%d %H:%M:%S}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"DATE '{value:%Y-%m-%d}'")


def add_months(d: dt.date, n: int) -> dt.date:
    """Shift a first-of-month date by ``n`` months."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)


def trailing_month_window(as_of: dt.date, months: int = 3) -> tuple[dt.date, dt.date]:
    """Half-open bounds of the ``months`` complete months before ``as_of``.

    The month of ``as_of`` is excluded: 2026-01-15 gives [2025-10-01, 2026-01-01).
    """
    end = dt.date(as_of.year, as_of.month, 1)
    return add_months(end, -months), end


def month_index(c: Column | str, start: dt.date) -> Column:
    """Whole months from ``start`` (a first-of-month date) to the value's month."""
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(c) - start.year) * 12 + (F.month(c) - start.month)


def calendar_days(start: Column, end: Column) -> Column:
    """One array element per day from ``start`` to ``end``, both included."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def calendar_columns(d: Column | str, language: str = "en") -> dict[str, Column]:
    """Calendar attributes of a date: ISO week and weekday within the calendar year."""
    d = F.col(d) if isinstance(d, str) else d
    months = F.array(*[F.lit(m) for m in MONTH_NAMES[language]])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_NAMES[language]])
    iso_weekday = F.weekday(d) + 1
    return {
        "sk_tempo": (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int"),
        "dat_completa": d,
        "num_ano": F.year(d).cast("smallint"),
        "num_semestre": F.when(F.month(d) <= 6, 1).otherwise(2).cast("smallint"),
        "num_trimestre": F.quarter(d).cast("smallint"),
        "num_mes": F.month(d).cast("smallint"),
        "des_mes": F.element_at(months, F.month(d)),
        "num_semana_ano": F.weekofyear(d).cast("smallint"),
        "num_dia_mes": F.dayofmonth(d).cast("smallint"),
        "num_dia_semana": iso_weekday.cast("smallint"),
        "des_dia_semana": F.element_at(weekdays, iso_weekday),
        "flg_fim_semana": iso_weekday >= 6,
    }
