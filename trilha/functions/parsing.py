"""Parsers for the raw export formats.

The exports keep every value as text: day/month/year dates, amounts with a decimal
comma, ``HH:MM`` times, Portuguese display words for flags and enums.  Each parser
comes with an ``*_ok`` predicate that is false only for a non-null value that does
not parse, which is what sends a row to quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trilha.functions.text import fold_accents

# Optional minus, digits, optionally a decimal comma and digits.
AMOUNT_PATTERN = r"^-?[0-9]+(,[0-9]+)?$"
# Day and month of one or two digits, four-digit year.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
INT_PATTERN = r"^-?[0-9]+$"
TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decimal_comma(c: Column | str) -> Column:
    """``"12,5"`` → 12.5; anything outside the amount pattern gives null."""
    c = _col(c)
    return F.when(c.rlike(AMOUNT_PATTERN), F.replace(c, F.lit(","), F.lit(".")).try_cast("double"))


def amount_ok(c: Column | str) -> Column:
    c = _col(c)
    return c.isNull() | c.rlike(AMOUNT_PATTERN)


def day_first_date(c: Column | str) -> Column:
    """Day/month/year with one- or two-digit day and month; impossible dates give null."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "d/M/yyyy"))


def date_ok(c: Column | str) -> Column:
    return _col(c).isNull() | day_first_date(c).isNotNull()


def parse_int(c: Column | str) -> Column:
    """An integer code (negative placeholders such as -1 and -3 included)."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def int_ok(c: Column | str) -> Column:
    return _col(c).isNull() | parse_int(c).isNotNull()


def issue_timestamp(date: Column | str, time: Column | str) -> Column:
    """A day-first date and an ``H:M`` time as a timestamp without zone; null if either is null."""
    d, t = _col(date), _col(time)
    parsed = F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit("d/M/yyyy H:m"))
    return F.when(d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN), parsed).cast("timestamp_ntz")


def timestamp_ok(date: Column | str, time: Column | str) -> Column:
    """A non-null date must parse; so must a non-null time (hours 0-23, minutes 0-59)."""
    d, t = _col(date), _col(time)
    time_valid = t.rlike(TIME_PATTERN) & F.try_to_timestamp(t, F.lit("H:m")).isNotNull()
    return date_ok(d) & (t.isNull() | time_valid)


def flag(c: Column | str, token: str) -> Column:
    """True exactly for ``token`` (case-sensitive, untrimmed); anything else, null included, is false."""
    return _col(c).eqNullSafe(F.lit(token))


def status_code(c: Column | str) -> Column:
    """Trip status: upper case, spaces to '_', 'Ã' to 'A' (``Não realizada`` → ``NAO_REALIZADA``)."""
    return F.translate(F.upper(_col(c)), " Ã", "_A")


def enum_code(c: Column | str) -> Column:
    """Upper case, accents folded, each space to '_', nothing trimmed (`` Aéreo`` → ``_AEREO``)."""
    return F.translate(fold_accents(F.upper(_col(c))), " ", "_")


def payment_type_code(c: Column | str) -> Column:
    """As :func:`enum_code`, and ':' removed (``Serviço correlato: seguro`` → ``SERVICO_CORRELATO_SEGURO``)."""
    return F.translate(fold_accents(F.upper(_col(c))), " :", "_")
