"""Scalar column functions built from Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kwledger.schema import MONTHS


# A decimal number with an optional sign, fraction and exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def fold_keyword(col: Column | str) -> Column:
    """Full Unicode lower-casing; nothing else is normalised ('İ' -> 'i̇')."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def pack(columns: list[str]) -> Column:
    """Text or number columns as one text, equal exactly if all of them are, null equal to null; `unpack` reads it.

    In a shuffle the text takes about half the room of a dozen columns.
    """
    # Columns are parted by \x01; \x02 begins what stands for a null or for one of these two characters.
    text = [F.replace(F.replace(F.col(c).cast("string"), F.lit("\x02"), F.lit("\x02b")), F.lit("\x01"), F.lit("\x02a")) for c in columns]
    return F.concat_ws("\x01", *[F.coalesce(t, F.lit("\x02n")) for t in text])


def unpack(packed: str, columns: list[str]) -> list[Column]:
    """The columns of a text that `pack` made, as texts."""
    parts = F.split(F.col(packed), "\x01")
    text = lambda part: F.replace(F.replace(part, F.lit("\x02a"), F.lit("\x01")), F.lit("\x02b"), F.lit("\x02"))
    return [F.when(parts[i] != "\x02n", text(parts[i])).alias(c) for i, c in enumerate(columns)]


def trim_white(col: Column) -> Column:
    """Trim white space (any Unicode space) at both ends."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def month_number(month_text: Column) -> Column:
    """1..12 for an English three-letter month name in any case, else null."""
    months = F.array(*[F.lit(m.lower()) for m in MONTHS])
    pos = F.array_position(months, F.lower(month_text))
    return F.when(pos > 0, pos.cast("int"))


def month_start(year: Column, month_text: Column) -> Column:
    """First day of the month, or null when year or month is unusable."""
    m = month_number(month_text)
    y = year.cast("int")
    return F.when(y.between(1, 9999) & m.isNotNull(), F.make_date(y, m, F.lit(1)))


def month_index(year: Column, month_text: Column) -> Column:
    """Months since year 0, so that consecutive calendar months differ by one."""
    return year.cast("long") * 12 + (month_number(month_text) - 1).cast("long")


def header_month(header: Column) -> Column:
    """Characters 16-18 of a volume header such as 'Search Volume (Oct 2026)'."""
    return F.substring(header, 16, 3)


def header_year(header: Column) -> Column:
    """Characters 20-23 of a volume header, as a number."""
    text = F.substring(header, 20, 4)
    return F.when(text.rlike("^[0-9]{4}$"), text.cast("long"))


def header_period_ok(header: Column) -> Column:
    """True when the header carries a month name and a four-digit year."""
    return (
        header.isNotNull()
        & month_number(header_month(header)).isNotNull()
        & F.substring(header, 20, 4).rlike("^[0-9]{4}$")
    )


def parse_volume(text: Column) -> Column:
    """Parse a volume cell: struct(valid boolean, value bigint).

    Blank cells are valid and null. Otherwise the trimmed text must be a decimal
    number, optionally with an exponent, whose value is whole and fits a bigint:
    '1200', ' 300', '1200.0' and '1.2E3' pass; '1,200', 'n/a' and '<10' do not.
    """
    # Nearly all cells are blank or plain digits, which need no closer look.
    plain = text.rlike("^[0-9]{1,18}$")
    simple = text.isNull() | plain
    t = trim_white(F.when(~simple, text))
    blank = text.isNull() | F.coalesce(t == "", F.lit(False))
    value = F.when(plain, text.try_cast("bigint")).when(~simple, _whole_number(t))
    return F.struct(
        (blank | value.isNotNull()).alias("valid"),
        value.alias("value"),
    )


def _whole_number(t: Column) -> Column:
    """The value of a decimal number that is whole and fits a bigint, else null."""
    # Wholeness is read off the digits, as a decimal type would round small fractions away.
    fraction, exponent = F.regexp_extract(t, r"\.([0-9]*)", 1), F.regexp_extract(t, r"[eE](.*)$", 1)
    digits = F.concat(F.regexp_extract(t, r"^[+-]?([0-9]*)", 1), fraction)
    significant = F.regexp_replace(digits, "^0+|0+$", "")
    zeros = F.length(F.regexp_extract(digits, "(0*)$", 1))
    shift = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int")) - F.length(fraction) + zeros
    whole = F.concat(F.when(t.startswith("-"), "-").otherwise(""), significant, F.repeat(F.lit("0"), F.least(shift, F.lit(20))))
    return F.when(
        t.rlike(_NUMBER),
        F.when(significant == "", F.lit(0).cast("bigint")).when(shift >= 0, whole.try_cast("bigint")),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
