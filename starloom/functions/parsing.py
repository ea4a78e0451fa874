"""Column expressions that type and tidy feed text.

Every function here builds a JVM-side Spark ``Column``; nothing runs in
Python per row.  They are the scalar building blocks of the validation and
cleaning operators:

* ``whole_number`` - text to ``decimal(38,0)``, rounding half away from zero;
* ``money`` - text to ``decimal(12,2)``, null on junk or overflow;
* ``feed_date`` - text to a date under an explicit list of formats;
* ``trim_spaces`` / ``non_blank`` - trimming of U+0020 only, blank test.

Number text must be a plain decimal: optional sign, digits, optional
fraction, optional exponent, with white space around it allowed.  Anything
else (``1,000``, ``$45.00``, ``NaN``, ``0x1F``, ``1_000``) is null.  The cast
itself is ``try_cast`` so that ANSI mode never raises on feed data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.  Nothing else is accepted.
DIGITS_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
PLAIN_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

WHOLE_NUMBER_TYPE = "decimal(38,0)"
MONEY_TYPE = "decimal(12,2)"

# Date formats accepted by the order feed, each with a guard that the whole
# text must match before the formatter is tried: ISO-like year-month-day
# (month and day may be unpadded), US month/day/year, and day-month
# abbreviation-year (English, any case).
DEFAULT_DATE_FORMATS: tuple[tuple[str, str], ...] = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
    (r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$", "d-MMM-yyyy"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"


def strip_white_space(c: Column | str) -> Column:
    """Remove leading and trailing ASCII white space (tabs included)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and other
    white space are kept, matching the feed's cleaning rule."""
    return F.trim(_col(c))


def non_blank(c: Column | str) -> Column:
    """True when the space-trimmed text is neither null nor empty; never null."""
    return F.coalesce(trim_spaces(c) != F.lit(""), F.lit(False))


def _seldom(text: Column, parse: Callable[[Column], Column]) -> Column:
    """``parse(text)`` for the few values that need it.

    A row's expressions become one Java method, and the JVM runs a method of more
    than 8000 bytes of code without ever compiling it, many times slower.  The
    function given to ``transform`` stays out of that method."""
    return F.transform(F.array(text), parse)[0]


def _digits_at_both_ends(text: Column) -> Column:
    """True when the first and the last character are ASCII digits, so that a
    cast finds nothing to trim."""
    return text.between("0", "9~") & F.substring(text, -1, 1).between("0", "9")


def _match_decimal(c: Column, type_name: str) -> Column:
    """Casting takes time in proportion to the exponent.  A number with an
    exponent that outweighs its digits is therefore not cast: it is 0, or wider
    than any decimal."""
    text = strip_white_space(c)
    exponent = F.regexp_extract(text, r"[eE][+-]?0*([0-9]+)$", 1)
    outweighs = (F.length(exponent) > 9) | (exponent.try_cast("int") > F.length(text) + 100)
    vanishes = text.rlike(r"[eE]-|^[^1-9eE]*[eE]")
    with_exponent = F.when(~outweighs, text.try_cast(type_name)).when(vanishes, F.lit(0).cast(type_name))
    return F.when(text.rlike(DIGITS_PATTERN), text.try_cast(type_name)).when(text.rlike(PLAIN_NUMBER_PATTERN), with_exponent)


def whole_number(c: Column | str) -> Column:
    """Text to ``decimal(38,0)``: ``007`` gives 7, ``2.5`` gives 3, ``1e1``
    gives 10; null when not a plain number or wider than 38 digits."""
    text = _col(c)
    # Nearly all numbers are read as integers, several times faster than as decimals.
    short = F.when(_digits_at_both_ends(text), text.try_cast("bigint")).cast(WHOLE_NUMBER_TYPE)
    return F.coalesce(short, _seldom(text, lambda t: _match_decimal(t, WHOLE_NUMBER_TYPE)))


def money(c: Column | str) -> Column:
    """Text to ``decimal(12,2)``, rounded half away from zero; null when not
    a plain number or when the rounded value needs more than ten integer
    digits.  Money never passes through floating point."""
    text = _col(c)
    # A cast without patterns will do for text that is plainly a number.
    ascii_only = F.octet_length(text) == F.length(text)
    plain = _digits_at_both_ends(text) & ascii_only & ~text.contains("e") & ~text.contains("E")
    return F.coalesce(
        F.when(plain, text.try_cast(MONEY_TYPE)), _seldom(text, lambda t: _match_decimal(t, MONEY_TYPE))
    )


def feed_date(
    c: Column | str, formats: tuple[tuple[str, str], ...] = DEFAULT_DATE_FORMATS
) -> Column:
    """Text to a date when the whole text matches one of ``formats`` and the
    date exists (``2024-02-30`` is null).  No surrounding white space and no
    time part are accepted."""
    text = _col(c)
    # A cast reads the commonest form many times faster than a formatter does.
    dashes = (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    padded = (F.length(text) == 10) & _digits_at_both_ends(text) & dashes
    usual = [F.when(padded, text.try_cast("date"))] if formats[0] == DEFAULT_DATE_FORMATS[0] else []
    by_format = lambda t: F.coalesce(*[F.when(t.rlike(guard), F.try_to_date(t, fmt)) for guard, fmt in formats])
    return F.coalesce(*usual, _seldom(text, by_format))


def date_format_class(c: Column | str) -> Column:
    """Name the text format of a date value: null, invalid, iso (padded
    ``yyyy-MM-dd``), unpadded, slash or month_name."""
    text = _col(c)
    parsed = feed_date(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.lit("iso"))
        .when(text.rlike(DEFAULT_DATE_FORMATS[0][0]), F.lit("unpadded"))
        .when(text.rlike(DEFAULT_DATE_FORMATS[1][0]), F.lit("slash"))
        .otherwise(F.lit("month_name"))
    )


def ts_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive ``datetime``, independent of
    the Python process and session time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
