"""Lenient value parsing: text cells to numbers and dates, NaN to NULL.

Landed spreadsheets and exports hold numbers padded with spaces, written in
scientific notation or replaced by error texts (``n/a``, ``#DIV/0!``).  These
builders turn such text into typed values and anything unreadable into NULL,
so a bad cell never fails a job or drops its row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Plain or scientific decimal notation; NaN and Infinity spellings are not numbers.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"
PLAIN_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"
SERIAL_DAY_PATTERN = r"^[0-9]{1,7}$"
# Workbook serial day numbers count from this day; 2958465 is 9999-12-31.
SERIAL_DAY_EPOCH = "1899-12-30"
MAX_SERIAL_DAY = 2958465


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """``df.withColumns(columns)``, with each value computed once per row.

    Spark repeats a column's expression in every filter on it; the output of a generator is kept.
    """
    values = F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))
    kept = [name for name in df.columns if name not in columns]
    return df.select(*kept, F.inline(values)).select(*dict.fromkeys([*df.columns, *columns]))


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces and tabs included."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def null_nan(c: Column | str) -> Column:
    """A double with NaN turned into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def text_to_double(c: Column | str) -> Column:
    """A trimmed text cell as a double; any other text gives NULL."""
    plain, s = _col(c), strip_text(c)
    # Most cells need no trimming.
    return F.when(plain.rlike(NUMBER_PATTERN), plain.try_cast("double")).when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def text_to_date(c: Column | str) -> Column:
    """A trimmed text cell as a date.

    Accepted: ``yyyy-MM-dd`` optionally followed by `` HH:mm:ss``, ``dd/MM/yyyy``,
    or a whole number n meaning 1899-12-30 plus n days.  Impossible dates and
    anything else give NULL.
    """
    s = strip_text(c)
    day = F.try_to_date(F.substring(s, 1, 10), "yyyy-MM-dd")
    clock = F.try_make_timestamp_ntz(
        F.lit(2000), F.lit(1), F.lit(1),
        F.substring(s, 12, 2).try_cast("int"), F.substring(s, 15, 2).try_cast("int"), F.substring(s, 18, 2).try_cast("int"),
    )
    iso = F.when(
        s.rlike(ISO_DATE_PATTERN),
        F.when(F.length(s) == 10, day).when(clock.isNotNull(), day),
    )
    day_first = F.when(s.rlike(DAY_FIRST_DATE_PATTERN), F.try_to_date(s, "dd/MM/yyyy"))
    serial_n = s.try_cast("int")
    serial = F.when(
        s.rlike(SERIAL_DAY_PATTERN) & (serial_n <= MAX_SERIAL_DAY),
        F.date_add(F.lit(SERIAL_DAY_EPOCH).cast("date"), serial_n),
    )
    plain = _col(c)
    # Most cells are plain dates and need no trimming.
    return F.when(plain.rlike(PLAIN_DATE_PATTERN), F.try_to_date(plain, "yyyy-MM-dd")).otherwise(F.coalesce(iso, day_first, serial))


def local_minute_time(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm`` local wall time to a timestamp without zone, built from
    its fields so no session time zone is involved; impossible times give NULL."""
    s = _col(c)

    def part(start: int, n: int) -> Column:
        return F.substring(s, start, n).try_cast("int")

    return F.when(
        s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), F.lit(0)),
    )


def utc_instant(text: str) -> Column:
    """A literal instant; text without an offset is read as UTC, whatever the session zone."""
    has_zone = text.endswith("Z") or "+" in text[10:] or text[10:].count("-") > 0
    return F.lit(text if has_zone else text + "Z").cast("timestamp")


def first_int(c: Column | str) -> Column:
    """The first run of ASCII digits in a text, as an integer (NULL if none or too large)."""
    digits = F.regexp_extract(_col(c), r"([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def regex_group_or(c: Column | str, pattern: str, default: str | None) -> Column:
    """Group 1 of the first match of ``pattern``, or ``default`` when nothing matches."""
    found = F.regexp_extract(_col(c), pattern, 1)
    hit = _col(c).rlike(pattern)
    return F.when(hit, found).otherwise(F.lit(default))
