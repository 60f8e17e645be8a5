"""Day-first date handling.

Stored dates are text. Most are ``dd/mm/yyyy``; some are unpadded ``d/m/yyyy`` and some ISO
``yyyy-mm-dd``. Every job reads them through :func:`parse_day_first`, so one rule decides what
a date is everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first text: one or two digits for day and month, four for the year.
DAY_FIRST_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# ISO calendar date.
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Unicode white space: tab to carriage return, space, next line, no-break space, ogham space
# mark, en quad to hair space, line and paragraph separators, narrow no-break space, medium
# mathematical space and ideographic space (the set Java's \s matches in Unicode mode).
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x20\x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode white space included.

    Spark's ``trim`` only removes U+0020; this strips every character of ``WHITE_SPACE``
    (tabs, no-break spaces and the other Unicode space characters) with a plain character
    scan, no regular expression.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def parse_day_first(text: Column | str) -> Column:
    """Read stored date text as a calendar date, day first, else ISO.

    The text is trimmed first. Anything that does not name an existing day (day 32,
    31/02, empty text, other forms) becomes NULL instead of raising under ANSI mode. The
    pattern test only guards the shape (four-digit year, digits only); the calendar check
    is Spark's strict date parser, so every row costs one match and one parse.
    """
    t = strip_ws(text)
    return (
        F.when(t.rlike(DAY_FIRST_PATTERN), F.try_to_date(t, "d/M/yyyy"))
        .when(t.rlike(ISO_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))
    )


def format_day_first(d: Column | str) -> Column:
    """Render a date as ``dd/mm/yyyy``, the form used in report titles and subjects."""
    return F.date_format(_col(d), "dd/MM/yyyy")


def dated_title(prefix: str, run_date: Column) -> Column:
    """A report title stamped with the run date, e.g. ``'Restricted listings - 31/01/2025'``."""
    return F.concat(F.lit(prefix), F.lit(" - "), format_day_first(run_date))
