"""Birth-date parsing and age in completed years, as built-in column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts the sources write birth dates in: a timestamp (history export) and a
# plain date (subject records).
BIRTH_TEXT_FORMATS = ("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd")
WHITE_SPACE = " \t\n\r\f\v"


def parse_birth_text(text: Column | str) -> Column:
    """DATE from birth-date text in one of the two layouts, surrounding white space ignored.

    Anything else (empty text, other layouts, impossible dates, NULL) gives NULL instead of
    failing the job.
    """
    trimmed = F.trim(F.col(text) if isinstance(text, str) else text, F.lit(WHITE_SPACE))
    return F.coalesce(*[
        F.try_to_timestamp(trimmed, F.lit(fmt)).cast("date") for fmt in BIRTH_TEXT_FORMATS
    ])


def as_of_column(as_of: dt.date | str | Column | None) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(dt.date.fromisoformat(str(as_of)))


def age_in_years(birth: Column | str, as_of: dt.date | str | Column | None = None) -> Column:
    """Completed years between a birth date and an as-of date.

    Year difference, less one when the as-of (month, day) comes before the birthday's. A
    29 February birthday therefore counts from 1 March in other years; a future birth
    date gives a negative age and a NULL birth date gives NULL.
    """
    b = F.col(birth) if isinstance(birth, str) else birth
    d = as_of_column(as_of)
    before_birthday = (F.month(d) * 100 + F.dayofmonth(d)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(d) - F.year(b) - before_birthday.cast("int")).cast("int")
