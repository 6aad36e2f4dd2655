"""Start-date parsing: complete partial dates, reject impossible or foreign forms.

Accepted forms, judged after removing edge spaces: ``yyyy`` (January 1),
``yyyy-m[m]`` (day 1) and ``yyyy-m[m]-d[d]`` optionally followed by ``T`` or a
space and anything after it.  An impossible day or month gives NULL, as does
every other form (``14/03/2019``, ``20190314``, ``March 2019``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinstar.functions.cleaning import clean_value

_DAY = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?=[T ]|\z)"
_MONTH = r"\A[0-9]{4}-[0-9]{1,2}\z"
_YEAR = r"\A[0-9]{4}\z"
# The date part of an accepted form, without any time suffix; no match for any other form.
_DATE_PART = f"{_DAY}|{_MONTH}|{_YEAR}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_start_date(c: str | Column, already_clean: bool = False) -> Column:
    """DATE from a raw or cleaned start-date text; NULL for placeholders and bad input."""
    text = _col(c) if already_clean else clean_value(_col(c), "start_date")
    # The lenient conversion completes partial dates and yields NULL for impossible ones and for "".
    return F.try_to_date(F.regexp_extract(text, _DATE_PART, 0))


def date_form(c: str | Column) -> Column:
    """Classify a raw start-date text: day, month, year, missing or invalid."""
    text = clean_value(_col(c), "start_date")
    parsed = parse_start_date(text, already_clean=True)
    return (
        F.when(text.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("invalid"))
        .when(text.rlike(_DAY), F.lit("day"))
        .when(text.rlike(_MONTH), F.lit("month"))
        .otherwise(F.lit("year"))
    )


def date_key(c: str | Column) -> Column:
    """Integer yyyymmdd of a date; NULL for a NULL date."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
