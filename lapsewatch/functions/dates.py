"""Parsing of the mixed-format date text found in the raw exports.

Accepted shapes, tried in this order on the trimmed text:
``yyyy-MM-dd``; ``d/M/yyyy`` read day first, month first only when the day-first
reading is not a valid date; ``dd-MMM-yy`` with an English month abbreviation in
any case and the year taken as 20yy.  Anything else (null words, junk, impossible
dates) gives NULL, never an error, so one bad value cannot sink a job.

All day arithmetic is on DATE values: with day precision the floor of elapsed
days equals ``datediff``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_date(col: Column | str, month_first: bool = True) -> Column:
    """Mixed-format text to DATE (NULL when no pattern yields a valid date).

    ``month_first=False`` drops the month-first reading of slashed dates; type
    inference uses that stricter form.
    """
    s = F.trim(F.col(col) if isinstance(col, str) else col)
    read = lambda pattern: F.to_date(F.try_to_timestamp(s, F.lit(pattern)))
    # only patterns that the text's shape allows are tried: a failed attempt costs far more than a look at the text
    slashed = F.coalesce(read("d/M/yyyy"), read("M/d/yyyy")) if month_first else read("d/M/yyyy")
    unusual = F.when(s.rlike("^[0-9+-]"), F.when(s.contains("/"), slashed).when(s.rlike("[A-Za-z]"), read("dd-MMM-yy")).otherwise(read("yyyy-MM-dd")))
    return (F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z"), s.try_cast("date"))
             .when(s.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\\z"), _slashed_date(s, month_first))
             .when(s.rlike("^[0-9]{2}-[A-Za-z]{3}-[0-9]{2}\\z"), _named_month_date(s))
             .otherwise(unusual))


def _date_of(year: Column, month: Column, day: Column) -> Column:
    """DATE of three numbers given as text, NULL if there is no such day; much cheaper than reading by a pattern."""
    return F.concat_ws("-", year, month, day).try_cast("date")


def _slashed_date(s: Column, month_first: bool) -> Column:
    first, second, year = (F.substring_index(s, "/", 1), F.substring_index(F.substring_index(s, "/", 2), "/", -1), F.right(s, F.lit(4)))
    day_first = _date_of(year, second, first)
    return F.coalesce(day_first, _date_of(year, first, second)) if month_first else day_first


def _named_month_date(s: Column) -> Column:
    # each name starts at a multiple of four; a name that is not there gives month 0, which no date has
    place = F.instr(F.lit("    jan feb mar apr may jun jul aug sep oct nov dec"), F.lower(F.substring(s, 4, 3)))
    return _date_of(F.concat(F.lit("20"), F.right(s, F.lit(2))), F.floor(place / 4).cast("string"), F.left(s, F.lit(2)))


def to_day(col: Column | str) -> Column:
    """DATE/TIMESTAMP column to DATE (no parsing of text)."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def epoch_day(col: Column | str) -> Column:
    """Days since 1970-01-01 as an integer; exact for midpoint tests."""
    return F.unix_date(F.col(col) if isinstance(col, str) else col)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative when reversed)."""
    return F.datediff(F.col(later) if isinstance(later, str) else later,
                      F.col(earlier) if isinstance(earlier, str) else earlier)


# DuckDB form of the same parse, used by the SQL checks that sit beside queries.
DUCK_PARSE_DATE = (
    "coalesce(try_strptime(trim({x}), '%Y-%m-%d')::DATE,"
    " try_strptime(trim({x}), '%d/%m/%Y')::DATE,"
    " try_strptime(trim({x}), '%m/%d/%Y')::DATE,"
    " try_strptime(regexp_replace(trim({x}), '^([0-9]{{1,2}})-([A-Za-z]{{3}})-([0-9]{{2}})$', '\\1-\\2-20\\3'), '%d-%b-%Y')::DATE)"
)


def duck_date(x: str, month_first: bool = True) -> str:
    """DuckDB expression parsing column ``x`` like :func:`parse_date`."""
    sql = DUCK_PARSE_DATE.format(x=x)
    if not month_first:
        sql = sql.replace(f" try_strptime(trim({x}), '%m/%d/%Y')::DATE,", "")
    return sql
