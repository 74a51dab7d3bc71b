"""Text rules of the raw exports: blanks, null words, numbers written as text, status words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "no value" in the source systems (compared trimmed and lower-cased).
NULL_WORDS = ("", "na", "n/a", "-", "null")

# Status words that mean an active dealer record (trimmed, lower-cased).
ACTIVE_STATUS_WORDS = ("active", "valid", "approved", "yes", "1")

# Warranty words that mean an active warranty (trimmed, lower-cased).
ACTIVE_WARRANTY_WORDS = ("active", "valid", "yes", "1")

# Plain decimal number text: optional sign, digits with optional thousands commas, optional fraction.
NUMBER_PATTERN = r"^[+-]?((([0-9]{1,3}(,[0-9]{3})+)|[0-9]+)(\.[0-9]*)?|\.[0-9]+)$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """True for NULL or a null word (trimmed, any case)."""
    c = _c(col)
    return c.isNull() | F.lower(F.trim(c)).isin(*NULL_WORDS)


def clean_label(col: Column | str) -> Column:
    """Trimmed text with null words turned into NULL."""
    c = F.trim(_c(col))
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(c)


def parse_number(col: Column | str) -> Column:
    """Number text (sign, digits, optional thousands commas and decimals) to DOUBLE; else NULL."""
    s = F.trim(_c(col))
    ok = s.rlike(NUMBER_PATTERN)
    return F.when(ok, F.regexp_replace(s, ",", "").try_cast("double"))


def in_words(col: Column | str, words: tuple[str, ...]) -> Column:
    """1 when the trimmed, lower-cased text is one of ``words``, else 0 (NULL gives 0)."""
    return F.coalesce(F.lower(F.trim(_c(col))).isin(*words), F.lit(False)).cast("int")


# DuckDB forms used by the SQL checks.
def duck_number(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?((([0-9]{{1,3}}(,[0-9]{{3}})+)|[0-9]+)(\\.[0-9]*)?|\\.[0-9]+)')"
            f" THEN TRY_CAST(replace(trim({x}), ',', '') AS DOUBLE) END")


def duck_blank(x: str) -> str:
    return f"({x} IS NULL OR lower(trim({x})) IN ('', 'na', 'n/a', '-', 'null'))"


def safe_float(col: Column | str, digits: int = 4) -> Column:
    """Report value: NaN, infinities and NULL become 0.0, rounded to ``digits`` (half up)."""
    c = _c(col).cast("double")
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.round(F.when(bad, F.lit(0.0)).otherwise(c), digits)
