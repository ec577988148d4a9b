"""Parsing and checking whole numbers typed as text, as column expressions.

Entries are validated without raising: each parser returns the number or
NULL, and the jobs attach an error code per row.  Digits of any script
count (for example full-width digits); they are mapped to ASCII with one
``translate`` whose table is derived from the Unicode decimal-digit category.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskspark.functions.columns import col


def _decimal_digit_table() -> tuple[str, str]:
    """Every character of category Nd (other than ASCII digits) and the ASCII
    digit of its value, as the two arguments of ``translate``."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        ch = chr(cp)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _decimal_digit_table()

# White space that Python's int() strips: tab to carriage return, the four
# information separators, next line, and the Unicode separators (Z).
_SPACE = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]"
STRICT_DIGITS = r"\A\p{Nd}+\z"
LENIENT_INT = rf"\A{_SPACE}*[+-]?\p{{Nd}}+(_\p{{Nd}}+)*{_SPACE}*\z"
FACTORIAL_MAX = 20


def ascii_digits(c: str | Column) -> Column:
    """Map decimal digits of every script to '0'..'9'."""
    return F.translate(col(c), DIGITS_FROM, DIGITS_TO)


def is_digit_string(c: str | Column) -> Column:
    """Non-empty and every character a decimal digit; NULL input gives false."""
    return F.coalesce(col(c).rlike(STRICT_DIGITS), F.lit(False))


def digits_value(c: str | Column) -> Column:
    """The bigint of a digit string, NULL when it does not fit."""
    return ascii_digits(c).try_cast("bigint")


def is_lenient_int(c: str | Column) -> Column:
    """Optional surrounding white space, optional sign, digits with single
    underscores between them (the forms Python's int() accepts)."""
    return F.coalesce(col(c).rlike(LENIENT_INT), F.lit(False))


def lenient_int_value(c: str | Column) -> Column:
    """The bigint of a lenient integer, NULL when it does not fit."""
    stripped = F.regexp_replace(col(c), rf"\A{_SPACE}+|{_SPACE}+\z", "")
    return ascii_digits(F.regexp_replace(stripped, "_", "")).try_cast("bigint")


def is_power_of_two(n: str | Column) -> Column:
    """Whether n = 2^k for a whole k >= 1 (one bit set, n >= 2)."""
    n = col(n)
    return (n >= 2) & (F.bit_count(n) == 1)


def factorial(n: str | Column) -> Column:
    """n! for 0 <= n <= 20; NULL beyond, where it no longer fits a bigint."""
    n = col(n)
    return F.when(n.between(0, FACTORIAL_MAX), F.factorial(n.cast("int")))
