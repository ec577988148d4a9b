"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time

def utc_instant(text: str) -> Column:
    """A timestamp literal for an ISO date or date-time read as UTC.

    It is independent of the session time zone and folds to a constant, so a
    comparison against a bare column still reaches the Parquet scan.
    """
    value = _dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: str | Column) -> Column:
    return F.year(utc_date(ts))


def utc_month_label(ts: str | Column) -> Column:
    """'yyyy-MM' of an instant in UTC."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def cohort_month(d: str | Column) -> Column:
    """Year and month of a date as 'yyyy-MM'."""
    return F.date_format(col(d), "yyyy-MM")


def month_index(d: str | Column) -> Column:
    """12 x year + month, so differences count calendar months and ignore days."""
    d = col(d)
    return F.year(d) * 12 + F.month(d)


def months_on_book(opened: str | Column, later: str | Column) -> Column:
    """12 x year difference + month difference; 31 Jan to 1 Feb is 1."""
    return (month_index(later) - month_index(opened)).cast("int")


# ------------------------------------------------------------ rounding

def round_half_even(c: str | Column, digits: int) -> Column:
    """Half-to-even rounding of the scaled double, as NumPy rounds."""
    scale = float(10**digits)
    return F.rint(col(c) * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, digits: int) -> Column:
    """Half-away-from-zero rounding, as SQL ROUND does."""
    return F.round(col(c), digits)


# --------------------------------------------------------- null, clip

def nan_to_null(c: str | Column) -> Column:
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def clip(c: str | Column, lo: float, hi: float) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (unlike ``greatest``)."""
    c = col(c)
    return F.when(c < lo, F.lit(float(lo))).when(c > hi, F.lit(float(hi))).otherwise(c)


def trim_lower(c: str | Column) -> Column:
    """Lower-case text without surrounding white space, Unicode spaces included."""
    return F.lower(F.regexp_replace(col(c), r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


# ------------------------------------------------ keyed random numbers

_TWO_52 = float(2**52)


def keyed_uniform(seed: int, tag: str, *key: str | Column) -> Column:
    """Uniform in (0, 1) from md5('<seed>:<tag>:<key>'), first 13 hex digits.

    The draw depends only on the seed, the tag and the row's key, never on
    partitioning or row order, so every split and sample is reproducible.
    Several key columns are joined with ':'.
    """
    parts: list[Column] = [F.lit(f"{seed}:{tag}:")]
    for i, k in enumerate(key):
        if i:
            parts.append(F.lit(":"))
        parts.append(col(k).cast("string"))
    digest = F.md5(F.concat(*parts))
    h = F.conv(F.substring(digest, 1, 13), 16, 10).cast("long")
    return (h.cast("double") + F.lit(0.5)) / F.lit(_TWO_52)


def keyed_normal(seed: int, tag: str, *key: str | Column) -> Column:
    """Standard normal by Box-Muller on the uniforms of tags '<tag>1', '<tag>2'."""
    u1 = keyed_uniform(seed, f"{tag}1", *key)
    u2 = keyed_uniform(seed, f"{tag}2", *key)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


# ------------------------------------------------------------ formulas

def logistic_score(terms: dict[str, float], intercept: float = 0.0) -> Column:
    """Sigmoid of a linear form: 1 / (1 + exp(-(intercept + sum w x)))."""
    z = F.lit(float(intercept))
    for name, w in terms.items():
        z = z + F.lit(float(w)) * F.col(name)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def formula_pd(bureau_score: str | Column = "bureau_score", dti: str | Column = "dti",
               income: str | Column = "income") -> Column:
    """Formula default probability: sigmoid of
    0.007 (680 - bureau_score) + 3.5 dti - 0.0001 income."""
    b, d, i = col(bureau_score), col(dti), col(income)
    z = F.lit(0.007) * (F.lit(680.0) - b) + F.lit(3.5) * d - F.lit(0.0001) * i
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def threshold_label(p: str | Column, cutoff: float) -> Column:
    """1 when strictly above the cutoff, else 0; NULL stays NULL."""
    return (col(p) > F.lit(float(cutoff))).cast("int")
