"""Birth dates written month first (``M/d/yyyy``), ages as of a fixed month, and fixed-point text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One or two digits for month and day, four for the year.
DATE_SHAPE = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(dob: Column) -> tuple[Column, Column, Column]:
    m = F.regexp_extract(dob, DATE_SHAPE, 1).try_cast("int")
    d = F.regexp_extract(dob, DATE_SHAPE, 2).try_cast("int")
    y = F.regexp_extract(dob, DATE_SHAPE, 3).try_cast("int")
    return m, d, y


def _days_in_month(m: Column, y: Column) -> Column:
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    return (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def birth_date_problem(dob: Column | str) -> Column:
    """Why a birth-date text is unusable: 'missing', 'malformed', 'impossible', or null when fine."""
    t = _col(dob)
    m, d, y = _parts(t)
    shaped = t.rlike(DATE_SHAPE)
    real = (m >= 1) & (m <= 12) & (d >= 1) & (d <= _days_in_month(m, y))
    return (
        F.when(t.isNull() | (F.trim(t) == ""), F.lit("missing"))
        .when(~shaped, F.lit("malformed"))
        .when(~real, F.lit("impossible"))
    )


def birth_date(dob: Column | str) -> Column:
    """The DATE of a ``M/d/yyyy`` text that names a real calendar day, else null. Never raises."""
    t = _col(dob)
    m, d, y = _parts(t)
    return F.when(birth_date_problem(t).isNull(), F.make_date(y, m, d))


def age_years(born: Column | str, as_of_year: int = 2016) -> Column:
    """Whole years: the as-of year minus the birth year (INT); null for a null date."""
    return (F.lit(as_of_year) - F.year(_col(born))).cast("int")


def age_fraction(born: Column | str, as_of_year: int = 2016, as_of_month: int = 3) -> Column:
    """Fractional years: whole years plus (as-of month minus birth month) / 12 (DOUBLE)."""
    b = _col(born)
    return age_years(b, as_of_year).cast("double") + (F.lit(as_of_month) - F.month(b)) / F.lit(12.0)


def half_up_text(total: Column | str, count: Column | str, places: int = 2) -> Column:
    """The exact mean ``total / count`` of integers as text with ``places`` decimals, rounded half
    up (away from zero on a tie), computed in integer arithmetic so no binary rounding leaks in."""
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    scale = 10**places
    mag = F.floor((F.abs(s) * (2 * scale) + n) / (2 * n)).cast("decimal(38,0)")
    whole = F.floor(mag / scale).cast("decimal(38,0)")
    frac = (mag - whole * scale).cast("bigint")
    sign = F.when((s < 0) & (mag > 0), F.lit("-")).otherwise(F.lit(""))
    body = F.concat(whole.cast("bigint").cast("string"), F.lit("."), F.lpad(frac.cast("string"), places, "0"))
    return F.when(n > 0, F.concat(sign, body))
