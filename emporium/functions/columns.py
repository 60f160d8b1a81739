"""Column expressions shared by the cleansing and reporting layers.

Every helper returns a ``Column`` built from Spark built-ins, so it stays
inside whole-stage code generation and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
WHOLE_NUMBER = r"^[0-9]+(\.0+)?\z"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c: str | Column) -> Column:
    """Trim surrounding spaces and turn the empty string into NULL."""
    t = F.trim(col_(c))
    return F.when(t != "", t)


def strict_timestamp(c: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text that names a real date-time.

    Anything else (empty text, ``INVALID-DATE``, 2017-02-30, padded text)
    becomes NULL. The cast is to ``timestamp_ntz`` so the session time zone
    plays no part.
    """
    c = col_(c)
    return F.when(c.rlike(TIMESTAMP_FORMAT), c.try_cast("timestamp_ntz"))


def whole_number(c: str | Column) -> Column:
    """Digits, optionally with a zero fraction ('40.0' is 40), else NULL."""
    t = F.trim(col_(c))
    return F.when(t.rlike(WHOLE_NUMBER), F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("bigint"))


def money(c: str | Column, scale: int = 2) -> Column:
    """Exact decimal from text; NULL when the text is not a number."""
    return F.trim(col_(c)).try_cast(f"decimal(18,{scale})")


def number(c: str | Column) -> Column:
    """Double from text; NULL when the text is not numeric."""
    return F.trim(col_(c)).try_cast("double")


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """num / den as a double, ``default`` when the divisor is 0 or NULL."""
    num, den = col_(num), col_(den)
    return F.coalesce(F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0))), F.lit(default))


def title_words(c: str | Column) -> Column:
    """Upper-case the first letter of each word and lower-case the rest.

    Words are split at spaces and at hyphens ('mogi-guacu' becomes
    'Mogi-Guacu'); accents are kept. ``initcap`` alone splits on spaces only.
    """
    c = col_(c)
    parts = F.split(F.lower(c), "-", -1)
    return F.when(c.isNotNull(), F.array_join(F.transform(parts, lambda p: F.initcap(p)), "-"))


def zip5(c: str | Column) -> Column:
    """Left-pad a code with zeros to five characters; longer text is cut."""
    return F.lpad(col_(c), 5, "0")


def date_key(c: str | Column) -> Column:
    """yyyymmdd integer of a date, NULL for NULL."""
    d = col_(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hours_crossed(start: str | Column, end: str | Column) -> Column:
    """Hour boundaries crossed from start to end (both cut to the hour)."""
    s, e = (col_(c).cast("timestamp_ntz") for c in (start, end))
    return (F.datediff(e, s) * 24 + F.hour(e) - F.hour(s)).cast("bigint")


def month_start(c: str | Column) -> Column:
    return F.trunc(col_(c), "month")


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-'.

    A NULL part is written as a fixed marker so that keys stay distinct.
    """
    parts = [F.coalesce(col_(c).cast("string"), F.lit("_null_")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def format_brl(c: str | Column) -> Column:
    """'R$ ' then the amount with comma thousands separators and 2 decimals."""
    return F.concat(F.lit("R$ "), F.format_number(col_(c).cast("decimal(38,2)"), 2))
