"""Parsing of the text fields of landed station files.

Everything stays JVM-side: a regular expression guards each conversion, so a
bad value becomes NULL instead of failing the job under ANSI mode, and NaN is
never produced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with '.' as separator: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
# The two date layouts a station file header may carry.
COMPACT_DATE = r"^[0-9]{8}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c: str | Column) -> Column:
    """Text with outer spaces removed, read as a plain decimal; anything else is NULL.

    ``''``, ``'NaN'``, ``'x'`` and ``'1,5'`` all give NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def unreadable_text(c: str | Column) -> Column:
    """True when the text is non-empty after trimming but does not parse as a number."""
    t = F.trim(_col(c))
    return F.coalesce((F.length(t) > 0) & ~t.rlike(PLAIN_DECIMAL), F.lit(False))


def date_text(compact: str | Column = "aaaammjj", iso: str | Column = "date") -> Column:
    """The date text of a row: the compact column, else the ISO one."""
    return F.coalesce(_col(compact), _col(iso))


def parse_date(c: str | Column) -> Column:
    """Trimmed text as ``yyyyMMdd`` or ``yyyy-MM-dd`` when it names a real calendar day."""
    t = F.trim(_col(c))
    return F.coalesce(
        F.when(t.rlike(COMPACT_DATE), F.try_to_date(t, "yyyyMMdd")),
        F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd")),
    )
