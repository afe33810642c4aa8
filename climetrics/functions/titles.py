"""Fields parsed from the titles of listed station files.

Titles look like ``QUOT_departement_<code>_periode_<start>-<end>_<kind>.csv.gz``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPT_PATTERN = r"(?i)departement_([^_]*)_"
SPAN_PATTERN = r"periode_([0-9]{4}-[0-9]{4})"
STATION_KIND = "RR-T-Vent"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_dept_code(title: str | Column) -> Column:
    """Text between the first 'departement_' (any case) and the next underscore."""
    t = _col(title)
    return F.when(t.rlike(DEPT_PATTERN), F.regexp_extract(t, DEPT_PATTERN, 1))


def title_span(title: str | Column) -> Column:
    """The first 'YYYY-YYYY' directly after 'periode_', else NULL."""
    t = _col(title)
    return F.when(t.rlike(SPAN_PATTERN), F.regexp_extract(t, SPAN_PATTERN, 1))


def is_station_title(title: str | Column) -> Column:
    """True when the title names a daily rain, temperature and wind file (exact case)."""
    return F.coalesce(_col(title).contains(STATION_KIND), F.lit(False))
