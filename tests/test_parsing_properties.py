"""The number and date rules, checked against plain Python parsers on generated text."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from climetrics.functions.parsing import parse_date, parse_decimal, unreadable_text


def python_decimal(text):
    """A plain decimal after removing outer spaces: optional sign, digits with at most one '.', some digit."""
    if text is None:
        return None
    t = text.strip(" ")
    body = t[1:] if t[:1] in ("+", "-") else t
    if not body or body.count(".") > 1 or any(c not in "0123456789." for c in body) or body == ".":
        return None
    return float(t)


def python_date(text):
    """yyyyMMdd (8 digits) or yyyy-MM-dd, trimmed, when it names a real day."""
    if text is None:
        return None
    t = text.strip(" ")
    for fmt, ok in (("%Y%m%d", len(t) == 8 and t.isdigit()),
                    ("%Y-%m-%d", len(t) == 10 and t[4] == "-" and t[7] == "-"
                     and (t[:4] + t[5:7] + t[8:]).isdigit())):
        if ok:
            try:
                return dt.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


numbers = st.one_of(st.none(), st.text(alphabet="0123456789.,-+ eENax", max_size=7),
                    st.floats(-100, 100, allow_nan=False).map(lambda v: f" {v:.2f} "))
dates = st.one_of(st.none(), st.text(alphabet="0123456789- ", max_size=11),
                  st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
                  st.dates(dt.date(1900, 1, 1), dt.date(2100, 12, 31)).map(lambda d: d.isoformat()),
                  st.sampled_from(["20240230", "20230229", "0", "2024-02-30", " 20240101 "]))


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(numbers, dates), min_size=50, max_size=200))
def test_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "num string, day string")
    out = df.select("num", "day", parse_decimal("num").alias("n"), unreadable_text("num").alias("bad"),
                    parse_date("day").alias("d")).collect()
    for r in out:
        assert r.n == python_decimal(r.num), r.num
        assert r.bad == (r.num is not None and r.num.strip(" ") != "" and python_decimal(r.num) is None), r.num
        assert r.d == python_date(r.day), r.day
