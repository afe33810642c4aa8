"""Column rules: built-in Spark expressions applied to whole tables."""

from climetrics.functions.parsing import date_text, parse_date, parse_decimal, unreadable_text
from climetrics.functions.labels import horizon_year, scenario_label, warming_class
from climetrics.functions.titles import title_dept_code, title_span, is_station_title

__all__ = [
    "date_text", "parse_date", "parse_decimal", "unreadable_text",
    "horizon_year", "scenario_label", "warming_class",
    "title_dept_code", "title_span", "is_station_title",
]
