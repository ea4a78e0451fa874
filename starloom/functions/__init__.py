"""Scalar column expressions used by the table operators."""

from starloom.functions.parsing import (
    DEFAULT_DATE_FORMATS,
    MONEY_TYPE,
    WHOLE_NUMBER_TYPE,
    date_format_class,
    feed_date,
    money,
    non_blank,
    strip_white_space,
    trim_spaces,
    ts_literal,
    whole_number,
)

__all__ = [
    "DEFAULT_DATE_FORMATS",
    "MONEY_TYPE",
    "WHOLE_NUMBER_TYPE",
    "date_format_class",
    "feed_date",
    "money",
    "non_blank",
    "strip_white_space",
    "trim_spaces",
    "ts_literal",
    "whole_number",
]
