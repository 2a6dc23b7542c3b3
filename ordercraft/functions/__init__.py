"""Column-level helpers: text patterns, typing rules and money rounding."""

from ordercraft.functions import patterns
from ordercraft.functions.parsing import (
    EUR_TYPE,
    MONEY_TYPE,
    PRICE_TYPE,
    RATE_TYPE,
    blank_to_null,
    hours_between,
    parse_date,
    parse_decimal,
    parse_int,
    parse_order_ts,
    round_money,
    utc_date,
)

__all__ = [
    "EUR_TYPE", "MONEY_TYPE", "PRICE_TYPE", "RATE_TYPE", "blank_to_null",
    "hours_between", "parse_date", "parse_decimal", "parse_int", "parse_order_ts",
    "patterns", "round_money", "utc_date",
]
