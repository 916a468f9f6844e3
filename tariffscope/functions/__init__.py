"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from tariffscope.functions.parsing import parse_iso_date, parse_price_amount, parse_price_currency, to_decimal
from tariffscope.functions.text import match_key_part, strip_unicode, trim_spaces

__all__ = [
    "match_key_part",
    "parse_iso_date",
    "parse_price_amount",
    "parse_price_currency",
    "strip_unicode",
    "to_decimal",
    "trim_spaces",
]
