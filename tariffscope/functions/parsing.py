"""Typing expressions that never fail a job: bad input becomes NULL.

They use ``try_*`` functions so results do not depend on the session's ANSI
setting: an unreadable date, NaN, an infinity or an overflowing amount becomes
NULL and the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffscope.functions.text import strip_unicode, trim_spaces

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def parse_iso_date(col: Column | str) -> Column:
    """Trimmed text read strictly as yyyy-MM-dd; anything else is NULL."""
    text = trim_spaces(col)
    return F.when(text.rlike(_ISO_DATE), F.try_to_date(text, "yyyy-MM-dd")).cast("date")


def to_decimal(col: Column | str, precision: int, scale: int) -> Column:
    """Double (or decimal) to decimal(precision, scale), rounding half up from
    the shortest decimal text of the double; unfit values are NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(f"decimal({precision},{scale})")


def _price_core(text: Column) -> Column:
    upper = F.upper(text)
    cleaned = upper
    # Currency markers and separators removed in this order: DHS, MAD, DH,
    # no-break space, space, comma (a comma is a thousands mark, never decimal).
    for token in ["DHS", "MAD", "DH", "\u00a0", " ", ","]:
        cleaned = F.replace(cleaned, F.lit(token), F.lit(""))
    return strip_unicode(cleaned)


def parse_price_currency(col: Column | str) -> Column:
    """'MAD' when the price text mentions DH or MAD, else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    upper = F.upper(c)
    return F.when(
        (F.length(c) > 0) & (upper.contains("DH") | upper.contains("MAD")), F.lit("MAD")
    )


def parse_price_amount(col: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Amount of a price text such as '2,099.00 Dhs' or '8 999 DH'.

    What is left after removing currency markers and separators must be a sign,
    digits and an optional fraction; anything else (ranges, 'N/A', NaN,
    exponents) is NULL. The amount is rounded half up to ``scale`` places.
    """
    c = F.col(col) if isinstance(col, str) else col
    core = _price_core(c)
    exact = core.try_cast("decimal(38,10)")
    return F.when(core.rlike(_PLAIN_NUMBER), F.round(exact, scale).try_cast(f"decimal({precision},{scale})"))
